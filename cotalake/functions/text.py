"""Text expressions shared by the listing readers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used in listing files.
MISSING_TEXTS = ("", "NA", "N/A")

# Accented characters in Portuguese headers and their ASCII equivalents.
_ACCENTED_CHARS = "áàâãäéèêíóôõöúüç²"
_ASCII_REPLACEMENTS = "aaaaaeeeioooouuc2"


def null_if_missing(text: Column) -> Column:
    """Return ``text``, or null if it exactly matches a missing-value marker."""
    return F.when(~text.isin(*MISSING_TEXTS), text)


def header_key(text: Column) -> Column:
    """Normalize a header to lowercase ASCII alphanumerics: ``Preço m²`` becomes ``precom2``."""
    return F.regexp_replace(
        F.translate(F.lower(text), _ACCENTED_CHARS, _ASCII_REPLACEMENTS),
        "[^a-z0-9]",
        "",
    )


def has_token(tokens: Column, token: str) -> Column:
    """Check whether a space-separated list contains ``token`` as a whole word."""
    return tokens.contains(token) & F.array_contains(F.split(tokens, " "), token)
