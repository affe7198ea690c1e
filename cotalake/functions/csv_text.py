"""Native Spark expressions for parsing CSV text stored in a column.

Spark's CSV reader requires files and reports neither per-record field counts nor unterminated
quotes. All regex quantifiers are possessive, so parsing time is linear in the text length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'

# Matches a comma and the following field. The capture group excludes enclosing quotes.
_FIELD_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?+'


def split_records(text: Column) -> Column:
    """Split CSV text into records, each an array of raw fields for :func:`unescape_field`.

    Lines end in LF or CRLF. A leading byte-order mark and empty lines are ignored.
    """
    without_bom = F.when(
        text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.transform(
        F.regexp_extract_all(without_bom, F.lit(_RECORD_PATTERN), 0),
        lambda record: F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
        ),
    )


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a CSV field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def ends_inside_quotes(text: Column) -> Column:
    """Check for an unterminated quoted field, indicated by an odd number of quotes."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1
