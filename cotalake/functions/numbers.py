"""Native expressions for parsing Brazilian-formatted numbers such as ``1.234,56`` and ``8,50%``.

The rules differ in which characters they strip before treating the comma as the decimal separator.
Each returns null unless the remaining text is a finite decimal number.

==================  =========  ============  ========
rule                ``8,50%``  ``1.234,56``  ``10.5``
==================  =========  ============  ========
lenient_number      8.5        1234.56       105
strict_number       null       1234.56       105
grouped_percent     0.085      12.3456       1.05
ungrouped_percent   0.085      null          0.105
==================  =========  ============  ========
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NumberRule = Callable[[Column], Column]

# Spark's cast also accepts "12d", "0x1p3" and "nan", so validate the format before casting.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
_NUMBER_PATTERN = rf"\A{_WHITESPACE_PATTERN}([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+){_WHITESPACE_PATTERN}\z"


def lenient_number(text: Column) -> Column:
    """Parse a number, ignoring thousands separators and ``%``. Percentages are not rescaled."""
    return _to_finite_double(_extract_number_text(text, delete=".%"))


def strict_number(text: Column) -> Column:
    """Parse a number, ignoring only thousands separators. A percent sign yields null."""
    return _to_finite_double(_extract_number_text(text, delete="."))


def grouped_percent(text: Column) -> Column:
    """Parse a percentage with optional thousands separators into a fraction."""
    return lenient_number(text) / 100


def ungrouped_percent(text: Column) -> Column:
    """Parse a percentage into a fraction, treating a dot as a decimal separator."""
    return _to_finite_double(_extract_number_text(text, delete="%")) / 100


def whole_number(text: Column) -> Column:
    """Parse a count like :func:`strict_number`, returning null unless it is a 64-bit integer."""
    number_text = _extract_number_text(text, delete=".")
    magnitude = F.abs(number_text.try_cast("double"))
    # A double cannot represent every 64-bit integer, so it is only used to guard the decimal cast
    # against extreme exponents.
    as_decimal = number_text.try_cast("decimal(38,18)")
    return F.when(magnitude == 0, 0).when(
        magnitude.between(1, 1e19) & (as_decimal == F.floor(as_decimal)),
        as_decimal.try_cast("bigint"),
    )


def signed_log(value: Column) -> Column:
    """Compute the inverse hyperbolic sine to compress heavy tails on both sides of zero.

    The built-in ``asinh`` loses precision on large negative values and overflows on extreme ones.
    """
    magnitude = F.abs(value)
    return F.signum(value) * F.when(magnitude < 1e150, F.asinh(magnitude)).otherwise(
        F.log(magnitude) + F.log(F.lit(2.0))
    )


def _extract_number_text(text: Column, delete: str) -> Column:
    for character in delete:
        text = F.replace(text, F.lit(character))
    return F.regexp_extract(F.replace(text, F.lit(","), F.lit(".")), _NUMBER_PATTERN, 1)


def _to_finite_double(number_text: Column) -> Column:
    value = number_text.try_cast("double")
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark parse the text only once.
    return F.nanvl(value + value * 0, F.lit(None))
