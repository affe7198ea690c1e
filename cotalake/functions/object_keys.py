"""Column expressions for parsing object store event notifications and their object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotalake.functions.dates import parse_day

# Leaf fields are variants because a string field would also accept a number or an object.
_RECORD_SCHEMA = (
    "struct<s3: struct<bucket: struct<name: variant>, object: struct<key: variant>>>"
)
_WRAPPER_SCHEMA = (
    f"messages array<struct<Records: array<{_RECORD_SCHEMA}>>>, fault string"
)


def parse_payload(payload: Column) -> Column:
    """Parse a JSON payload once, for use by :func:`is_well_formed` and :func:`extract_records`.

    Spark's parser ignores trailing content after the first value. Wrapping the payload as the first
    element of a two-element array turns such content into a parse error.
    """
    wrapped = F.concat(F.lit('{"messages": ['), payload, F.lit(", {}]}"))
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
    return F.from_json(wrapped, _WRAPPER_SCHEMA, options)


def is_well_formed(parsed: Column) -> Column:
    """Check whether the payload was a single JSON value matching the expected schema."""
    return parsed["fault"].isNull() & F.array_size(parsed["messages"]).eqNullSafe(2)


def extract_records(parsed: Column) -> Column:
    """Return the ``Records`` array of a parsed payload, or null if it is missing."""
    return F.get(parsed["messages"], 0)["Records"]


def string_or_null(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def decode_key(key: Column) -> Column:
    """URL-decode an object key once.

    ``+`` becomes a space, an unescaped ``%`` is preserved and invalid UTF-8 becomes U+FFFD.
    """
    escaped = F.regexp_replace(key, r"%(?!\p{XDigit}{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; Java emits one per sequence.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))


def extract_partition_date(key: Column) -> Column:
    """Return the date in a decoded key's first ``dt=`` segment, or null if missing or invalid."""
    return parse_day(F.regexp_extract(key, r"(?:\A|/)dt=([^/]*)", 1))
