"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ko ri tu me sa no li de fu ga pe zo vi".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "count",
    "size",
    "start",
    "words",
    "key",
    "block",
    "place",
    "copies",
    "payload",
    "component_id",
    "n_tokens",
    "rank",
    "order",
    "license",
    "confirmed",
    "answer",
    "_salt",
)


def words_of(text):
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_words(n_words, seed):
    """Generate random words of one to four syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    """Generate synthetic text with nine words per sentence."""
    words = generate_words(n_words, seed)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def make_documents(spark, texts, n_partitions=3):
    """Create a DataFrame from a ``{doc_id: text}`` dict or ``(doc_id, text[, source])`` rows."""
    rows = texts.items() if isinstance(texts, dict) else texts
    document_rows = [
        (doc_id, text, "en", *(source or ["web"]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return (
        spark.createDataFrame(document_rows, DOCUMENT_SCHEMA)
        .repartition(n_partitions)
        .cache()
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def collect_by_id(df, id_column="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
