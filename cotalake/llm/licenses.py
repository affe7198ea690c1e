"""License detection using MinHash LSH for candidate generation and containment for verification.

Uses only built-in Spark expressions. Documents are joined to a broadcast index of the templates,
so only the short excerpt around each candidate match is shuffled.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotalake.checkpoints import materialize
from cotalake.llm.inputs import get_document_texts
from cotalake.llm.license_notices import load_standard_notices

MAX_INDEX_ROWS = 1_000_000

# Limit shingle hashes and their multipliers to 31 bits so their products cannot overflow.
_HASH_MASK = 2**31 - 1


@dataclass(frozen=True)
class LshConfig:
    """Sliding window and MinHash LSH settings.

    Attributes:
        shingle_words: Number of words per shingle.
        window: Number of shingles per window.
        stride: Number of shingles between the starts of consecutive windows.
        rows: Number of MinHash values per band, all of which must match.
        miss_probability: Maximum probability that a matching notice collides in no band.
        seed: Random seed for the hash functions.
    """

    shingle_words: int = 3
    window: int = 8
    stride: int = 6
    rows: int = 1
    miss_probability: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride < self.window:
            raise ValueError("windows must overlap: 1 <= stride < window")

    @property
    def piece(self) -> int:
        """Template chunk size: the longest run of shingles that always falls within one window."""
        return self.window - self.stride + 1

    def least_similarity(self, template_shingles: int, min_containment: float) -> float:
        """Return the minimum Jaccard similarity between a match's best chunk and its window.

        If a template reaches a given containment, at least one of its chunks does too.
        """
        sizes = range(min(template_shingles, self.piece), self.piece + 1)
        overlaps = {size: math.ceil(min_containment * size) for size in sizes}
        return min(
            overlap / (self.window + size - overlap)
            for size, overlap in overlaps.items()
        )

    def bands_for(self, similarity: float) -> int:
        """Return the fewest bands with ``(1 - similarity**rows) ** bands <= miss_probability``."""
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(similarity**self.rows))
        )


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Detect license notices in documents, returning one row per ``doc_id`` and ``license``.

    ``excerpt`` is the matching span of the document, and ``containment`` is the exact fraction of
    the template's shingles found in it. Case and punctuation are ignored. A match is dropped if a
    higher-scoring match covers all its shingles, so a version 3 notice is not also reported as
    version 2. Tied matches are all kept.

    Null and empty texts never match, and long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids count once. Templates with a null license or fewer words than one
    shingle are ignored. The result is empty if either input is empty.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``. Other columns are ignored.
        templates: DataFrame with ``license`` and ``text``. Defaults to the built-in notices.
            Processed in batches if the index would exceed ``MAX_INDEX_ROWS``.
        min_containment: Minimum fraction of a template's shingles required for a match.
        banding: LSH settings. Used with the shortest template to derive the number of bands.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    if templates is None:
        templates = load_standard_notices(documents.sparkSession)
    templates = materialize(_shingle_templates(templates, banding))
    min_shingles, n_words = templates.agg(
        F.min(F.size("shingles")), F.sum(F.size("words"))
    ).first()
    n_bands = banding.bands_for(
        banding.least_similarity(min_shingles or 1, min_containment)
    )
    n_batches = math.ceil((n_words or 1) / banding.piece * n_bands / MAX_INDEX_ROWS)

    windows = _compute_window_band_keys(get_document_texts(documents), banding, n_bands)
    batches = (
        templates.where(F.pmod("template", F.lit(n_batches)) == i)
        for i in range(n_batches)
    )
    scored_batches = (_verified(windows, batch, banding, n_bands) for batch in batches)
    matches = reduce(DataFrame.union, scored_batches).where(
        F.col("containment") >= min_containment
    )
    return _select_best_matches(matches)


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column, width: int) -> Column:
    """Return the distinct shingles of a word array as strings."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        )
    )


def _shingle_hash(start: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", start + i) for i in range(width))).bitwiseAND(
        _HASH_MASK
    )


def _shingle_templates(templates: DataFrame, banding: LshConfig) -> DataFrame:
    return (
        templates.select("license", _words("text").alias("words"))
        .where(
            F.col("license").isNotNull() & (F.size("words") >= banding.shingle_words)
        )
        .distinct()
        .withColumn("template", F.xxhash64("license", "words"))
        .withColumn("shingles", _shingles(F.col("words"), banding.shingle_words))
    )


def _with_band_keys(
    rows: DataFrame, shingles: Sequence[Column], banding: LshConfig, n_bands: int
) -> DataFrame:
    """Explode to one row per band, hashing its MinHash values of ``shingles`` into ``key``."""
    rng = random.Random(banding.seed)
    coefficients = [
        rng.randrange(1, _HASH_MASK, 2) for _ in range(n_bands * banding.rows)
    ]
    multipliers = F.lit(coefficients).cast("array<long>")
    # Reference the hashes in the generator so Spark computes them once per row, not once per band.
    bands = F.when(F.size("hashes") > 0, F.sequence(F.lit(0), F.lit(n_bands - 1)))

    def min_hash(row: int) -> Column:
        multiplier = F.get(multipliers, F.col("band") * banding.rows + row)
        hashes = [F.get("hashes", i) * multiplier for i in range(len(shingles))]
        return F.least(*(value.bitwiseAND(_HASH_MASK) for value in hashes))

    return (
        rows.withColumn("hashes", F.array(*shingles))
        .withColumn("band", F.explode(bands))
        .withColumn("key", F.xxhash64("band", *map(min_hash, range(banding.rows))))
    )


def _compute_window_band_keys(
    texts: DataFrame, banding: LshConfig, n_bands: int
) -> DataFrame:
    """Return each window's band keys, its ``start`` and the document's ``words``."""
    last_start = F.greatest(F.size("words") - banding.shingle_words, F.lit(0))
    windows = texts.select("doc_id", _words("text").alias("words")).withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(banding.stride)))
    )
    starts = (F.col("start") + i for i in range(banding.window))
    shingles = [_shingle_hash(start, banding.shingle_words) for start in starts]
    band_keys = _with_band_keys(windows, shingles, banding, n_bands)
    return band_keys.select("doc_id", "words", "start", "key")


def _compute_template_band_keys(
    templates: DataFrame, banding: LshConfig, n_bands: int
) -> DataFrame:
    """Return each template chunk's band keys, its ``offset`` and the template's ``length``.

    The last chunk overlaps the previous one instead of being truncated.
    """
    last_start = F.size("words") - banding.shingle_words
    max_offset = F.greatest(last_start - banding.piece + 1, F.lit(0))
    offsets = F.sequence(F.lit(0), last_start, F.lit(banding.piece))
    chunks = templates.withColumn(
        "offset",
        F.explode(F.transform(offsets, lambda offset: F.least(offset, max_offset))),
    )
    starts = (F.least(F.col("offset") + i, last_start) for i in range(banding.piece))
    shingles = [_shingle_hash(start, banding.shingle_words) for start in starts]
    band_keys = _with_band_keys(chunks, shingles, banding, n_bands)
    return band_keys.select(
        "key", "template", "offset", F.size("words").alias("length")
    )


def _verified(
    windows: DataFrame, templates: DataFrame, banding: LshConfig, n_bands: int
) -> DataFrame:
    """Return each candidate excerpt with its containment and the template shingles ``found``."""
    margin = banding.window + (F.col("length") / 4).cast("int")
    excerpt_start = F.greatest(F.col("start") - F.col("offset") - margin, F.lit(0))
    excerpt = F.array_join(
        F.slice("words", excerpt_start + 1, F.col("length") + 2 * margin), " "
    )
    excerpt_shingles = _shingles(F.col("excerpt_words"), banding.shingle_words)
    return (
        windows.join(
            F.broadcast(_compute_template_band_keys(templates, banding, n_bands)), "key"
        )
        .select("doc_id", "template", excerpt.alias("excerpt"))
        .distinct()
        .withColumn("excerpt_words", F.split("excerpt", " "))
        .join(F.broadcast(templates.drop("words")), "template")
        .withColumn("found", F.array_intersect("shingles", excerpt_shingles))
        .withColumn("containment", F.size("found") / F.size("shingles"))
        .select("doc_id", "license", "containment", "excerpt", "found")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and license, unless a higher-scoring match subsumes it."""
    best_match = F.max(F.struct("containment", "excerpt", "found", "license"))
    matches_by_doc = (
        matches.groupBy("doc_id", "license")
        .agg(best_match.alias("best"))
        .groupBy("doc_id")
        .agg(F.collect_list("best").alias("matches"))
    )

    def is_not_subsumed(match: Column) -> Column:
        return ~F.exists(
            "matches",
            lambda other: (other.containment > match.containment)
            & (F.size(F.array_except(match.found, other.found)) == 0),
        )

    best_matches = matches_by_doc.select(
        "doc_id", F.inline(F.filter("matches", is_not_subsumed))
    )
    return best_matches.select("doc_id", "license", "containment", "excerpt")
