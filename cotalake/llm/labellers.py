"""Heuristic text quality labellers that vote good, bad or abstain. None is reliable on its own."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cotalake.llm.arrays import (
    offsets_to_segment_ids,
    deduplicate_segments,
    sum_segments,
)
from cotalake.llm.words import split_words

# ABSTAIN means the measure was inconclusive. SKIP means the text was too short to evaluate.
BAD, ABSTAIN, GOOD, SKIP = VOTES = range(4)


class Labeller(NamedTuple):
    """A rule that votes when its measure is in the ``bad`` or ``good`` range.

    Texts with fewer than ``min_words`` words are skipped.
    """

    measure: str
    bad: tuple[float, float]
    good: tuple[float, float] | None = None
    min_words: int = 5


LABELLERS = (
    Labeller("length", bad=(0, 2), min_words=0),
    Labeller("plain_words", bad=(0, 0.35), good=(0.6, 1), min_words=0),
    Labeller("sentence_starts", bad=(0, 0.015), good=(0.03, 0.3), min_words=30),
    Labeller("capitals", bad=(0.4, 1)),
    Labeller("symbol_endings", bad=(0.25, 1), good=(0, 0.02)),
    Labeller("letterless_words", bad=(0.3, 1)),
    Labeller("stutter", bad=(0.25, 1)),
    Labeller("distinct_pairs", bad=(0, 0.5), good=(0.85, 1), min_words=10),
    Labeller("short_words", bad=(0, 0.02), good=(0.06, 0.4), min_words=20),
    Labeller("very_long_words", bad=(0.3, 1), min_words=1),
)

# Map uppercase to "A", digits to "9", and lowercase or non-ASCII to "a". Other bytes are unchanged.
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[ord("A") : ord("Z") + 1], _BYTE_CLASSES[ord("0") : ord("9") + 1] = ord(
    "A"
), ord("9")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


class WordShapes:
    """Per-word features: length, hash and the classes of the first two and last two bytes."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        ends = words.starts + words.lengths - 1
        inner_offset = words.lengths > 1
        byte_indices = (
            words.starts,
            words.starts + inner_offset,
            ends - inner_offset,
            ends,
        )
        self.first, self.second, self.before_last, self.last = (
            _BYTE_CLASSES[words.data[indices]] for indices in byte_indices
        )
        self.lengths = words.lengths
        self.bounds = words.bounds
        self.hashes = words.hashes()
        self.texts = offsets_to_segment_ids(words.bounds)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[self.bounds] = 0
        return shifted[:-1]


def apply_labellers(shapes: WordShapes) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per entry in ``LABELLERS``."""
    measures = _compute_measures(shapes)
    votes = np.full((len(shapes.bounds) - 1, len(LABELLERS)), ABSTAIN)
    for column, labeller in zip(votes.T, LABELLERS):
        values = measures[labeller.measure]
        for vote, limits in ((GOOD, labeller.good), (BAD, labeller.bad)):
            if limits:
                column[(values >= limits[0]) & (values <= limits[1])] = vote
        column[measures["length"] < labeller.min_words] = SKIP
    return votes


def _is_in_classes(byte_classes: np.ndarray, wanted: str) -> np.ndarray:
    return np.logical_or.reduce([byte_classes == ord(char) for char in wanted])


def _compute_measures(shapes: WordShapes) -> dict[str, np.ndarray]:
    """Compute each text's word count (``length``) and the fraction of words with each feature."""
    prev_hashes = shapes.previous(shapes.hashes)
    is_repeat = shapes.hashes == prev_hashes
    ends_sentence = _is_in_classes(shapes.last, ".!?") & (
        shapes.before_last == ord("a")
    )
    is_title_case = (shapes.first == ord("A")) & (shapes.second == ord("a"))
    is_punctuated = _is_in_classes(shapes.last, ".,;:!?)\"'") & _is_in_classes(
        shapes.before_last, "aA9.)\"'"
    )
    feature_masks = {
        "plain_words": (shapes.second == ord("a"))
        & (shapes.before_last == ord("a"))
        & ~is_repeat,
        "sentence_starts": is_title_case & shapes.previous(ends_sentence) & ~is_repeat,
        "capitals": (shapes.second == ord("A")) & (shapes.lengths > 1),
        "symbol_endings": ~_is_in_classes(shapes.last, "aA9") & ~is_punctuated,
        "letterless_words": ~_is_in_classes(shapes.first, "aA")
        & ~_is_in_classes(shapes.second, "aA"),
        "stutter": is_repeat | (shapes.hashes == shapes.previous(prev_hashes)),
        "short_words": shapes.lengths <= 2,
        "very_long_words": shapes.lengths > 30,
    }
    counts = {
        name: sum_segments(mask, shapes.bounds) for name, mask in feature_masks.items()
    }
    counts["distinct_pairs"] = np.diff(
        deduplicate_segments(3 * prev_hashes + shapes.hashes, shapes.bounds)[1]
    )
    n_words = np.diff(shapes.bounds)
    return {"length": n_words} | {
        name: n / np.maximum(n_words, 1) for name, n in counts.items()
    }
