"""A wavelet matrix: a sequence stored as bit planes that support access, rank and select queries.

See Claude, Navarro and Ordóñez, "The wavelet matrix: An efficient wavelet tree for large
alphabets", 2015. Operations are vectorized over positions and cost one step per plane.
"""

from __future__ import annotations

import numpy as np

from cotalake.llm.arrays import lengths_to_offsets

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

_LOW_BITS = np.array([2**n - 1 for n in range(65)], dtype=np.uint64)


class BitPlane:
    """A packed bit vector with a cumulative popcount per 512-bit block (12.5% space overhead)."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self.packed, self.length = packed, length
        self._blocks = packed.view("<u8").reshape(-1, BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.n_zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Pack an array of booleans."""
        packed = np.zeros(
            (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, dtype=np.uint8
        )
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed, len(bits))

    def bits(self) -> np.ndarray:
        """Unpack all bits into a boolean array."""
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the bits equal to ``bit`` before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        ones_in_block = np.bitwise_count(self._blocks[block_indices] & masks).sum(
            axis=1, dtype=np.int64
        )
        n_ones = self._ones_before[block_indices] + ones_in_block
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, where this plane's zeros precede its ones."""
        return self.rank(bit, positions) + bit * self.n_zeros


class WaveletMatrix:
    """A wavelet matrix over a sequence of token ids.

    The planes encode each id's index in ``alphabet``, which is sorted by descending frequency. The
    plane count thus depends only on the number of distinct ids, and the upper planes compress well.
    """

    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]) -> None:
        self.alphabet, self.planes = alphabet, planes

    @classmethod
    def of(cls, token_ids: np.ndarray) -> WaveletMatrix:
        """Build the planes from the most significant bit down, stably sorting by each bit."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), dtype=np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(token_ids), []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = (codes & (1 << level)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype(np.uint32), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the sorts from the lowest plane up."""
        codes = np.zeros(len(self), dtype=np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            parent_codes = np.empty_like(codes)
            parent_codes[np.flatnonzero(~bits)] = codes[: plane.n_zeros]
            parent_codes[np.flatnonzero(bits)] = codes[plane.n_zeros :] | (1 << level)
            codes = parent_codes
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), dtype=np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            codes = 2 * codes + bits
            positions = plane.below(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, end)``."""
        return len(self._run(token, start, len(self) if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        leaf_range = self._run(token, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        """Return a token's ``(plane, bit)`` pairs, or an empty list if it does not occur."""
        return [
            (plane, (code >> (len(self.planes) - 1 - depth)) & 1)
            for code in np.flatnonzero(self.alphabet == token).tolist()
            for depth, plane in enumerate(self.planes)
        ]

    def _run(self, token: int, start: int, end: int) -> range:
        """Map a token's occurrences in ``[start, end)`` to their contiguous leaf-level range."""
        path = self._path(token)
        span = np.array([start, end])
        for plane, bit in path:
            span = plane.below(bit, span)
        return range(*span) if path else range(0)
