"""An immutable hash table of 64-bit keys for vectorized lookups."""

import numpy as np

SLOTS_PER_KEY = 16

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class KeyTable:
    """An exact hash index over sorted, distinct keys. Most misses cost a single byte read."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._bits = (SLOTS_PER_KEY * len(keys) + 1).bit_length()
        slots = self._slots(keys)
        counts = np.bincount(slots, minlength=1 << self._bits)
        self._taken = counts > 0
        self._shared = counts[slots] > 1
        self._positions = np.zeros(len(counts), np.min_scalar_type(len(keys)))
        self._positions[slots] = np.arange(len(keys))

    def __len__(self) -> int:
        return len(self._keys)

    def __reduce__(self) -> tuple:
        # Serialize only the keys. The slot arrays are much larger, so each task rebuilds them.
        return KeyTable, (self._keys,)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the values that match a key, and the positions of those keys."""
        slots = self._slots(values)
        candidates = np.flatnonzero(self._taken.take(slots))
        values = values.take(candidates)
        positions = self._positions.take(slots.take(candidates))
        positions = positions.astype(np.int64)
        collisions = np.flatnonzero(self._shared.take(positions))
        positions[collisions] = np.searchsorted(self._keys[:-1], values[collisions])
        matches = np.flatnonzero(self._keys.take(positions) == values)
        return candidates.take(matches), positions.take(matches)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        slots = values.view(np.uint64) * _HASH_MULTIPLIER
        slots >>= 64 - self._bits
        return slots.view(np.int64)
