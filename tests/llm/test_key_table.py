"""Test that ``KeyTable`` lookups are exact, even with hash collisions."""

import pickle

import numpy as np
import pytest

from cotalake.llm.key_table import KeyTable


@pytest.mark.parametrize("n_keys", [0, 1, 5000])
@pytest.mark.parametrize("kind", [np.uint64, np.int64])
def test_finds_all_keys_without_false_positives(n_keys, kind):
    rng = np.random.default_rng(0)
    samples = rng.integers(np.iinfo(kind).max, size=n_keys + 9000, dtype=kind)
    keys = np.unique(samples[:n_keys])
    absent_keys = samples[n_keys:]
    probes = rng.permutation(np.concatenate([keys, absent_keys, keys]))
    probe_indices, key_indices = pickle.loads(pickle.dumps(KeyTable(keys))).find(probes)
    assert probe_indices.tolist() == np.flatnonzero(np.isin(probes, keys)).tolist()
    assert keys[key_indices].tolist() == probes[probe_indices].tolist()
