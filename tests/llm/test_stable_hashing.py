"""How much work hashing leaves, and what it finds, as a label grows; the vectors are random."""

import math

import numpy as np

from payscope.llm import stable_hashing


def random_units(pick, n, size=48):
    found = pick.standard_normal((n, size))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def compared_pairs(units):
    """Pairs in equal buckets, over all tables."""
    codes = stable_hashing.bucket_codes(units, *stable_hashing.tables_for(len(units)))
    return sum((n * (n - 1) // 2).sum() for n in (np.unique(column, return_counts=True)[1] for column in codes.T))


def test_pairs_for_each_vector_stay_few(monkeypatch):
    monkeypatch.setattr(stable_hashing, "BUCKET_ROWS", 4)
    pick = np.random.default_rng(6)
    few, many = (compared_pairs(random_units(pick, n)) / n for n in (1_000, 16_000))
    assert many < 2.5 * few


def test_pairs_at_the_threshold_meet_at_every_size():
    pick = np.random.default_rng(7)
    a = random_units(pick, 4000)
    aside = random_units(pick, 4000)
    aside -= (aside * a).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    for n in (100, 1_000_000):
        tables = stable_hashing.tables_for(n)
        met = (stable_hashing.bucket_codes(a, *tables) == stable_hashing.bucket_codes(b, *tables)).any(axis=1)
        assert met.mean() >= 0.999
