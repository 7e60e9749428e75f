"""Near copies by sketches against a comparison of all pairs on small made-up texts."""

import numpy as np
import pytest

from areastats.llm.near_copies import COORDINATES, most_different_bits, near_copies, sketches
from tests.llm.test_jaccard import all_pairs, made_up_texts


@pytest.mark.parametrize(("percent", "words"), [(85, 3), (60, 2)])
def test_components_equal_all_pairs(spark, percent, words):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, class string, kept int")
    got = near_copies(docs.repartition(5), percent=percent, words=words).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == all_pairs(rows, words, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_repeated_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    near = long + " end"
    rows = [(None, long), (4, long), (4, "other words here"), (9, near), (9, near), (None, "alone"), (None, None)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1, r.kept) for r in got) == [
        (-1, 0, -1, True), (-1, 1, -1, True), (-1, 98, 4, False), (4, 1, 4, True), (4, 98, 4, True),
        (9, 99, 4, False), (9, 99, 4, False),
    ]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("size", [1, 3, 50, 5000])
def test_equal_coordinates_estimate_the_similarity(size):
    rng = np.random.default_rng(size)
    pool = rng.integers(0, 1 << 63, size + size // 4, dtype=np.uint64)
    x, y = sketches([np.unique(pool[:size]), np.unique(pool[size // 4 :])])
    assert (x != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
    expected = (size - size // 4) / len(pool)
    assert abs((x == y).mean() - expected) < 5 * (expected * (1 - expected) / COORDINATES) ** 0.5 + 1e-9


def test_bits_that_may_differ():
    assert most_different_bits(100) == 0
    assert most_different_bits(0) > COORDINATES / 2
    assert COORDINATES * 0.075 < most_different_bits(85) < COORDINATES * 0.25
