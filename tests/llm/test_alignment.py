"""Token alignment against a plain count over every pair of tokens of made-up texts."""

import os
from collections import Counter

import pyarrow as pa
import pytest

from areastats.llm import alignment
from areastats.session import BATCH_ROWS_KEY

TEXTS = [
    "The cat sat on the mat.", "the cat sat on the mat, again and again", "", None, " ", "  two  blanks\n\n\tand tabs ",
    "naïve café ﬁne — 東京 🙂🙂", "<|endoftext|> and </s> are text", "a" * 3000, "▁ a piece mark", "x\0y\r\n", "The cat sat on the mat.",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, table):
    at, found = 0, []
    for i in ids:
        found.append((at, at := at + len(table[i]), i))
    return found


def plainly(texts, files):
    """Groups and links of each text, found by comparing all tokens with each other."""
    known = alignment.Vocabularies(*files)
    results = []
    for ids_a, ids_b in zip(*known.encode(texts), strict=True):
        a, b = spans(ids_a, known.bytes_a), spans(ids_b, known.bytes_b)
        links = [(x, y) for s, e, x in a for t, f, y in b if s < f and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = [
            "|".join(",".join(str(i) for _, e, i in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts)
        ]
        results.append((len(a), len(b), ";".join(groups), links))
    return results


def test_groups_and_scores_equal_a_plain_count(spark, files, monkeypatch):
    expected = plainly(TEXTS, files)
    counts = Counter(link for *_, links in expected for link in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    # With 20 a pair must hold a twentieth of all links to count as frequent, so most go the other way.
    for frequent in (alignment.FREQUENT, 20):
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        stored = alignment.encode_both(docs, *files)
        got = alignment.token_groups(stored, *files).join(alignment.link_scores(stored, *files), "row").collect()
        assert len(got) == len(TEXTS)
        for r in got:
            n_a, n_b, groups, links = expected[r.doc_id]
            assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links))
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            assert r.count_sum == sum(counts[x] for x in links)
            assert r.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_empty_table(spark, files):
    stored = alignment.encode_both(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.token_groups(stored, *files).collect() == []
    assert alignment.link_scores(stored, *files).collect() == []


def test_few_rows_travel_together(spark, files):
    before = spark.conf.get(BATCH_ROWS_KEY)
    spark.conf.set(BATCH_ROWS_KEY, "10000")
    try:
        alignment.encode_both(spark.createDataFrame([(1, "a text")], "doc_id long, text string"), *files)
        sizes = lambda batches: (pa.record_batch([pa.array([b.num_rows], pa.int64())], ["n"]) for b in batches)
        assert max(r.n for r in spark.range(0, 5000, 1, 1).mapInArrow(sizes, "n long").collect()) <= alignment.BATCH_ROWS
    finally:
        spark.conf.set(BATCH_ROWS_KEY, before)
