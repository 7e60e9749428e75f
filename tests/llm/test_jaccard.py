"""The similarity join against a comparison of all pairs on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from areastats.llm import jaccard
from areastats.llm.components import components
from areastats.llm.jaccard import jaccard_components
from areastats.llm.shingles import signature, signatures


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    return windows or {tuple(words)} - {()}


def all_pairs(rows, width=5, percent=80):
    sets = [shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(ids[find(i)])) for i, (doc, _) in enumerate(rows))


def made_up_texts():
    """Copies with a few changed words, chains of them, a shared passage and odd texts."""
    rng = random.Random(7)
    word = lambda: rng.choice("aeiou") + str(rng.randrange(400))
    passage = [word() for _ in range(60)]
    texts = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([6, 30, 120, 300]))]
        for _ in range(rng.choice([1, 2, 25])):
            base = [w if rng.random() > 0.012 else word() for w in base]
            texts.append(" ".join(base))
            if group % 3 == 0:
                texts.append(" ".join([word() for _ in range(40)] + passage))
    texts += ["", None, " \t\n", "one two", "ONE\ttwo", "One  Two\n", "é É", "é é", "a b c d e", "a b c d e a b c d e", "x" * 50_000]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_components_equal_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, i, "x", 1) for i, t in rows], "text string, doc_id long, class string, n_shingles int")
    got = sorted(tuple(r) for r in jaccard_components(docs.repartition(5)).collect())
    assert got == all_pairs(rows)


def test_rows_without_id_or_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(100))
    near = long + " end"
    rows = [(None, long), (4, long), (4, "other words here"), (9, near), (9, near), (None, None)]
    got = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in got) == [
        (-1, 0, -1), (-1, 96, 4), (4, 1, 4), (4, 96, 4), (9, 97, 4), (9, 97, 4)
    ]


def test_empty_table(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("n", [1, 40])
def test_components_of_chains(spark, n):
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 100: 100, 101: 100}


def test_parity_never_exceeds_the_difference():
    rng = np.random.default_rng(3)
    for n, m, common in ((300, 300, 300), (600, 500, 450), (5000, 4000, 3900), (2000, 260, 0)):
        pool = rng.integers(0, 1 << 63, n + m - common, dtype=np.uint64)
        differ = int(np.bitwise_count(jaccard.parity(pool[:n]) ^ jaccard.parity(pool[n - common :])).sum())
        assert differ <= n + m - 2 * common
        assert differ > 0 or common == n


def test_links_survive_repeated_ids_in_any_order(spark):
    base = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(base)), (5, "something else altogether here"), (5, " ".join(base[:-3])), (7, "and one more text of its own")]
    for order in ([0, 1, 2, 3], [2, 1, 0, 3], [3, 2, 1, 0]):
        docs = spark.createDataFrame([rows[i] for i in order], "doc_id long, text string").coalesce(1)
        got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in jaccard_components(docs).collect())
        assert got == [(1, 196, 1), (5, 1, 5), (5, 193, 1), (7, 3, 7)]


def test_one_document_of_each_component_stays(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(4, long, "a"), (4, "other words here", "b"), (9, long + " end", "c"), (9, "a text alone", "d"), (None, long, "e")]
    rows += [(12, "repeated row", "f")] * 2 + [(13, None, "g"), (14, None, "h"), (15, "", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = jaccard.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row for r in kept.collect()) == ["a", "b", "d", "f", "g", "h", "i"]


def test_details_tell_long_unrelated_texts_apart_and_keep_similar_ones(spark):
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 9000, dtype=np.uint64)
    often = np.zeros(len(pool), np.uint64)

    def row(members):
        marks = [jaccard.filled(jaccard.prefix(members, often[: len(members)], o, 80)) for o in jaccard.ORDERS[1:]]
        own = jaccard.parity(members, 1 << (len(members) - 1).bit_length())
        return len(members), jaccard.parity(members).view(np.int64).tolist(), np.concatenate([*marks, own]).view(np.int64).tolist()

    # Sets of 2,000 and 2,200 members have sketches of different lengths.
    pairs = {"similar": (pool[:2000], pool[:2200]), "same length": (pool[:2000], pool[100:2040]), "unrelated": (pool[:2000], pool[4000:6200])}
    rows = [(name, *row(x), *row(y)) for name, (x, y) in pairs.items()]
    kinds = "name string, size long, marks array<long>, details array<long>, size_a long, marks_a array<long>, details_a array<long>"
    table = spark.createDataFrame(rows, kinds)
    assert {r.name for r in table.where(jaccard._alike(80)).collect()} == {"similar", "same length"}


def test_frequent_shingles_link_outside_the_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT", 0)
    rows = made_up_texts()[:60]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in jaccard_components(docs).collect()) == all_pairs(rows)


def test_names_take_a_third_of_plain_rows():
    rng = np.random.default_rng(8)
    names = [np.unique(rng.integers(0, 1 << 38, 180, dtype=np.uint64)) for _ in range(2000)]
    names[7] = names[3]
    blocks = jaccard._blocks([(n, node) for node, n in enumerate(names)], 4)
    assert sum(len(b) for b in blocks["block"].to_pylist()) * 3 < 16 * sum(map(len, names))
    found = [jaccard._shared(pa.table({"block": [b]})) for b in blocks["block"].to_pylist()]
    held = {(g, c) for t in found for g, c in zip(t["group"].to_pylist(), t["class"].to_pylist(), strict=True)}
    assert {(int(n), node) for n in names[3] for node in (3, 7)} <= held


def test_names_of_the_same_copies_make_one_group():
    # Nodes 1 and 2 share 50 names of their own and 10 with node 3; both kinds lie in several buckets.
    names = [np.arange(60, dtype=np.uint64), np.arange(60, dtype=np.uint64), np.arange(50, 70, dtype=np.uint64)]
    blocks = jaccard._blocks([(n, node) for node, n in enumerate(names, 1)], 4)["block"].to_pylist()
    found = pa.concat_tables([jaccard._merged(jaccard._shared(pa.table({"block": [b]}))) for b in blocks])
    held = {}
    for group, node in zip(found["group"].to_pylist(), found["class"].to_pylist(), strict=True):
        held.setdefault(group, set()).add(node)
    assert sorted(map(sorted, held.values())) == [[1, 2], [1, 2, 3]]
    score = found.group_by("class").aggregate([("count", "sum")]).to_pydict()
    assert dict(zip(score["class"], score["count_sum"], strict=True)) == {1: 130, 2: 130, 3: 30}


def test_signatures_of_a_batch_equal_those_of_single_sets():
    sets = [np.array(s, np.uint64) for s in ([], [3], [3, 4], [], [4], [3, 4], [])]
    found = signatures(sets).tolist()
    assert found == [signature(s) for s in sets]
    assert found[2] == found[5] and len(set(found)) == 4 and found[0] == 0
