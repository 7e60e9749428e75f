"""Operators on single texts and pages, against brute-force versions and exact round trips.

All texts, URLs, chat turns and numbers here are made up for the tests.
"""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from areastats.llm import conversations, html_text, jobs, packing, personal_data, quality_model, quality_rules, search, urls

ODD = [None, "", " \n\t ", "word", "a b c a b c a b c", "é É # x\n# x\n\n# x", "one two three " * 30 + "end", "x" * 20_000]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    marks = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), marks, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_statistics(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality_rules.apply_quality_rules(docs).collect()}
    assert got == {i: counted(t) for i, t in enumerate(ODD)}
    assert quality_rules.apply_quality_rules(docs.where("false")).collect() == []


def test_quality_of_rare_languages(spark):
    chance = random.Random(3)
    common = {"en": "the of and to in is that this", "de": "der die und den von zu das mit", "es": "el los que por con no se una"}

    def text(lang):
        return " ".join(chance.choice(common[lang].split()) if i % 2 else f"{chance.choice('bdgklm')}o{chance.choice('nrst')}a" for i in range(400))

    langs = ["en"] * 2100 + ["de"] * 8 + ["es"] * 2
    rows = [(i, lang, text(lang)) for i, lang in enumerate(langs)]
    rows += [(-1, "en", " ".join(str(i * i) for i in range(400))), (-2, "de", " ".join(f"#{i * i}" for i in range(400))), (-3, None, text("de"))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    judged = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {-1, -2}
    assert judged[2100].character_distance > judged[2109].character_distance == 0
    assert quality_rules.keep_passing(docs).count() == len(rows) - 2


def test_quality_hardly_depends_on_the_size_of_a_language(spark):
    """Clean texts stay and noise goes whether a language has one document or more, rare or not."""
    chance = random.Random(4)
    common = {"en": "the of and to in is that this", "fr": "de la le et les des en un pour"}

    def text(lang):
        return " ".join(chance.choice(common[lang].split()) if i % 2 else f"{chance.choice('bdgklm')}o{chance.choice('nrst')}a" for i in range(400))

    sizes = {f"fr{n}": n for n in (1, 2, 4, 5, 6, 9, 11)}
    rows = [("en", text("en"), True) for _ in range(1960)] + [(lang, text("fr"), True) for lang, n in sizes.items() for _ in range(n)]
    # Noise under the common language isn't vouched for by the rare one that holds nothing else.
    rows += [("xx", " ".join(f"#{i * i}" for i in range(n, 400 + n)), None) for n in range(2)]
    rows += [("en", " ".join(f"#{i * i}" for i in range(9, 409)), False)]
    docs = spark.createDataFrame([(i, lang, t) for i, (lang, t, _) in enumerate(rows)], "doc_id long, lang string, text string")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(docs).collect()}
    assert [i for i, (*_, good) in enumerate(rows) if good is not None and kept[i] != good] == []


def test_html_layout():
    page = (
        "<head><title>no</title></head><p>One<p>Two <b>bold</b><ul><li>a<li>b<ul><li>c</ul></ul><ol><li>x<li>y</ol>"
        "<table><tr><th>Name<th>N<tr><td>long name<td>1</table>next &amp; last<img alt='a > b'><div hidden>no</div>"
        '<i style="display: none">no</i><script>if (a<b) "</p>"</script><!-- no -->'
    )
    assert html_text.visible_text(page) == (
        "One\n\nTwo bold\n\n- a\n- b\n  - c\n\n1. x\n2. y\n\nName       N\nlong name  1\n\nnext & last"
    )
    assert html_text.visible_text("") == "" and html_text.visible_text("a < b") == "a < b"


def test_html_in_attributes():
    inner = "<p style='display:none'>" + "markup > text " * 60 + "</p>"
    page = f'<div>a<div hidden data-x="{inner}">no</div>b<i data-x="{inner}" {"data-y=\'<b>\' " * 9}>c</i> <b title=it\'s>d</b></div>e'
    assert html_text.visible_text(page) == "abc d\ne"
    assert html_text.visible_text("x <b>y</b> <a href='<i>' z") == "x y <a href='<i>' z"
    # Unfinished tags take one scan, not one each.
    assert html_text.visible_text('<a b="' * 100_000) == '<a b="' * 100_000


def test_hidden_elements_at_any_depth():
    for tag, n in (("b", 515), ("b", 50_000), ("div", 50_000)):
        page = f"<{tag}>" * n + "seen<i hidden>no</i>" + f"</{tag}>" * n + " end</u></b>" * 1000
        assert html_text.visible_text(page).split() == ["seen", *["end"] * 1000]
    # An end tag doesn't reach out of a table, and so must not search it each time either.
    assert html_text.visible_text("<b hidden><table><td>" + "<i>" * 30_000 + "</b>" * 30_000 + "no</table>x</b>y") == "y"


def test_preformatted_lines_and_spanning_cells():
    assert html_text.visible_text("a<pre>\ndef f():\n    <b>return</b>  1<br>\n\n</pre>b") == "a\n\ndef f():\n    return  1\n\nb"
    table = (
        "<table><tr><th rowspan=2>Area<th colspan='2'>People in thousands<th>Year<tr><td>men<td>women<td>2021"
        "<tr><td>Northern<td>1<td>2<td>2022<tr><td colspan=1000>all<tr></table>"
    )
    assert html_text.visible_text(table).split("\n") == [
        "Area      People in thousands  Year", "          men  women           2021", "Northern  1    2               2022", "all",
    ]
    assert html_text.visible_text("<table><td rowspan=0>a<td>b<tr><td>c<tr><td colspan=x>d</table><td>e") == "a  b\n   c\n   d\n\ne"


def test_pages_with_odd_rows(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (2, None, "y"), (None, "", None), (3, "<i hidden>b", "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = sorted(map(tuple, html_text.extract_text(pages).collect()), key=str)
    assert found == sorted([(1, "a"), (1, "a"), (2, None), (None, ""), (3, "")], key=str)
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_subwords_equal_the_library():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from areastats.llm import subwords

    with open(subwords.default_model(), "rb") as file:
        coder = subwords.PieceCoder(file.read())
    texts = [t for t in ODD if t is not None] + ["Hello  world,\n\tnaïve 日本 🙂 12345", "the quick brown fox"]
    chance = random.Random(5)
    texts += ["".join(chance.choice("abcdehinorst日é🙂") for _ in range(n)) for n in (255, 256, 257, 30_000)]
    ids = coder.encode(texts)
    assert [i.tolist() for i in ids] == coder.model.encode(texts)
    assert [coder.decode(i) for i in ids] == texts


class ScoredPieces:
    """A model in which every piece has a score of its own and no bytes stand for unknown characters."""

    def __init__(self, model_proto):
        self.pieces = [("<unk>", 0.0), *model_proto]

    def get_piece_size(self):
        return len(self.pieces)

    def id_to_piece(self, i):
        return self.pieces[i][0]

    def get_score(self, i):
        return self.pieces[i][1]

    def piece_to_id(self, piece):
        return next((i for i, (p, _) in enumerate(self.pieces) if p == piece), 0)

    def unk_id(self):
        return 0

    def is_unknown(self, i):
        return i == 0

    def is_byte(self, i):
        return False

    is_control = is_unused = is_byte

    def normalize(self, text):
        return text


def test_highest_total_score_wins(monkeypatch):
    from areastats.llm import subwords

    chance = random.Random(11)
    parts = {"".join(chance.choice("abc") for _ in range(chance.randint(1, 4))) for _ in range(40)} | set("abc")
    pieces = [(p, -chance.uniform(1, 9)) for p in sorted(parts)]
    monkeypatch.setattr(subwords, "SentencePieceProcessor", ScoredPieces)
    coder = subwords.PieceCoder(pieces)
    assert not coder.merges
    scores = dict(pieces)

    def highest(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[i] + scores[text[i:end]] for i in range(max(0, end - 4), end) if text[i:end] in scores))
        return best[-1]

    texts = ["".join(chance.choice("abc") for _ in range(n)) for n in (1, 2, 7, 7, 40, 256, 257, 900)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        found = [coder.pieces[i] for i in ids.tolist()]
        assert "".join(found) == text
        assert sum(scores[p] for p in found) == pytest.approx(highest(text))


def test_fixed_patterns():
    text = "a@b@c.de x 1.2.3.4 x 1.2.3.999 x 4111 1111 1111 1111 x +1 (017) 555-7713 x 4111111111111112"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]


def test_field_on_unseen_examples():
    field, right, wrong = personal_data.trained_field(), 0, 0
    for text, truth in personal_data.made_up_examples(150, seed=77):
        found = set(field.decode(text, 0, len(text)))
        right += len(found & set(truth))
        wrong += len(found ^ set(truth))
    assert right > 20 * wrong


def test_packing_without_conflicts():
    pieces = [(i, 1 + 37 * i % 250, i % 5, i // 2) for i in range(300)]
    placed, by_sequence = packing.best_fit(pieces, 100), {}
    for at, _, doc, _, length in placed:
        by_sequence.setdefault(at, []).append((doc, length))
    for members in by_sequence.values():
        assert sum(n for _, n in members) <= 100
        assert len({d % 5 for d, _ in members}) == len({d // 2 for d, _ in members}) == len(members)
    assert sum(length for *_, length in placed) == sum(p[1] for p in pieces)


def test_near_copies_in_different_sequences(spark, tmp_path):
    passage = [f"word{i}" for i in range(100)]
    # Near copies from different sources, some without an id; one id with two texts; texts without words.
    rows = [(i if i < 8 else None, " ".join([*passage, f"end{i}"]), f"source{i}") for i in range(10)]
    rows += [(0, "another text of the first id", "source10"), (20, "", "source11"), (21, None, "source12")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = jobs.packed_documents(spark, str(tmp_path)).collect()
    assert sorted(r.piece_length for r in placed) == [0, 0, 6] + [101] * 10
    assert len({r.sequence_id for r in placed if r.piece_length == 101}) == 10


def test_snapshots_collapse(spark):
    turns = [(c, t, "user", f"said {t}") for c, n in ((1, 2), (2, 5), (3, 5), (4, 600)) for t in range(n)]
    turns += [(5, 0, None, "other"), (5, 0, None, "other"), (6, None, "user", "lost"), (None, 1, "user", "lost")]
    rows = conversations.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.part, r.n_turns) for r in rows.collect()) == [(4, 0, 256), (4, 1, 256), (4, 2, 88), (5, 0, 1)]
    clashing = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns({"part": F.lit("x"), "copies": F.lit(0)})
    whole = conversations.format_conversations(clashing, part_turns=1000)
    assert sorted((r.conv_id, r.part, r.n_turns) for r in whole.collect()) == [(4, 0, 600), (5, 0, 1)]
    assert conversations.format_conversations(clashing.limit(0)).collect() == []


def test_url_rules(spark):
    rows = ["http://A.Example.net/en/1", "https://x.net/", "http://x.net", "http://b.org/fr/2?q=1", "nothing", None, "http://myexample.com/de/"]
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("x.net", "/", "net/"), 2: ("x.net", "", None), 3: ("b.org", "/fr/2", "org/fr/"),
        4: ("", "", None), 5: ("", "", None), 6: ("myexample.com", "/de/", None),
    }


def test_every_suffix_has_its_share(spark):
    hosts = [f"a.s{i}" for i in range(300)] + ["b.s0"] * 99 + [""]
    rows = [(i, f"http://{h}/", h, "/", None) for i, h in enumerate(hosts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, path string, rule string")
    shares = {r.page_id: r.suffix_share for r in urls._features(pages).collect()}
    assert shares == {i: (100 if h.endswith(".s0") else 1) / 400 for i, h in enumerate(hosts)}


def test_search_equals_all_products(spark):
    rows = [(i, [((i * k * 7919) % 101 - 50) / 40 for k in range(1, 9)]) for i in range(90)] + [(100, None), (120, [None] * 8), (140, [float("nan")] * 8)]
    codes = {i: [int(64 * x // 1) for x in v] for i, v in rows[:90]}
    want = set()
    for q in range(0, 90, 20):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], v, strict=True)), i) for i, v in codes.items() if i != q)
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()} == want


def test_search_among_repeated_large_and_odd_vectors(spark):
    vectors = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2e6, 1.0]), (2, [3e6, 5.0]), (3, [3e6, 7.0]), (3, [3e6, 7.0]), (4, []), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, score int")
    first = [(1, 2, 64 * 64 * 3_000_000), (2, 3, 64 * 64 * 3_000_000), (3, 3, 64 * 64 * 3_000_000), (4, 1, 64 * 64 * 2_000_000), (5, 4, 0)]
    second = [(1, 3, 64 * 64 * 7), (2, 3, 64 * 64 * 7), (3, 2, 64 * 64 * 5), (4, 1, 64 * 64), (5, 4, 0)]
    assert sorted(tuple(r)[1:] for r in search.top_products(df).collect()) == sorted(first + second)
    assert search.top_products(df.limit(0)).collect() == []
    with pytest.raises(Exception, match="too large"):
        search.top_products(spark.createDataFrame([(0, [1e300])], "vec_id long, embedding array<double>")).collect()


def test_products_are_exact_or_fail():
    import numpy as np

    for size in (2**20, 2**30, 2**31 - 1):
        a, b = np.array([[size, -size + 1], [3, 5]]), np.array([[size, size - 1], [-1, 1]])
        assert search.products(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    with pytest.raises(OverflowError):
        search.products(np.array([[2**40]]), np.array([[2**40]]))


def test_classifier_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/../sf0.01/{name}.parquet") for name in ("documents", "labels"))
    scored = quality_model.score_quality(docs, quality_model.train(docs, labels)).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.95 * len(scored) > 0


def test_classifier_collects_no_more_than_its_limit(spark, monkeypatch):
    good, bad = "a clear and useful sentence about rivers. ", "BUY!!! $$$ now now "
    rows = [(i, (good if i % 2 else bad) * 60) for i in range(40)]
    docs = spark.createDataFrame([*rows, *rows, (None, good), (41, None), (43, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(44)], "doc_id long, quality int")
    used = []
    fit = quality_model.PassageAttention.fit
    monkeypatch.setattr(quality_model.PassageAttention, "fit", lambda self, x, first, y: used.append((len(x), len(y))) or fit(self, x, first, y))
    quality_model.train(docs, labels)
    scored = quality_model.score_quality(docs, quality_model.train(docs, labels))
    assert scored.count() == 83 and scored.where("score is null or score < 0 or score > 1").count() == 0
    assert quality_model.score_quality(docs.limit(0), quality_model.train(docs, labels)).collect() == []
    monkeypatch.setattr(quality_model, "SAMPLE_PASSAGES", used[0][0] // 2)
    quality_model.train(docs, labels)
    assert used[0][1] <= 42 and 0 < used[-1][0] <= used[0][0] // 2
    with pytest.raises(ValueError, match="no labelled"):
        quality_model.train(docs.limit(0), labels)


def test_words_are_counted_between_any_blanks(spark):
    from areastats.llm.jobs import words_in

    texts = ["one\n", "\n", "", None, " a\tb \r\n", "no\u00a0break", "x"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    assert [r.n for r in df.orderBy("i").select(words_in("text").alias("n")).collect()] == [1, 0, 0, 0, 2, 1, 1]
