"""Document quality rules by distribution divergence, in DataFrame functions only.

A document's histogram of character classes and its histogram of common words are compared
with the usual ones of each language.  Running text lies close to one of them; lists,
tables, shouting and symbol noise lie far from all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.session import ensure_checkpoint_dir

#: The most common function words of written English, French, German and Spanish, small letters.
COMMON_WORDS = (
    "the of and to in is that this "
    "de la le et les des en un pour "
    "der die und den von zu das mit "
    "el los que por con no se una"
).split()
#: Shares of a text's characters that are compared; small letters are most of the rest.
CHARACTER_CLASSES = ("white space", "capitals", "digits", "punctuation", "beyond ASCII")
#: Documents with fewer words are not judged by their histograms.
MIN_WORDS = 50
#: Largest Jensen-Shannon distances to the closest language (0 same, 1 nothing in common).
#: A short text's word histogram strays by chance, so its limit is BASE + STRAY / sqrt(words).
MAX_CHARACTER_DISTANCE = 0.25
WORD_DISTANCE_BASE, WORD_DISTANCE_STRAY = 0.06, 2.5
#: The mean of n documents strays by chance; this, divided by n, is taken off distances to a text's own language.
OWN_LANGUAGE_SLACK = 1.0
#: Texts are also compared with other languages, in case theirs is misnamed.  This, divided by the other
#: language's share of the documents, is added to the distance, so a rare one hardly vouches for others.
OTHER_LANGUAGE_DOUBT = 0.001

_SPACE = r"\x20\x09-\x0D"
#: A window's position takes the low bits of its sort key, its hash the others.
_POSITION_BITS = 28


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document with its statistics and the verdict ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    describe the whole text.  ``base_failed`` marks texts of fewer than 50 words and texts
    where more than half the words stand in repeated three-word windows; they are never
    kept.  The others are kept unless a histogram is too far from all languages
    (``character_distance``, ``word_distance``; null where nothing was compared).  A text's own
    language counts as closer the fewer documents it has, down to one that is always close enough;
    another counts as farther the rarer it is.  Texts without a language are compared with every
    language alike.  A null text has no words.
    """
    return _judged(docs, id_col, text_col, lang_col).drop("text_hash")


def keep_passing(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    rejected = _judged(docs, id_col, text_col, lang_col).where("not kept").select("doc_id", "text_hash").distinct()
    same = docs[id_col].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(_text(text_col)) == rejected["text_hash"])
    return docs.join(rejected, same, "left_anti")


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def _judged(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    measured = text_statistics(docs, id_col, text_col, lang_col).checkpoint()
    judged = measured.crossJoin(F.broadcast(language_references(measured)))
    own = F.when(F.col("lang").isNull(), 0.0)
    weighed = F.transform("languages", lambda known: F.struct(
        known["characters"].alias("characters"), known["words"].alias("words"),
        own.when(known["lang"] == F.col("lang"), -known["slack"]).otherwise(known["doubt"]).alias("added"),
    ))
    # What is added may already rule a language out.
    judged = judged.withColumn("languages", F.when(F.col("n_words") >= MIN_WORDS, F.filter(weighed, lambda known: known["added"] < 1)))
    for part, distance in (("characters", "character_distance"), ("words", "word_distance")):
        judged = judged.withColumn(distance, nearest(part, "languages"))
    verdict = F.coalesce(F.col("character_distance") <= MAX_CHARACTER_DISTANCE, F.lit(True))
    limit = WORD_DISTANCE_BASE + WORD_DISTANCE_STRAY / F.sqrt(F.greatest("n_words", F.lit(1)))
    verdict &= F.coalesce(F.col("word_distance") <= limit, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & verdict).drop("lang", "languages", "characters", "words")


def text_statistics(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Counts of every text and its two histograms as shares."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), _text(text_col).alias("text"))
    # One blank between words, so that a plain split does.
    spaced = F.btrim(F.regexp_replace("text", f"[{_SPACE}]{{2,}}|[\\x09-\\x0D]", " "))
    rows = rows.withColumn("spaced", spaced)
    rows = rows.withColumn("tokens", F.when(F.col("spaced") != "", F.split("spaced", " ")).otherwise(F.array().cast("array<string>")))
    rows = rows.withColumn("common", F.filter("tokens", lambda w: w.isin(COMMON_WORDS)))
    # Small letters and blanks are most of a text; the other characters are counted without them.
    rows = rows.withColumn("marks", F.regexp_replace("text", r"[a-z\x20]+", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    rows = rows.select(
        "*",
        F.size("tokens").cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", "tokens")).cast("long").alias("word_chars"),
        _count("marks", r"#*$%&|<>").alias("n_symbols"),
        lines.alias("lines"),
        F.array(*(_count("marks", c) for c in ("A-Z", "0-9", r"!-/:-@\[-`{-~", r"^\x00-\x7F"))).alias("classes"),
        F.transform(F.lit(COMMON_WORDS), lambda w: F.size("common") - F.size(F.array_remove("common", w))).alias("counts"),
        _windows("tokens", F.sequence(F.lit(0), F.size("tokens") - 3), 1).alias("windows"),
    )
    # Windows whose short hashes agree are compared once more under another hash.
    rows = rows.withColumn("found", _repeated("windows"))
    rows = rows.withColumn("windows", F.when(F.size("found") > 0, _windows("tokens", F.col("found"), 2)))
    rows = rows.withColumn("found", F.sort_array(_repeated("windows")))
    steps = F.transform("found", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("found", i + 1) - p, F.lit(3))))
    repeated = F.coalesce(F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0))
    rows = rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), F.xxhash64("text").alias("text_hash"),
        _shares(F.concat(F.array(F.char_length("text") - F.col("word_chars")), "classes"), F.char_length("text")).alias("characters"),
        _shares(F.col("counts"), F.col("n_words")).alias("words"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def _count(text: str, characters: str) -> Column:
    """How many of a text's characters belong to a class."""
    others = characters[1:] if characters[0] == "^" else f"^{characters}"
    return F.char_length(F.regexp_replace(text, f"[{others}]+", "")).cast("long")


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of the total, with the share of all else at the end."""
    whole = F.greatest(total, F.lit(1)).cast("double")
    shares = F.transform(counts, lambda c: c / whole)
    rest = F.greatest(F.lit(0.0), F.aggregate(shares, F.lit(1.0), lambda left, s: left - s))
    return F.concat(shares, F.array(rest))


def _windows(words: str, positions: Column, seed: int) -> Column:
    """Sorted keys of the three-word windows at ``positions``: hash above, position below."""

    def key(i: Column) -> Column:
        value = F.xxhash64(F.lit(seed), F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.shiftleft(value, _POSITION_BITS).bitwiseOR(i.cast("long"))

    return F.when(F.size(words) >= 3, F.sort_array(F.transform(positions, key)))


def _repeated(keys: str) -> Column:
    """Positions of the windows whose hash another window shares."""

    def alike(key: Column, i: Column) -> Column:
        # Equal high bits cancel out; at either end there is no neighbour, which counts as none alike.
        same = [F.shiftrightunsigned(F.get(keys, j).bitwiseXOR(key), _POSITION_BITS) == 0 for j in (i - 1, i + 1)]
        return same[0] | same[1]

    low = (1 << _POSITION_BITS) - 1
    return F.transform(F.filter(keys, alike), lambda k: k.bitwiseAND(F.lit(low)).cast("int"))


def language_references(measured: DataFrame) -> DataFrame:
    """One row, whose ``languages`` hold the mean histograms of every language and how far to trust them."""
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "words": len(COMMON_WORDS) + 1}
    usable = measured.where(f"lang is not null and not base_failed and n_words >= {MIN_WORDS}")
    means = [F.avg(F.get(part, F.lit(i))).alias(f"{part}_{i}") for part, n in sizes.items() for i in range(n)]
    by_lang = usable.groupBy("lang").agg(F.count("*").alias("n"), *means)
    histograms = [F.array(*(f"{part}_{i}" for i in range(n))).alias(part) for part, n in sizes.items()]
    by_lang = by_lang.crossJoin(F.broadcast(usable.agg(F.count("*").alias("total"))))
    slack = (OWN_LANGUAGE_SLACK / F.col("n")).alias("slack")
    doubt = (OTHER_LANGUAGE_DOUBT * F.col("total") / F.col("n")).alias("doubt")
    return by_lang.agg(F.collect_list(F.struct("lang", slack, doubt, *histograms)).alias("languages"))


def nearest(part: str, references: str) -> Column:
    """The smallest Jensen-Shannon distance between a histogram and the references' ones, with what each adds.

    Null if there are no references.
    """

    def term(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def distance(q: Column) -> Column:
        parts = F.zip_with(part, q, lambda a, b: term(a, (a + b) / 2) + term(b, (a + b) / 2))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda s, x: s + x) / 2))

    found = F.array_min(F.transform(references, lambda known: distance(known[part]) + known["added"]))
    return F.when(found.isNotNull(), F.greatest(F.lit(0.0), found))
