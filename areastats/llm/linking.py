"""Connects documents whose sets are similar, given groups of possible partners.

A *class* stands for all documents with the same set.  A group holds the classes that share
some feature; two similar classes must share at least one group.  Groups may be very large,
so pairs are never written out for a whole group at once:

1. Each class is compared with one *leader*: of the classes that share a group with it and look
   near enough, the one that shares most with others.  Among copies that is usually their original.
2. The followers of a leader are compared by what they lack of its set and what they have besides.
   These differences are short and give the exact similarity, so texts move only once.
3. In a group that still holds several components, two classes yet to be compared can't both
   lie in its largest one.  So it is enough to compare the others, the *pivots*, with all that
   follow another leader.  Large numbers of pivots are taken in several rounds, as those found
   connected need no more comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.components import components, stored

#: Pivots of a group compared in the first round, and their growth from round to round.
PIVOTS, PIVOT_GROWTH = 64, 8
#: Bits of the filter that tells which texts are needed; more texts make it let others through.
FILTER_BITS = 24
#: Rows of long texts handled together, and set members of a leader's followers that are.
SLICE_ROWS, SHARE_MEMBERS = 500, 8_000_000

#: Builds the sorted set of every text of a column.
Sets = Callable[[pa.Array], Iterator[np.ndarray]]


def connect(docs: DataFrame, classes: DataFrame, members: DataFrame, near: str, sets: Sets, percent: int, alike: str = "") -> DataFrame:
    """(node, root) of the classes that have links; root is the smallest class they reach.

    ``docs`` are rows (doc_id, text_hash, text), ``classes`` rows (class, doc_id, text_hash, size,
    marks) and ``members`` distinct rows (group, class, count) of the groups with several members;
    those of other classes don't count.  ``near`` is a condition on ``size`` and ``marks`` of one
    class and ``size_a`` and ``marks_a`` of the other that every similar pair meets.  ``alike`` is a second one, on ``size`` and a longer column ``details`` of ``classes``,
    for the pairs that meet the first.  ``sets`` builds the set of each text.
    """
    facts = classes.select("class", "size", "marks")
    # One row for each class keeps its groups in little room.
    members = members.groupBy("class").agg(F.sum("count").alias("score"), F.collect_set("group").alias("groups"))
    members = members.join(facts.select("class"), "class").checkpoint().select(F.explode("groups").alias("group"), "class", "score")
    leaders = members.groupBy("group").agg(F.max(F.struct("score", "class")).alias("lead"))
    led = members.join(leaders, "group").where("lead.class <> class")
    led = led.select(F.col("class").alias("b"), F.col("lead.class").alias("a"), F.col("lead.score").alias("score")).distinct()
    led = led.join(_named(facts, "a"), "a").join(facts.withColumnRenamed("class", "b"), "b").where(near)
    led = _still_near(led.select("a", "b", "score", "size"), classes, alike)
    led = led.groupBy("b").agg(F.max(F.struct("score", "a", "size")).alias("lead"))
    led = stored(led.select("lead.a", "b", "lead.size"))
    compared = differences(with_texts(docs, classes, led.select("a", "b")), sets, percent).checkpoint()
    links = compared.where("linked").select("a", "b").unionByName(_among_followers(compared, led, percent))
    known = components(links)
    members = members.drop("score").join(led.select(F.col("b").alias("class"), F.col("a").alias("leader")), "class", "left")
    members = members.withColumn("leader", F.coalesce("leader", "class"))
    pivots = PIVOTS
    while True:
        rest = members.join(known.withColumnRenamed("node", "class"), "class", "left")
        rest = rest.withColumn("root", F.coalesce("root", "class"))
        roots = rest.groupBy("group", "root").count()
        open_ = roots.groupBy("group").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("roots"))
        rest = stored(rest.join(open_.where("roots > 1").drop("roots"), "group"))
        order = Window.partitionBy("group").orderBy("class")
        chosen = rest.where("root <> main").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= pivots + 1)
        more = chosen.where(F.col("rank") > pivots).select("group")
        chosen = chosen.where(F.col("rank") <= pivots).join(facts, "class")
        pairs = (
            rest.join(facts, "class")
            .join(chosen.select("group", *(F.col(c).alias(f"{c}_a") for c in ("class", "leader", "root", "size", "marks"))), "group")
            .where("root <> root_a and leader <> leader_a and leader <> class_a and leader_a <> class").where(near)
            .select(F.greatest("class", "class_a").alias("b"), F.least("class", "class_a").alias("a")).distinct()
        )
        pairs = _still_near(pairs, classes, alike).checkpoint()
        if not pairs.isEmpty():
            found = differences(with_texts(docs, classes, pairs), sets, percent).where("linked").select("a", "b")
            known = components(known.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))
        # Pivots have met everyone in their group; a group without further ones is done.
        members = rest.join(more, "group", "left_semi").join(chosen, ["group", "class"], "left_anti")
        members = stored(members.select("group", "class", "leader"))
        if members.isEmpty():
            return known
        pivots *= PIVOT_GROWTH


def _named(facts: DataFrame, side: str) -> DataFrame:
    return facts.select(F.col("class").alias(side), F.col("size").alias("size_a"), F.col("marks").alias("marks_a"))


def _still_near(pairs: DataFrame, classes: DataFrame, alike: str) -> DataFrame:
    """The rows of ``pairs`` (a, b and others) that meet the condition ``alike``, if there is one."""
    if not alike:
        return pairs
    details = classes.select("class", F.col("size").alias("n"), "details")
    both = pairs.join(details.toDF("a", "n_a", "details_a"), "a").join(details.toDF("b", "n_b", "details_b"), "b")
    both = both.select(F.struct(*pairs.columns).alias("pair"), F.col("n_a").alias("size_a"), "details_a", F.col("n_b").alias("size"), F.col("details_b").alias("details"))
    return both.where(alike).select("pair.*")


def _among_followers(compared: DataFrame, led: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the followers of each leader that keep its similar followers connected.

    The followers of a leader with very many are dealt into shares of bounded size.  Those that
    are not linked to the leader itself visit every share.
    """
    shares = led.groupBy("a").agg(F.ceil(F.sum("size") / SHARE_MEMBERS).cast("int").alias("shares"), F.count("*").alias("n"))
    rows = compared.join(shares.where("n > 1").drop("n"), "a")
    own = F.array(F.pmod(F.xxhash64("b"), "shares").cast("int"))
    rows = rows.withColumn("share", F.explode(F.when(F.col("linked"), own).otherwise(F.sequence(F.lit(0), F.col("shares") - 1))))

    def link(table: pa.Table) -> pa.Table:
        names = table["b"].to_numpy()
        labels = names.copy()
        if not all(linked := table["linked"].to_pylist()):
            gone = np.array([np.frombuffer(g, np.uint8) for g in table["gone"].to_pylist()])
            new = table["new"].combine_chunks()
            starts, new = new.offsets.to_numpy() - new.offsets[0].as_py(), new.flatten().to_numpy()
            whole = table["whole"][0].as_py()
            sizes = whole - np.bitwise_count(gone).sum(axis=1, dtype=np.int64) + np.diff(starts)
            sums = np.zeros(len(new) + 1, np.int64)
            for i in np.flatnonzero(~np.array(linked)):
                np.cumsum(np.isin(new, new[starts[i] : starts[i + 1]]), out=sums[1:])
                both = whole - np.bitwise_count(gone | gone[i]).sum(axis=1, dtype=np.int64) + sums[starts[1:]] - sums[starts[:-1]]
                near = np.unique(labels[100 * both >= percent * (sizes + sizes[i] - both)])
                labels[np.isin(labels, near)] = near[0]
        moved = labels != names
        return pa.table({"a": labels[moved], "b": names[moved]})

    columns = rows.select("a", "share", "b", "linked", "whole", "gone", "new")
    return columns.groupBy("a", "share").applyInArrow(link, "a long, b long")


def with_texts(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``text_a`` and ``text_b``, a text of each class.

    ``docs`` are rows (doc_id, text_hash, text); ``classes`` name one of them for each class.
    Both the id and the text's hash must match, so rows that share an id don't mix.
    """
    rows = classes.select("class", F.xxhash64("doc_id", "text_hash").alias("row"))
    wanted = pairs.join(rows.toDF("b", "row_b"), "b").join(rows.toDF("a", "row_a"), "a").checkpoint()
    texts = mentioned(
        docs.select(F.xxhash64("doc_id", "text_hash").alias("row"), "text"),
        wanted.select(F.explode(F.array("row_a", "row_b")).alias("row")),
    ).where("maybe").drop("maybe")
    leaders = wanted.select("a", F.col("row_a").alias("row")).distinct().join(texts, "row")
    followers = wanted.select("a", "b", F.col("row_b").alias("row")).join(texts, "row")
    return followers.select("a", "b", F.col("text").alias("text_b")).join(leaders.select("a", F.col("text").alias("text_a")), "a")


def mentioned(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe``: false where the number ``row`` doesn't occur in ``asked``.

    It is true for all others and few besides.  A bitmap of fixed size (2 MB) stands for the
    numbers asked for, so most rows are told apart without a shuffle.
    """
    cell = F.shiftrightunsigned("row", 64 - FILTER_BITS)
    bits = asked.select((cell + 1).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")).collect()
    words = [(int(b.bucket) - 1, np.frombuffer(bytes(b.bits), np.int64).tolist()) for b in bits]
    words = rows.sparkSession.createDataFrame(words, "bucket long, words array<long>")
    cells = rows.withColumns({"bucket": F.shiftright(cell, 15), "place": cell.bitwiseAND(F.lit((1 << 15) - 1))})
    there = F.expr("coalesce(getbit(words[cast(place div 64 as int)], cast(place % 64 as int)) = 1, false)")
    return cells.join(F.broadcast(words), "bucket", "left").select(*rows.columns, there.alias("maybe"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def differences(pairs: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Compares the full sets of rows (a, b, text_a, text_b).

    Returns ``a``, ``b``, ``linked`` (whether they have a similarity of ``percent`` or more),
    ``whole`` (members of a's set), ``gone`` (a bit for each of them that b lacks) and ``new``
    (b's other members).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names = batch["a"].to_pylist()
            # Rows of one leader follow each other, so its set is built once.
            starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            leaders = iter(sets(batch["text_a"].take(pa.array(starts, pa.int64()))))
            rows = []
            for i, y in enumerate(sets(batch["text_b"])):
                if i == 0 or names[i] != names[i - 1]:
                    x = next(leaders)
                lacks, new = ~_within(x, y), y[~_within(y, x)]
                both = len(y) - len(new)
                linked = 100 * both >= percent * (len(x) + len(new))
                rows.append((linked, len(x), np.packbits(lacks).tobytes(), new.view(np.int64)))
            linked, whole, gone, new = zip(*rows, strict=True) if rows else ((),) * 4
            columns = [pa.array(linked, pa.bool_()), pa.array(whole, pa.int64()), pa.array(gone, pa.binary()), pa.array(new, pa.list_(pa.int64()))]
            yield pa.record_batch([batch["a"], batch["b"], *columns], ["a", "b", "linked", "whole", "gone", "new"])

    schema = "a long, b long, linked boolean, whole long, gone binary, new array<long>"
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, schema)


def _within(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each member of a sorted set, whether another one holds it."""
    at = np.searchsorted(y, x)
    return y[np.minimum(at, len(y) - 1)] == x
