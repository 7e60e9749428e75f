"""Near copies of documents by MinHash sketches that fill in few rounds.

A sketch has a fixed number of coordinates.  In each of the first rounds every member of a
set is hashed to one coordinate and leaves a value there; the smallest value of the earliest
round stays.  A last series of rounds gives each coordinate that is still empty the smallest
value of all members, so none stays empty however small the set is.  Two sets agree in a
coordinate with a probability equal to their Jaccard similarity, and the number of equal
coordinates is concentrated around its mean as if they were independent.

Sketches are cut into bands.  Documents with an equal band may be near copies; a few bits of
all coordinates tell which pairs are worth a comparison of their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.llm.components import stored
from areastats.llm.linking import connect, slices
from areastats.llm.shingles import mix, shingle_sets, signatures
from areastats.session import ensure_checkpoint_dir

#: Bands of a sketch and coordinates of each.  Of pairs with a similarity of 0.85 they miss one
#: in four million, of more similar ones fewer.
BANDS, BAND_ROWS = 32, 6
COORDINATES = BANDS * BAND_ROWS
#: Share of similar pairs that the comparison of sketch bits may miss.
MISSED = 1e-7


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, words: int = 3
) -> DataFrame:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id``,
    the smallest id reachable by links, its own included, and ``kept``, whether that is its own.
    Null and wordless texts have an empty set, link with nothing and are kept.  Repeated rows
    appear as often as they come in.  A row without an id gets the component of its copies; where
    no copy has an id, ``component_id`` is null and ``kept`` true.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"], words))
            values = sketches(sets)
            columns = {
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "class": pa.array(signatures(sets), mask=np.array([not len(s) for s in sets])),
                "marks": pa.array(list(_marks(values)), pa.list_(pa.int64())),
                "bands": pa.array(list(_bands(values)), pa.list_(pa.int64())),
            }
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], *columns.values()], ["doc_id", "text_hash", *columns])

    schema = "doc_id long, text_hash long, n_shingles long, class long, marks array<long>, bands array<long>"
    described = docs.mapInArrow(describe, schema).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    facts = (F.any_value(c).alias(n) for c, n in (("n_shingles", "size"), ("marks", "marks"), ("bands", "bands")))
    classes = described.where("class is not null").groupBy("class").agg(first, *facts)
    classes = classes.select("class", "first.doc_id", "first.text_hash", "size", "marks", "bands").checkpoint()
    # Classes of one document and of many count alike from here on.
    members = classes.select(F.explode("bands").alias("group"), "class")
    members = stored(members.join(members.groupBy("group").count().where("count > 1"), "group"))
    differ = " + ".join(f"bit_count(marks[{i}] ^ marks_a[{i}])" for i in range(COORDINATES // 64))
    near = f"100 * least(size, size_a) >= {percent} * greatest(size, size_a) and {differ} <= {most_different_bits(percent)}"
    sets = lambda texts: shingle_sets(texts, words)
    known = connect(docs, classes, members, near, sets, percent)
    joined = known.join(classes.select(F.col("class").alias("node"), "doc_id"), "node")
    lowest = joined.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    linked = joined.join(lowest, "root").select(F.col("node").alias("class"), "lowest")
    named = classes.select("class", "doc_id").join(linked, "class", "left")
    named = named.select("class", F.coalesce("lowest", "doc_id").alias("component_id"))
    found = described.select("doc_id", "n_shingles", "class")
    full = found.where("class is not null").join(named, "class")
    # Documents without words share no class, so that they do not meet in one partition.
    empty = found.where("class is null").withColumn("component_id", F.col("doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")
    return full.unionByName(empty).select("doc_id", "n_shingles", "component_id", kept)


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One sketch of ``size`` coordinates for each set of 64-bit hashes; zeros for an empty set."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    found = np.full((len(sets), size), empty)
    found[[i for i, s in enumerate(sets) if not len(s)]] = 0
    open_ = np.array([i for i, s in enumerate(sets) if len(s)], np.int64)
    lengths = np.array([len(s) for s in sets], np.int64)
    for turn in range(2 * size):
        if not len(open_):
            break
        members = np.concatenate([sets[i] for i in open_])
        hashes = mix(members, 101 + turn)
        # Values of an earlier round are smaller, so a filled coordinate stays as it is.
        values = (np.uint64(turn) << np.uint64(54)) | (hashes >> np.uint64(10))
        if turn < size:
            places = np.repeat(open_ * size, lengths[open_]) + ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(found.reshape(-1), places, values)
        else:
            starts = np.concatenate([[0], np.cumsum(lengths[open_])[:-1]])
            column = found[:, turn - size]
            column[open_] = np.minimum(column[open_], np.minimum.reduceat(values, starts))
        open_ = open_[(found[open_] == empty).any(axis=1)]
    return found


def _bands(values: np.ndarray) -> np.ndarray:
    """A number for each band of each sketch."""
    parts = mix(values, 7).reshape(len(values), BANDS, BAND_ROWS)
    whole = np.zeros(parts.shape[:2], np.uint64)
    for k in range(BAND_ROWS):
        whole = mix(whole + parts[:, :, k], 1 + k)
    return (whole ^ mix(np.arange(BANDS, dtype=np.uint64), 9)).view(np.int64)


def _marks(values: np.ndarray) -> np.ndarray:
    """One bit of every coordinate, packed into 64-bit numbers."""
    return np.packbits((mix(values, 8) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def most_different_bits(percent: int, bits: int = COORDINATES) -> int:
    """How many of ``bits`` sketch bits may differ in a similar pair, but for a share of ``MISSED``.

    Bits of a pair with similarity s differ with a probability of (1 - s) / 2 each.
    """
    p = (100 - percent) / 200
    more, most = 0.0, bits
    while most > 0 and more + (here := math.comb(bits, most) * p**most * (1 - p) ** (bits - most)) <= MISSED:
        more, most = more + here, most - 1
    return most
