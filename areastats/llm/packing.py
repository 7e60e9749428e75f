"""Best-fit packing of documents into fixed-length training sequences, with conflicts.

Two pieces conflict if they come from the same source or the same cluster of copies.  Open
sequences are ordered by the room they have left and carry a bitmap of their sources and
one of their clusters; a piece goes to the tightest one that has room and no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Pieces packed together in one group; sequences never span groups.
GROUP_PIECES = 20_000

_RESULT = "sequence_id string, position int, doc_id long, piece_start long, piece_length long"


def pack(
    docs: DataFrame, length: Column, cluster: Column, id_col: str = "doc_id", source_col: str = "source", capacity: int = CAPACITY
) -> DataFrame:
    """Assigns every document to sequences of at most ``capacity`` units (such as words).

    Returns one row per piece: ``sequence_id``, ``position`` in the sequence, ``doc_id``,
    ``piece_start`` and ``piece_length``.  A document longer than ``capacity`` fills
    sequences of its own and only its last piece shares one.  Documents of null or zero
    length get one row with an empty piece and no sequence.  Null sources and clusters
    conflict with nothing.  Repeated rows are packed as often as they come.

    Documents are dealt at random into groups of about ``GROUP_PIECES``, so a frequent source is
    spread over all of them and every group is packed on its own in bounded memory.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    size = F.greatest(F.coalesce(length.cast("long"), F.lit(0)), F.lit(0))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), size.alias("length"),
        F.xxhash64(F.col(source_col)).alias("source"), F.col(source_col).isNull().alias("any_source"),
        F.xxhash64(cluster).alias("cluster"), cluster.isNull().alias("any_cluster"),
    )
    rows = rows.select(
        "doc_id", "length",
        F.when(~F.col("any_source"), F.col("source")).alias("source"),
        F.when(~F.col("any_cluster"), F.col("cluster")).alias("cluster"),
    )
    groups = max(1, -(-rows.count() // GROUP_PIECES))
    mixed = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "length", F.lit("group")), F.lit(groups)).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group, part = [], None, 0
        for batch in batches:
            for *piece, at in zip(*(batch[c].to_pylist() for c in ("doc_id", "length", "source", "cluster", "group")), strict=True):
                if held and (at != group or len(held) >= 2 * GROUP_PIECES):
                    yield _table(best_fit(held, capacity), f"{group}-{part}")
                    held, part = [], part + 1 if at == group else 0
                held.append(piece)
                group = at
        if held:
            yield _table(best_fit(held, capacity), f"{group}-{part}")

    ordered = mixed.repartition("group").sortWithinPartitions("group", F.desc("length"), "doc_id", "source", "cluster")
    return ordered.mapInArrow(run, _RESULT)


def best_fit(pieces: list, capacity: int) -> list[tuple]:
    """Packs (doc_id, length, source, cluster), longest remainders first.

    Returns (sequence, position, doc_id, start, length); the sequence of an empty piece is None.
    """
    placed, count = [], 0
    bits: dict = {}
    sources: list[int] = []
    clusters: list[int] = []
    filled: list[int] = []
    #: (room left, sequence), ascending.
    open_: list[tuple[int, int]] = []

    def mark(value, kind: str) -> int:
        """The bit of a source or cluster in this group's bitmaps; none for a null."""
        return 0 if value is None else 1 << bits.setdefault((kind, value), len(bits))

    rest = []
    for doc, length, source, cluster in pieces:
        if not length:
            placed.append((None, 0, doc, 0, 0))
            continue
        full = length // capacity * capacity
        for start in range(0, full, capacity):
            placed.append((count, 0, doc, start, capacity))
            count += 1
            for state in (sources, clusters, filled):
                state.append(1)
        if length > full:
            rest.append((length - full, full, doc, source, cluster))
    repeats: dict = {}
    for *_, cluster in rest:
        repeats[cluster] = repeats.get(cluster, 0) + 1
    for length, start, doc, source, cluster in sorted(rest, key=lambda r: -r[0]):
        # A cluster with one piece in the group can't conflict and needs no bit.
        own, copies = mark(source, "source"), mark(cluster, "cluster") if repeats[cluster] > 1 else 0
        i = bisect_left(open_, (length, -1))
        while i < len(open_) and (sources[open_[i][1]] & own or clusters[open_[i][1]] & copies):
            i += 1
        if i < len(open_):
            room, at = open_.pop(i)
        else:
            room, at = capacity, count
            count += 1
            for state in (sources, clusters, filled):
                state.append(0)
        placed.append((at, filled[at], doc, start, length))
        sources[at] |= own
        clusters[at] |= copies
        filled[at] += 1
        if room > length:
            insort(open_, (room - length, at))
    return placed


def _table(placed: list[tuple], name: str) -> pa.RecordBatch:
    at, position, doc, start, length = zip(*placed, strict=True)
    names = [None if i is None else f"{name}-{i}" for i in at]
    columns = [pa.array(names, pa.string()), pa.array(position, pa.int32()), *(pa.array(c, pa.int64()) for c in (doc, start, length))]
    return pa.record_batch(columns, ["sequence_id", "position", "doc_id", "piece_start", "piece_length"])
