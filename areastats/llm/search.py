"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors of whole numbers are stored in blocks over ranges of an order that puts similar
vectors side by side.  A block knows the largest and smallest value of each component, which
bounds the score of everything in it.  Each query takes blocks by falling bound and stops
where the bound is below its k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import ensure_checkpoint_dir

#: Vectors in a block of the collection, queries in a block, and blocks searched in one go.
#: The collection travels once for every block of queries.
BLOCK_ROWS, QUERY_ROWS, SLAB_BLOCKS = 512, 4096, 32
#: Vectors of the sample that gives every query a first k-th score and orders the collection.
SAMPLE_ROWS, LEADERS = 2048, 64
#: Stands for no score.
NONE = np.iinfo(np.int64).min

_BLOCK = "block long, ids binary, vectors binary, high binary, low binary"


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns components into floor(64 * x); leaves out vectors with anything missing."""
    for batch in batches:
        ids, codes = [], []
        for key, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"], strict=True):
            values = vector.values
            if key is None or values is None or values.null_count:
                continue
            values = values.to_numpy(zero_copy_only=False)
            if np.isfinite(values).all():
                with np.errstate(over="ignore"):
                    code = np.floor(64 * values)
                if (np.abs(code) >= 2.0**63).any():
                    raise OverflowError(f"vector {key} has a component too large for whole-number scores")
                ids.append(key)
                codes.append(code.astype(np.int64).tobytes())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(codes, pa.binary())], ["vec_id", "code"])


def _matrix(codes: list[bytes], width: int) -> np.ndarray:
    """Codes as rows; shorter vectors end in zeros, which add nothing to a product."""
    return np.frombuffer(b"".join(c.ljust(8 * width, b"\0") for c in codes), np.int64).reshape(-1, width)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold all of them."""
    return values.astype(next(t for t in ("i1", "i2", "i4", "i8") if np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max)).tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * width)}").reshape(rows, width).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices; fails if one doesn't fit a long."""
    largest = a.shape[1] * max((max(int(a.max()), -int(a.min())) * max(int(b.max()), -int(b.min())) if a.size and b.size else 0), 1)
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    if largest < 2**63:
        return a @ b.T
    exact = a.astype(object) @ b.T.astype(object)
    if exact.max() >= 2**63 or exact.min() <= NONE:
        raise OverflowError("an inner product does not fit a long")
    return exact.astype(np.int64)


def _blocks(rows: DataFrame, width: int, size: int) -> DataFrame:
    """Packs neighbouring rows into blocks of at most ``size`` vectors."""

    def pack(batches):
        ids, codes = [], []

        def block(n):
            m = _matrix(codes[:n], width)
            key = hash((ids[0], n, len(ids))) & 0x7FFFFFFFFFFFFFFF
            high, low = m.max(axis=0), m.min(axis=0)
            data = [np.array(ids[:n], np.int64).tobytes(), *(_packed(x) for x in (m, high, low))]
            return pa.record_batch([pa.array([key]), *(pa.array([d], pa.binary()) for d in data)], ["block", "ids", "vectors", "high", "low"])

        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            codes += batch["code"].to_pylist()
            while len(ids) >= size:
                yield block(size)
                del ids[:size], codes[:size]
        if ids:
            yield block(len(ids))

    return rows.repartitionByRange("leader", "vec_id").sortWithinPartitions("leader", "vec_id").mapInArrow(pack, _BLOCK)


def top_products(
    vectors: DataFrame, k: int = 20, query_step: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every id divisible by ``query_step``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a query never finds its own id.  Null vectors and vectors with null or
    non-finite components take no part, nor do rows without an id.  Fewer than ``k`` others
    are all returned.  Repeated rows count as separate vectors but are asked for once.  If one id
    has different vectors, each of them gets its own ranks.  Shorter vectors end in zeros.  Scores
    are exact; one beyond a long fails.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    raw = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    coded = raw.mapInArrow(_coded, "vec_id long, code binary").checkpoint()
    sample = coded.orderBy(F.xxhash64("vec_id"), "vec_id", "code").limit(SAMPLE_ROWS).collect()
    width = max(1, (coded.agg(F.max(F.length("code"))).first()[0] or 0) // 8)
    sample_ids = np.array([r["vec_id"] for r in sample], np.int64)
    sample_matrix = _matrix([bytes(r["code"]) for r in sample], width)
    leaders = sample_matrix[:LEADERS].T.astype(np.float64)

    def follow(batches):
        """Names the leader that a vector has the largest product with."""
        for batch in batches:
            if batch.num_rows:
                nearness = _matrix(batch["code"].to_pylist(), width).astype(np.float64) @ leaders
                yield pa.record_batch([batch["vec_id"], batch["code"], pa.array(nearness.argmax(axis=1), pa.int64())], ["vec_id", "code", "leader"])

    led = coded.mapInArrow(follow, "vec_id long, code binary, leader long")
    blocks = _blocks(led, width, BLOCK_ROWS).checkpoint()
    wanted = led.where(F.col("vec_id") % query_step == 0).dropDuplicates(["vec_id", "code"])
    queries = _blocks(wanted, width, QUERY_ROWS).select(F.col("block").alias("group"), "ids", "vectors").checkpoint()
    slabs = max(1, -(-blocks.count() // SLAB_BLOCKS))

    def search(key, groups, found):
        ids = np.frombuffer(groups["ids"][0].as_py(), np.int64)
        own = _unpacked(groups["vectors"][0].as_py(), len(ids), width)
        rows = []
        for block in found.to_pylist():
            names = np.frombuffer(block["ids"], np.int64)
            rows.append((names, _unpacked(block["vectors"], len(names), width), *(_unpacked(block[c], 1, width) for c in ("high", "low"))))
        return _search(ids, own, rows, sample_ids, sample_matrix, k)

    # Every block of queries meets every slab of the collection once; both have a fixed size.
    numbers = F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))).alias("slab")
    asked = queries.select("*", numbers)
    placed = blocks.withColumn("slab", F.pmod(F.xxhash64("block"), F.lit(slabs)).cast("int"))
    pairs = placed.join(asked.select(F.col("group").alias("for_group"), F.col("slab").alias("for_slab")), F.col("slab") == F.col("for_slab"))
    best = asked.groupBy("group", "slab").cogroup(pairs.groupBy("for_group", "for_slab")).applyInArrow(search, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(ids, queries, blocks, sample_ids, sample, k: int) -> pa.Table:
    """The best candidates of a block of queries among some blocks of the collection."""
    first = products(queries, sample)
    first[ids[:, None] == sample_ids[None]] = NONE
    enough = first.shape[1] >= k
    # The k-th score within a part of the collection is a lower bound of the final one.
    limit = np.partition(first, -k, axis=1)[:, -k] if enough else np.full(len(ids), NONE)
    kept_score, kept_id = np.full((len(ids), k), NONE), np.full((len(ids), k), np.iinfo(np.int64).max)
    if blocks:
        bounds = _bounds(queries, *(np.concatenate([b[i] for b in blocks]) for i in (2, 3)))
        order = np.argsort(-bounds, axis=1, kind="stable")
        for step in range(len(blocks)):
            going = np.flatnonzero(bounds[np.arange(len(ids)), order[:, step]] >= limit)
            if not len(going):
                break
            for at in np.unique(order[going, step]):
                rows = going[order[going, step] == at]
                found, matrix = blocks[at][:2]
                score = products(queries[rows], matrix)
                score[ids[rows, None] == found[None]] = NONE
                all_score = np.hstack([kept_score[rows], score])
                all_id = np.hstack([kept_id[rows], np.broadcast_to(found, score.shape)])
                best = np.lexsort((all_id, -1 - all_score), axis=1)[:, :k]
                kept_score[rows] = np.take_along_axis(all_score, best, axis=1)
                kept_id[rows] = np.take_along_axis(all_id, best, axis=1)
                limit[rows] = np.maximum(limit[rows], kept_score[rows, -1])
    row, column = np.nonzero((kept_score > NONE) & (kept_score >= limit[:, None]))
    # Different vectors of one id are different queries.
    names = np.array([int.from_bytes(blake2b(q.tobytes(), digest_size=7).digest()) for q in queries], np.int64)
    return pa.table({"query_id": ids[row], "query": names[row], "vec_id": kept_id[row, column], "score": kept_score[row, column]})


def _bounds(queries: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each query and block, a number that no score in the block exceeds."""
    queries, high, low = (m.astype(np.float64) for m in (queries, high, low))
    rounding = np.abs(queries) @ np.maximum(np.abs(high), np.abs(low)).T * 1e-12
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T + rounding
