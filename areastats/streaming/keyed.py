"""A keyed target table fed by a stream.

Each micro-batch is reduced to one row per key with the target's merge (a minimum,
or the latest by time) and ``foreachBatch`` appends the result to the target folder
under the batch id, each write in a new attempt folder.  Reading the target folds
the appended rows per key with the same merge.  Because the merge is idempotent and
order-free, a batch replayed after a restart (same id, same rows) changes nothing,
and the stream's checkpointed offsets make sure no batch is lost.  No per-key state
is kept in the state store: the target itself is the state, so nothing grows with
the number of keys but the target.  Nothing is deleted or overwritten.

``compact`` folds everything appended up to a batch into a snapshot, marked complete
only after it is written; readers then fold the newest complete snapshot with the
deltas of later batches, so reading does not grow with the stream's history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELTAS = "deltas"
SNAPSHOTS = "snapshots"
MARKER = "_complete-"

Fold = Callable[[DataFrame], DataFrame]


def append_batch(
    target: str,
    after: Callable[[int], None] | None = None,
    reduce: Fold | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch, first reduced with
    ``reduce`` when given; ``after`` is called with the batch id once it is written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch) if reduce is not None else batch
        rows.write.parquet(f"{target}/{DELTAS}/batch={batch_id}/attempt={uuid.uuid4().hex}")
        if after is not None:
            after(batch_id)

    return write


def read_deltas(spark: SparkSession, target: str, schema) -> DataFrame:
    """Every row appended so far, with its ``batch`` id (no rows before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(f"{target}/{DELTAS}")
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))


def latest_snapshot(spark: SparkSession, target: str) -> tuple[int, str] | None:
    """(last batch folded in, folder) of the newest complete snapshot, if any."""
    try:
        rows = spark.read.text(f"{target}/{SNAPSHOTS}/{MARKER}*").collect()
    except AnalysisException:
        return None
    entries = []
    for r in rows:
        upto, folder = r.value.split(" ", 1)
        entries.append((int(upto), folder))
    return max(entries) if entries else None


def read_target(spark: SparkSession, target: str, schema, fold: Fold, upto: int | None = None) -> DataFrame:
    """The folded target: newest snapshot plus later deltas (up to batch ``upto``)."""
    deltas = read_deltas(spark, target, schema)
    snapshot = latest_snapshot(spark, target)
    if upto is not None:
        deltas = deltas.where(F.col("batch") <= upto)
    names = [f.name for f in spark.createDataFrame([], schema).schema.fields]
    if snapshot is None:
        return fold(deltas.select(*names))
    folded_upto, folder = snapshot
    base = spark.read.schema(schema).parquet(f"{target}/{SNAPSHOTS}/{folder}")
    later = deltas.where(F.col("batch") > folded_upto).select(*names)
    return fold(base.select(*names).unionByName(later))


def compact(spark: SparkSession, target: str, schema, fold: Fold) -> int | None:
    """Write a snapshot of everything appended so far; return the last batch it holds."""
    upto = read_deltas(spark, target, schema).agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    snapshot = latest_snapshot(spark, target)
    if snapshot is not None and snapshot[0] >= upto:
        return snapshot[0]
    folder = f"upto={upto}-{uuid.uuid4().hex}"
    read_target(spark, target, schema, fold, upto).write.parquet(f"{target}/{SNAPSHOTS}/{folder}")
    marker = spark.createDataFrame([(f"{upto} {folder}",)], "value string").coalesce(1)
    marker.write.text(f"{target}/{SNAPSHOTS}/{MARKER}{folder}")
    return upto


def fold_min(keys: Sequence[str], value: str) -> Fold:
    """Per key, the smallest non-null value appended (null while all are null)."""
    return lambda df: df.groupBy(*keys).agg(F.min(value).alias(value))


def fold_latest(keys: Sequence[str], latest: str) -> Fold:
    """Per key, the appended struct ``latest`` that is greatest (newest first field)."""
    return lambda df: df.groupBy(*keys).agg(F.max(latest).alias(latest))
