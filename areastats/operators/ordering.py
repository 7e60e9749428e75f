"""Positions in a global order, computed without moving all rows to one task.

A window ordered over a whole table runs in a single task.  Instead, values are
first counted per distinct value (a map-side combined aggregation, so a value held
by a third of the rows costs no more than any other), the distinct values are range
partitioned and checkpointed, and each value's position is the sum of its own
partition's earlier counts plus the totals of the partitions before it.  Only the
per-partition totals, one row per partition, are ordered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.columns import q
from areastats.session import ensure_checkpoint_dir


def cumulative_before(distinct: DataFrame, order: str, weight: str | None = None, out: str = "before") -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row by default) of all rows whose
    ``order`` value is smaller.  ``order`` values must be distinct and non-null.
    """
    spark = distinct.sparkSession
    ensure_checkpoint_dir(spark)
    w = F.lit(1).cast("bigint") if weight is None else q(weight).cast("bigint")
    # No fixed partition count: adaptive execution may merge neighbouring ranges,
    # which keeps partition ids in value order.
    parted = (
        distinct.withColumn("_w", w)
        .repartitionByRange(q(order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = parted.groupBy("_part").agg(F.sum("_w").alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("bigint"),
        ).alias("_offset"),
    )
    local = F.coalesce(
        F.sum("_w").over(Window.partitionBy("_part").orderBy(q(order)).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0).cast("bigint"),
    )
    with_local = parted.withColumn("_local", local)
    return (
        with_local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_w", "_local", "_offset")
    )


def rank_nulls_last(df: DataFrame, value: str, out: str = "rank", ranges: int = 1000) -> DataFrame:
    """Add ``out``: 1 + the number of rows with a smaller non-null ``value``.

    Equal values share a rank; every null gets 1 + the number of non-null rows,
    which is ``rank()`` over an ascending, nulls-last order, computed at scale.
    ``value`` must be a number.

    Approximate quantiles cut the values into about ``ranges`` ranges of similar size, and rows
    are ranked within theirs.  A value that many rows hold is itself a cut.  All its rows share
    a rank, so they need no ordering and stay where they are.
    """
    v = q(value)
    floating = df.select(v).schema[0].dataType.typeName() in ("double", "float")
    known = df.where(~F.isnan(v)) if floating else df
    shares = [i / ranges for i in range(1, ranges)]
    found = known.agg(F.percentile_approx(v, shares, 10 * ranges).alias("cuts")).first()["cuts"]
    cuts = sorted(set(found or []))
    # Range 2i holds the values between cuts i-1 and i, range 2i+1 those equal to cut i.
    kind = df.select(v).schema[0].dataType
    bounds = F.array(*[F.lit(c).cast(kind) for c in cuts])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))]) if cuts else F.array().cast("array<int>")
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < v, at + step).otherwise(at))
    place = F.when(v.isNotNull(), 2 * below + F.coalesce(F.get(bounds, below) == v, F.lit(False)).cast("int"))
    placed = df.withColumn("_range", place)
    counts = dict(placed.where("_range is not null").groupBy("_range").count().collect())
    before, total = [], 0
    for i in range(2 * len(cuts) + 1):
        before.append(total)
        total += counts.get(i, 0)
    start = F.get(F.array(*[F.lit(b).cast("bigint") for b in before]), F.col("_range"))
    alike = F.col("_range").isNull() | (F.col("_range") % 2 == 1)
    first = placed.where(alike).withColumn(out, F.coalesce(start, F.lit(total).cast("bigint")) + 1)
    within = F.rank().over(Window.partitionBy("_range").orderBy(v))
    return first.unionByName(placed.where(~alike).withColumn(out, start + within)).drop("_range")


def number_by_first_appearance(
    df: DataFrame,
    column: str,
    order: Sequence[str],
    out: str = "position",
) -> DataFrame:
    """Distinct non-null values of ``column`` numbered from 0 by first appearance,
    the appearance order being ``order`` ascending (for example file and line)."""
    first = df.where(q(column).isNotNull()).groupBy(q(column).alias(column)).agg(
        F.min(F.struct(*[q(o) for o in order])).alias("_first")
    )
    numbered = cumulative_before(first, "_first", None, out)
    return numbered.select(q(column), F.col(out).cast("int").alias(out))


def dense_position(df: DataFrame, column: str, out: str = "position") -> DataFrame:
    """Distinct non-null values of ``column`` with their 0-based dense rank."""
    values = df.where(q(column).isNotNull()).select(q(column).alias(column)).distinct()
    numbered = cumulative_before(values, column, None, out)
    return numbered.select(q(column), F.col(out).cast("int").alias(out))


def assign_periods(df: DataFrame, order: str, start: int = 2021, out: str = "Year") -> DataFrame:
    """Give the n-th group (dense rank of ``order``, from 0) the period ``start + n``."""
    positions = dense_position(df, order, "_n")
    # One row per distinct period; adaptive execution broadcasts it when it is small.
    return df.join(positions, order, "left").withColumn(
        out, (F.lit(start) + F.col("_n")).cast("int")
    ).drop("_n")


def translated_label(column: str, translations: Sequence[str], position: str = "position") -> Column:
    """Label of a numbered value: ``translations[position]`` when the list is long
    enough, else the value itself."""
    arr = F.array(*[F.lit(t) for t in translations])
    return F.when(
        q(position) < F.lit(len(translations)), F.element_at(arr, q(position) + 1)
    ).otherwise(q(column))
