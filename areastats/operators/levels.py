"""Rows of several geographic levels in one table: label them, split them and drop the
columns a level never fills.

Statistical exports mix levels in one table; the level of a row is implied by which
code columns are null.  Labelling is one projection.  Which columns a level fills is
answered by a single aggregation grouped by level, so splitting a table into N levels
costs one extra job rather than N scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.operators.columns import q


def level_expression(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first level whose predicate holds, or null."""
    out = F.lit(None).cast("string")
    for name, predicate in reversed(list(rules)):
        out = F.when(predicate, F.lit(name)).otherwise(out)
    return out


def assign_level(df: DataFrame, rules: Sequence[tuple[str, Column]], column: str = "level") -> DataFrame:
    """Add the level column; rows fitting no level are left out."""
    return df.withColumn(column, level_expression(rules)).where(q(column).isNotNull())


def split_levels(df: DataFrame, column: str, levels: Sequence[str]) -> dict[str, DataFrame]:
    """One DataFrame per level of a labelled table (cache the parent when reused)."""
    return {name: df.where(q(column) == F.lit(name)) for name in levels}


def non_null_counts(
    df: DataFrame,
    column: str,
    levels: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``(level, column_name, non_null)`` for every level and column, in one job.

    Levels without rows still appear, with counts of 0.
    """
    cols = [c for c in (columns if columns is not None else df.columns) if c != column]
    counts = df.groupBy(q(column).alias("level")).agg(
        *[F.count(q(c)).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(lv,) for lv in levels], "level string")
    stacked = names.join(counts, "level", "left").select(
        "level",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"n{i}"), F.lit(0)).alias("non_null"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("c"),
    )
    return stacked.select("level", "c.column_name", F.col("c.non_null").cast("bigint").alias("non_null"))


def kept_columns(counts: DataFrame, keys_by_level: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows of ``non_null_counts`` that survive: filled columns and each level's keys."""
    is_key = F.lit(False)
    for level, keys in keys_by_level.items():
        if keys:
            is_key = is_key | ((F.col("level") == F.lit(level)) & F.col("column_name").isin(list(keys)))
    return counts.where((F.col("non_null") > 0) | is_key)


def drop_empty_columns_by_level(
    df: DataFrame,
    column: str,
    keys_by_level: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Split by level and drop, per level, the columns with no non-null value.

    A level always keeps its key columns, even when it has no rows.  The decision
    needs one aggregation over the table, whose result is schema-sized.
    """
    levels = list(keys_by_level)
    kept = kept_columns(non_null_counts(df, column, levels), keys_by_level).collect()
    by_level: dict[str, set] = {lv: set() for lv in levels}
    for row in kept:
        by_level[row.level].add(row.column_name)
    out = {}
    for level in levels:
        cols = [c for c in df.columns if c in by_level[level] or c == column]
        out[level] = df.where(q(column) == F.lit(level)).select(*[q(c) for c in cols])
    return out


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop every column holding no non-null value, except those in ``keep``."""
    counts = df.agg(*[F.count(q(c)).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    cols = [c for i, c in enumerate(df.columns) if counts[f"n{i}"] > 0 or c in keep]
    return df.select(*[q(c) for c in cols])
