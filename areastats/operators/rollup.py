"""Append aggregate rows of a coarser level to a table of detail rows.

Roll-ups follow the statistics conventions of the source tables: rows with a null
group key do not contribute, a sum over nothing but nulls can be reported as 0, and
the appended rows carry null in the finer code column.  Several groupings over the
same detail are computed as grouping sets: one shuffle for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.operators.columns import q

AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def _aggregate(name: str, column: Column, dtype=None) -> Column:
    """Aggregate by name; sum, min and max keep the column's type when it is given."""
    try:
        agg = AGGREGATES[name](column)
    except KeyError:
        raise ValueError(f"unknown aggregate {name!r}; use one of {sorted(AGGREGATES)}") from None
    return agg.cast(dtype) if dtype is not None and name in ("sum", "min", "max") else agg


def rollup_rows(
    df: DataFrame,
    keys: Sequence[str],
    child: str,
    measures: Sequence[str],
    how: str = "sum",
    empty_sum_as_zero: bool = True,
    only_child_rows: bool = True,
) -> DataFrame:
    """Aggregate rows of the finer level into one row per group, ``child`` set to null.

    With ``only_child_rows`` only rows whose ``child`` is present contribute.
    ``how="sum"`` with ``empty_sum_as_zero`` reports a group of nulls as 0;
    ``how="mean"`` is the unweighted mean of the non-null values.
    """
    src = df.where(reduce(lambda a, b: a & b, [q(k).isNotNull() for k in keys]))
    if only_child_rows:
        src = src.where(q(child).isNotNull())
    aggs = []
    for m in measures:
        agg = _aggregate(how, q(m))
        if how == "sum" and empty_sum_as_zero:
            agg = F.coalesce(agg, F.lit(0).cast(df.schema[m].dataType))
        aggs.append(agg.cast(df.schema[m].dataType).alias(m) if how == "sum" else agg.alias(m))
    out = src.groupBy(*[q(k) for k in keys]).agg(*aggs)
    return out.withColumn(child, F.lit(None).cast(df.schema[child].dataType))


def append_rollup(
    df: DataFrame,
    keys: Sequence[str],
    child: str,
    measures: Sequence[str],
    how: str = "sum",
    empty_sum_as_zero: bool = True,
) -> DataFrame:
    """Detail rows followed by their roll-up rows (see ``rollup_rows``)."""
    rolled = rollup_rows(df, keys, child, measures, how, empty_sum_as_zero)
    return df.unionByName(rolled, allowMissingColumns=True)


def append_aggregates(
    df: DataFrame,
    groupings: Sequence[tuple[Sequence[str], Sequence[tuple[str, str]]]],
) -> DataFrame:
    """Detail rows, then one row per group of each grouping with its aggregates.

    ``groupings`` is a list of ``(keys, [(column, function), ...])``; columns outside
    a grouping are null on its rows.  When every grouping asks for the same
    aggregates they are computed as grouping sets in one shuffle.
    """
    measure_sets = {tuple(m) for _, m in groupings}
    if len(measure_sets) == 1:
        measures = list(groupings[0][1])
        all_keys = []
        for keys, _ in groupings:
            all_keys += [k for k in keys if k not in all_keys]
        grouped = df.groupingSets([[q(k) for k in keys] for keys, _ in groupings], *[q(k) for k in all_keys])
        agg = grouped.agg(*[_aggregate(fn, q(c), df.schema[c].dataType).alias(c) for c, fn in measures])
        return df.unionByName(agg, allowMissingColumns=True)
    parts = [df]
    for keys, measures in groupings:
        parts.append(
            df.groupBy(*[q(k) for k in keys]).agg(
                *[_aggregate(fn, q(c), df.schema[c].dataType).alias(c) for c, fn in measures]
            )
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
