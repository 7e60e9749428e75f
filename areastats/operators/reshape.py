"""Long-to-wide reshaping, deduplication and merging of wide tables.

A pivot here is one hash aggregation: ``min(when(label = v, value))`` per output
column, grouped by the row keys.  The list of values is either given or read from
the data with one small distinct job, and labels are mapped to column names before
the aggregation, so generated names never need to be resolved by Spark.

Merging wide tables that share keys is also one aggregation over their union rather
than a chain of joins: with N tables it shuffles the data once instead of N-1 times,
and null keys match each other because grouping treats nulls as equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import composite_label
from areastats.operators.columns import q


def dedupe_min(df: DataFrame, value: str, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per combination of the other columns, holding the smallest value.

    The value is null only when every duplicate is null; null keys group together.
    """
    keys = [c for c in (keys if keys is not None else df.columns) if c != value]
    return df.groupBy(*[q(k) for k in keys]).agg(F.min(q(value)).alias(value))


class DuplicateCellError(ValueError):
    """Two rows fill the same cell of a pivot."""


class CollidingColumnsError(ValueError):
    """Different labels give the same column name."""


def labels_by_column(names: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Column name -> label of (label, column name) pairs, sorted by column name.

    Spark resolves column names without regard to case, so labels whose names differ
    only in case collide too; a collision is an error because one column cannot hold both.
    """
    taken: dict[str, str] = {}
    columns = {}
    for label, column in sorted(names, key=lambda pair: (pair[1], pair[0])):
        other = taken.setdefault(column.lower(), label)
        if other != label:
            raise CollidingColumnsError(f"labels {other!r} and {label!r} share the column name {column}")
        columns[column] = label
    return columns


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a column (a small job; meant for labels)."""
    rows = df.select(q(column)).where(q(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    value: str,
    values: Sequence[str] | None = None,
    names: Mapping[str, str] | None = None,
    on_duplicate: str = "fail",
) -> DataFrame:
    """Long to wide: one row per key combination, one column per listed label.

    ``values`` lists the labels that become columns (others are ignored); when it is
    None the distinct labels are read from the data.  ``names`` maps a label to its
    column name (default: the label).  A missing cell is null.  With
    ``on_duplicate="fail"`` two rows for one cell fail the job; with ``"min"`` the
    smallest non-null value wins.
    """
    if values is None:
        values = distinct_values(df, label)
    values = list(values)
    names = dict(names or {})
    columns = [names.get(v, v) for v in values]
    if len(set(c.lower() for c in columns)) != len(columns):
        raise ValueError("pivot labels map to colliding column names")
    lab, val = q(label), q(value)
    aggs = [F.min(F.when(lab == F.lit(v), val)).alias(c) for v, c in zip(values, columns)]
    if on_duplicate == "fail":
        listed = F.when(lab.isin(values), lab)
        aggs.append((F.count(listed) - F.count_distinct(listed)).alias("_duplicates"))
    elif on_duplicate != "min":
        raise ValueError("on_duplicate must be 'fail' or 'min'")
    out = df.groupBy(*[q(k) for k in keys]).agg(*aggs)
    if on_duplicate == "fail":
        guard = F.when(
            F.col("_duplicates") > 0,
            F.raise_error(F.lit("duplicate cell in pivot: two rows share keys and label")),
        )
        out = out.where(guard.isNull()).drop("_duplicates")
    return out


def pivot_composite(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    main: Sequence[str] = (),
    subgroups: Mapping[str, str] | None = None,
    elide_totals: Sequence[str] = (),
    on_duplicate: str = "fail",
) -> DataFrame:
    """Long to wide on several dimensions: one column per combination of members that occurs.

    A column is named by its ``main`` members and then ``Name:member`` for each of ``subgroups``
    (column -> name), joined with ' ~ '.  By default every column that is neither key nor value
    is a dimension under its own name.  Null members are left out of the name, and so are those
    equal to 'Total' where ``elide_totals`` lists the subgroup's name.  Combinations that would
    share a column name in Spark raise ``CollidingColumnsError``.
    """
    if subgroups is None:
        subgroups = {c: c for c in df.columns if c not in (*keys, *main, value)}
    label = composite_label([q(m) for m in main], [(name, q(c)) for c, name in subgroups.items()], elide_totals)
    long = df.select(*[q(k) for k in keys], label.alias("_label"), q(value).alias("_value"))
    labels = list(labels_by_column((v, v) for v in distinct_values(long, "_label")))
    return pivot_wide(long, keys, "_label", "_value", values=labels, on_duplicate=on_duplicate)


#: Positions that one bit mask covers.
MASK_BITS = 62


def presence_masks(position: Column, largest: int) -> list[Column]:
    """Aggregates telling which positions up to ``largest`` a group's rows hold, as bit masks."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int") % MASK_BITS)
    starts = range(0, largest + 1, MASK_BITS)
    return [F.bit_or(F.when(position.between(i, i + MASK_BITS - 1), bit).otherwise(0)) for i in starts]


def masks_of(positions: Iterable[int], largest: int) -> list[int]:
    """The values that ``presence_masks`` gives for a group holding exactly these positions."""
    held = set(positions)
    return [sum(1 << p - i for p in held if i <= p < i + MASK_BITS) for i in range(0, largest + 1, MASK_BITS)]


def merge_wide(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-merge wide tables on shared keys, null keys matching each other.

    A row survives only when its keys occur in every table.  A column present in
    several tables is taken from the earliest one.  Each table must hold its keys
    once (as a pivot produces); the merge is a single aggregation over the union.
    """
    frames = list(frames)
    owner: dict[str, int] = {}
    for i, frame in enumerate(frames):
        for c in frame.columns:
            if c not in keys and c not in owner:
                owner[c] = i
    parts = []
    for i, frame in enumerate(frames):
        own = [c for c, o in owner.items() if o == i]
        parts.append(frame.select(*[q(k) for k in keys], *[q(c) for c in own], F.lit(i).alias("_table")))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    last = len(frames) - 1
    seen = F.array(*presence_masks(F.col("_table"), last)).alias("_seen")
    complete = F.array(*[F.lit(m).cast("bigint") for m in masks_of(range(len(frames)), last)])
    merged = stacked.groupBy(*[q(k) for k in keys]).agg(seen, *[F.max(q(c)).alias(c) for c in owner])
    return merged.where(F.col("_seen") == complete).drop("_seen")
