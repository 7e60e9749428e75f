"""Joins against lookup tables and unions of tables with differing columns.

Lookups (region codes, code dictionaries) are small and bounded, so they are
broadcast and the large fact side is never shuffled for them.  A full outer join
against a lookup is written as a broadcast left join plus the lookup rows no fact
matches, because Spark plans a true full outer join as a sort-merge join that
shuffles the facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.operators.columns import q


def fan_out(dim: DataFrame, facts: DataFrame, on: str, broadcast_dim: bool = True) -> DataFrame:
    """Full outer join of a bounded lookup ``dim`` with ``facts`` on one key column.

    Each fact row repeats for every lookup row of its key; lookup rows whose key no
    fact has appear once with null fact columns; facts whose key is null or unknown
    keep null lookup columns.  Set ``broadcast_dim=False`` only for a lookup whose
    size is not bounded.
    """
    lookup = F.broadcast(dim) if broadcast_dim else dim
    matched = facts.join(lookup, on, "left")
    fact_keys = facts.select(q(on)).where(q(on).isNotNull()).distinct()
    unmatched = dim.join(fact_keys, on, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def enrich(facts: DataFrame, areas: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Inner join on every shared column name (or on ``on``), by exact value.

    Repeated rows on either side give repeated output rows.
    """
    keys = list(on) if on is not None else [c for c in facts.columns if c in areas.columns]
    if not keys:
        raise ValueError("the tables share no column to join on")
    return facts.join(areas, keys, "inner")


class DuplicateKeyError(ValueError):
    """A dictionary holds two entries for one key."""


def check_unique(dictionary: DataFrame, keys: Sequence[str]) -> None:
    """Fail fast when a code dictionary has two rows for one key.

    The check is one aggregation over the dictionary, run while the plan is built.
    """
    repeated = dictionary.groupBy(*[q(k) for k in keys]).count().where(F.col("count") > 1).first()
    if repeated is not None:
        raise DuplicateKeyError(f"dictionary has repeated key {tuple(repeated[: len(keys)])}")


def decode_dimensions(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    name_col: str,
    code_col: str,
    label_col: str,
    label=None,
) -> DataFrame:
    """Replace codes in ``columns`` by labels from one dictionary keyed by
    (column name, code).  Unmatched and null codes keep their value.

    ``label`` optionally transforms the dictionary's label column (for example
    ``F.trim``).  The dictionary must hold each key once; it is checked first.
    """
    check_unique(dictionary, [name_col, code_col])
    out = df
    for i, c in enumerate(columns):
        lab = q(label_col) if label is None else label(q(label_col))
        entries = dictionary.where(q(name_col) == F.lit(c)).select(
            q(code_col).alias(f"_code{i}"), lab.alias(f"_label{i}")
        )
        out = out.join(entries, q(c) == F.col(f"_code{i}"), "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_label{i}"), q(c))).drop(f"_code{i}", f"_label{i}")
    return out.select(*[q(c) for c in df.columns])


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name; a column a table lacks is null on its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


class MissingColumnError(ValueError):
    """A table lacks a column of the first table of a stack."""


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables onto the first table's columns: extra columns are dropped and a
    missing one is an error.  Repeats are kept."""
    first = frames[0]
    cols = first.columns
    parts = [first]
    for frame in frames[1:]:
        missing = [c for c in cols if c not in frame.columns]
        if missing:
            raise MissingColumnError(f"table lacks columns of the first table: {missing}")
        parts.append(frame.select(*[q(c) for c in cols]))
    return reduce(lambda a, b: a.unionByName(b), parts)
