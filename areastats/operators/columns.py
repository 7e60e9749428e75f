"""Projections, renames and filters over whole DataFrames.

Each function builds one ``select`` or ``where`` so Catalyst can push filters and
column pruning down to the Parquet scan.  Checks on column names run on the schema
while the plan is built, before any data is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import slice_text


def q(name: str) -> Column:
    """Column by exact name, safe for names holding dots or spaces."""
    return F.col(f"`{name}`")


def project(
    df: DataFrame,
    copy: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
    drop: Iterable[str] = (),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One projection that copies columns under new names, adds constants and drops.

    ``copy`` maps new name to source column; ``keep`` (default: every column not
    dropped) lists the columns passed through, before the copies and constants.
    """
    dropped = set(drop)
    passed = [c for c in (keep if keep is not None else df.columns) if c not in dropped]
    exprs = [q(c) for c in passed]
    exprs += [q(src).alias(new) for new, src in (copy or {}).items()]
    exprs += [F.lit(v).alias(new) for new, v in (constants or {}).items()]
    return df.select(*exprs)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by dictionary; other columns pass through and absent keys are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


class UnknownColumnError(ValueError):
    """An input column is missing from a strict rename mapping."""


def rename_strict(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename every column; a column the mapping lacks fails with its name.

    Two source spellings may share one target as long as only one is present.
    """
    unknown = [c for c in df.columns if c not in mapping]
    if unknown:
        raise UnknownColumnError(f"input columns missing from the mapping: {unknown}")
    return df.select(*[q(c).alias(mapping[c]) for c in df.columns])


def rename_concat(
    df: DataFrame,
    spec: Mapping[str, Sequence],
    keep: Sequence[str] = (),
    sep: str = "",
) -> DataFrame:
    """Build each output column by concatenating a list of parts.

    A part is a column name or a ``Column`` (use ``F.lit`` for literal text); the
    result is null when any part is null.  ``keep`` columns are passed through first.
    """

    def part(p):
        return q(p) if isinstance(p, str) else p

    out = [q(c) for c in keep]
    for name, parts in spec.items():
        cols = [part(p) for p in parts]
        if sep and len(cols) > 1:
            joined = [cols[0]]
            for c in cols[1:]:
                joined += [F.lit(sep), c]
            cols = joined
        out.append((cols[0] if len(cols) == 1 else F.concat(*cols)).alias(name))
    return df.select(*out)


def transform_columns(df: DataFrame, functions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Replace each named column in place by ``fn(column)``; other columns pass through.

    ``fn`` maps ``Column`` to ``Column``; built-in expressions keep the job in codegen,
    and a ``pandas_udf`` fits the same slot when nothing built in will do.
    """
    missing = [c for c in functions if c not in df.columns]
    if missing:
        raise ValueError(f"columns to transform are absent: {missing}")
    return df.withColumns({c: fn(q(c)) for c, fn in functions.items()})


def filter_areas(df: DataFrame, column: str, codes=None) -> DataFrame:
    """Keep rows of the given area codes: None keeps all, a string is equality,
    a list or tuple is membership.  Null codes never match."""
    if codes is None:
        return df
    if isinstance(codes, str):
        return df.where(q(column) == F.lit(codes))
    if isinstance(codes, (list, tuple, set, frozenset)):
        return df.where(q(column).isin(list(codes)))
    raise TypeError(f"codes must be None, a string or a list, not {type(codes).__name__}")


def filter_measure(df: DataFrame, column: str, kind: str) -> DataFrame:
    """Keep one kind of measure (exact text; null never matches)."""
    return df.where(q(column) == F.lit(kind))


def slice_codes(df: DataFrame, slices: Mapping[str, tuple]) -> DataFrame:
    """Add columns sliced from labels: ``{out: (column, start, length)}``.

    ``start`` counts from 1; ``length`` None runs to the end; an empty slice is null.
    """
    return df.withColumns(
        {out: slice_text(q(src), start, length) for out, (src, start, length) in slices.items()}
    )
