"""Wide tables built from groups of long export files.

A statistics release comes as groups of files (one group per province or per year),
each file a long table of (area, dimension members, value).  The wide table has one
row per area and one column per indicator and member combination.  Per group, the
files' wide forms are inner-joined on the area keys, and a column found in several
files is taken from the earliest file holding it.

Instead of pivoting each file and joining file after file, the whole release is
handled in two passes over one scan:

1. ``release_headers`` and ``release_layout``: one aggregation by (group, header) finds the earliest
   file holding each header and the files present in each group.  Its result has
   one row per group and header (schema-sized), so it is collected, and the column
   name of every header is derived from that short list only, not per row.  It can be
   stored, so that later runs over the same release skip this pass.
2. ``merge_file_groups``: one hash aggregation grouped by group and area keys
   computes every column as ``min(value)`` over the owning file's cells (the
   smallest of repeated cells wins) and a bit mask of the files the area occurs in;
   rows missing a file of their group are dropped, which is the inner join.

The data is shuffled once, keyed by area, so no single file, province or city ends
up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.labels import column_name
from areastats.operators.columns import q
from areastats.operators.reshape import labels_by_column, masks_of, presence_masks


@dataclass
class ReleaseLayout:
    """Which file owns each header, which files each group has, and column names."""

    owners: list[tuple]  # (group, header, owner_pos)
    group_positions: dict  # group -> sorted file positions present
    columns: dict  # column name -> header

    def owners_frame(self, spark: SparkSession, group: str, label: str) -> DataFrame:
        schema = f"`{group}` int, `{label}` string, owner_pos int"
        return spark.createDataFrame(self.owners, schema)

    def groups_frame(self, spark: SparkSession, group: str) -> DataFrame:
        rows = [(g, masks_of(ps, self.largest_position)) for g, ps in self.group_positions.items()]
        return spark.createDataFrame(rows, f"`{group}` int, files array<bigint>")

    @property
    def largest_position(self) -> int:
        return max((max(ps) for ps in self.group_positions.values()), default=0)


def release_headers(cells: DataFrame, group: str = "group_pos", label: str = "label", file_pos: str = "file_pos") -> DataFrame:
    """The headers of every file of a release: one row per group, header and file,
    bounded by the release's layout, not its rows."""
    return cells.select(q(group), q(label), q(file_pos)).distinct()


def release_layout(
    cells: DataFrame,
    group: str = "group_pos",
    label: str = "label",
    file_pos: str = "file_pos",
    symbols=None,
    headers: DataFrame | None = None,
) -> ReleaseLayout:
    """Collect the layout of a release from its ``headers``, as ``release_headers`` gives
    them.  Where they are not given, one aggregation over ``cells`` finds them."""
    spark = cells.sparkSession
    rows = (release_headers(cells, group, label, file_pos) if headers is None else headers).collect()
    owner: dict = {}
    positions: dict = {}
    for g, h, p in rows:
        if p is None:
            continue
        owner[(g, h)] = min(p, owner.get((g, h), p))
        positions.setdefault(g, set()).add(p)
    owners = [(g, h, p) for (g, h), p in owner.items()]
    headers = sorted({h for (_, h) in owner if h is not None})
    columns: dict = {}
    if headers:
        named = spark.createDataFrame([(h,) for h in headers], "h string").select(
            "h", column_name(F.col("h"), symbols).alias("n")
        )
        columns = labels_by_column((r["h"], r["n"]) for r in named.collect())
    return ReleaseLayout(owners, {g: sorted(p) for g, p in positions.items()}, columns)


def merge_file_groups(
    cells: DataFrame,
    keys: Sequence[str],
    layout: ReleaseLayout,
    columns: Sequence[str] | None = None,
    group: str = "group_pos",
    label: str = "label",
    file_pos: str = "file_pos",
    value: str = "value",
) -> DataFrame:
    """Wide rows of every group: inner join of its files on ``keys``, one column per
    name in ``layout.columns`` (or the listed ``columns``), each taken from the file
    owning its header.  ``cells`` may be a filtered part of the release the layout
    was read from."""
    spark = cells.sparkSession
    wanted = list(columns) if columns is not None else list(layout.columns)
    present = F.array(*presence_masks(q(file_pos), layout.largest_position)).alias("_present")
    # Both lookups hold one row per group and header or per group: schema-sized.
    owners = F.broadcast(layout.owners_frame(spark, group, label))
    groups = F.broadcast(layout.groups_frame(spark, group))
    owned = cells.join(owners, [group, label], "left").withColumn("_owned", q(file_pos) == F.col("owner_pos"))
    lab, val = q(label), q(value)
    aggs = []
    for name in wanted:
        aggs.append(F.min(F.when(F.col("_owned") & (lab == F.lit(layout.columns.get(name))), val)).alias(name))
    wide = owned.groupBy(q(group), *[q(k) for k in keys]).agg(present, *aggs)
    return wide.join(groups, group).where("_present = files").drop("_present", "files")
