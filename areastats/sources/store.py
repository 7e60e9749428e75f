"""Build a dataset once and serve the stored copy afterwards.

Each build writes Parquet into its own new attempt folder and only then writes a
completion marker naming that folder and holding the dataset's schema.  A run
stopped part way leaves an attempt without a marker, which later runs ignore and
rebuild; nothing is ever deleted or overwritten, so a reader never sees half a
dataset.  Reading with the stored schema keeps codes as text (a partition value
'08' is not turned into 8) and keeps the column order.  A dataset may be
partitioned by a column so later reads that filter on it skip whole folders.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areastats.session import storage_root

MARKER_PREFIX = "_complete-"


def _finished_attempt(spark: SparkSession, path: str) -> dict | None:
    try:
        rows = spark.read.text(f"{path}/{MARKER_PREFIX}*").collect()
    except AnalysisException:
        return None
    entries = []
    for r in rows:
        try:
            entry = json.loads(r.value or "")
        except ValueError:
            continue  # a marker this version does not read counts as absent
        if isinstance(entry, dict) and "attempt" in entry and "schema" in entry:
            entries.append(entry)
    entries.sort(key=lambda e: e["attempt"])
    return entries[0] if entries else None


def is_materialized(spark: SparkSession, path: str) -> bool:
    return _finished_attempt(spark, path) is not None


def _read(spark: SparkSession, path: str, entry: dict) -> DataFrame:
    schema = StructType.fromJson(json.loads(entry["schema"]))
    return spark.read.schema(schema).parquet(f"{path}/{entry['attempt']}").select(*[f"`{n}`" for n in schema.names])


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return the stored dataset at ``path``, building and storing it first if needed.

    ``build`` is called only when no finished copy exists, so a later call does not
    read the sources at all.  ``partition_by`` names columns to lay the folders out
    by; with ``cluster_by`` (finer keys) the rows are first range-partitioned and
    sorted on both, so each task writes one contiguous key range (few folders, no
    task holding a whole large partition) and row groups carry tight statistics.
    """
    path = path.rstrip("/")
    entry = _finished_attempt(spark, path)
    if entry is None:
        df = build()
        keys = [*partition_by, *cluster_by]
        if cluster_by:
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        attempt = f"attempt-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{path}/{attempt}")
        entry = {"attempt": attempt, "schema": df.schema.json(), "partition_by": list(partition_by)}
        marker = spark.createDataFrame([(json.dumps(entry),)], "value string").coalesce(1)
        marker.write.text(f"{path}/{MARKER_PREFIX}{attempt}")
    return _read(spark, path, entry)


def dataset_path(spark: SparkSession, dataset: str, *inputs: str) -> str:
    """Storage path of a dataset built from the given input locations.

    The inputs are part of the key, so the same dataset built from other data is
    stored separately.
    """
    digest = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{storage_root(spark)}/datasets/{dataset}/{digest}"
