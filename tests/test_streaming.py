"""Streaming ingestion: results do not depend on batch sizes, arrival order or restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from areastats.jobs.portal import register_records
from areastats.streaming.jobs import (
    register_totals,
    start_register_snapshots,
)
from tests.oracle import compare, duck, oracle_text


def split_into_files(df, folder, order, pieces):
    """Write ``df`` as ``pieces`` Parquet files cut by ranges of ``order``."""
    ranged = df.repartitionByRange(pieces, order).sortWithinPartitions(order)
    ranged.write.parquet(folder)


def test_register_snapshots_keep_latest_page_even_when_it_arrives_first(spark, odd_dir):
    pages = spark.read.parquet(os.path.join(odd_dir, "datastore_pages.parquet"))
    run = tempfile.mkdtemp(prefix="register-stream-")
    # Newest copies land first, older copies later: the late, older copy must not win.
    latest_first = pages.withColumn("_age", -F.unix_timestamp("fetched_at"))
    split_into_files(latest_first, f"{run}/staging", "_age", 3)
    spark.read.parquet(f"{run}/staging").drop("_age").write.parquet(f"{run}/in")
    start_register_snapshots(spark, f"{run}/in", f"{run}/target", f"{run}/ck", 1).awaitTermination()
    got = register_totals(spark, f"{run}/target").select("resource_id", "pages", "records", "people")
    compare(got, duck(odd_dir), oracle_text("register_snapshot_stream"), "register stream")
    # Same totals as the batch job over the unnested records.
    records = register_records(spark, odd_dir)
    assert got.agg(F.sum("records")).first()[0] == records.count()
