"""Streaming ingestion of atlas exports and register datastore pages.

Both jobs read Parquet files as they land in a folder (or match a glob), merge every
micro-batch into a keyed target (see ``streaming.keyed``) with checkpointed progress
and return the target's current content.  ``trigger_once`` processes what is available and stops,
which suits scheduled runs; without it the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from areastats.functions.parsing import parse_decimal, to_integer
from areastats.session import fresh_folder
from areastats.sources.datastore import records_schema
from areastats.sources.tables import table_path
from areastats.streaming.keyed import append_batch, compact, fold_latest, fold_min, read_target

ATLAS_CELL = ("file_id", "municipalities", "distritos", "secciones", "indicator", "sex", "age_ranges", "nationality", "periodo")
ATLAS_TARGET_SCHEMA = "file_id bigint, " + ", ".join(f"{c} string" for c in ATLAS_CELL[1:]) + ", value double"
PAGE_KEY = ("resource_id", "page_no")
PAGE_TARGET_SCHEMA = "resource_id string, page_no bigint, latest struct<fetched_at:timestamp,records:bigint,people:bigint>"
ATLAS_FOLD = fold_min(ATLAS_CELL, "value")
PAGE_FOLD = fold_latest(PAGE_KEY, "latest")


def _compactor(spark: SparkSession, target: str, schema: str, fold, every: int | None):
    """Called after each batch is written: compacts after every ``every`` batches."""
    if not every:
        return None

    def after(batch_id: int) -> None:
        if (batch_id + 1) % every == 0:
            compact(spark, target, schema, fold)

    return after


def start_atlas_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Stream atlas export files into a target holding, per cell, the smallest
    parsed value seen so far (null while every value seen is null).  With
    ``compact_every`` the target is compacted after every that many batches."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = reader.parquet(source).select(*ATLAS_CELL, parse_decimal("total").alias("value"))
    after = _compactor(spark, target, ATLAS_TARGET_SCHEMA, ATLAS_FOLD, compact_every)
    writer = cells.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        append_batch(target, after, ATLAS_FOLD)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def atlas_target(spark: SparkSession, target: str) -> DataFrame:
    """Current content of an atlas upsert target: one row per cell."""
    return read_target(spark, target, ATLAS_TARGET_SCHEMA, ATLAS_FOLD)


def page_summary(pages: DataFrame) -> DataFrame:
    """Per saved page: key, fetch time, number of records and their summed counts."""
    records = F.from_json("body", records_schema(["_id", "Valor"], "result.records"))["result"]["records"]
    counts = F.filter(F.transform(records, lambda r: to_integer(r["Valor"])), lambda v: v.isNotNull())
    people = F.aggregate(counts, F.lit(None).cast("bigint"), lambda acc, v: F.coalesce(acc, F.lit(0).cast("bigint")) + v)
    return pages.select(
        "resource_id",
        "page_no",
        F.struct(
            F.col("fetched_at").cast("timestamp").alias("fetched_at"),
            F.coalesce(F.size(records), F.lit(0)).cast("bigint").alias("records"),
            people.alias("people"),
        ).alias("latest"),
    )


def start_register_snapshots(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger_once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Stream saved datastore pages into a target holding the latest copy of each
    page; a page fetched again replaces the earlier copy even when it lands late."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    pages = page_summary(reader.parquet(source))
    after = _compactor(spark, target, PAGE_TARGET_SCHEMA, PAGE_FOLD, compact_every)
    writer = pages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        append_batch(target, after, PAGE_FOLD)
    )
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def register_totals(spark: SparkSession, target: str) -> DataFrame:
    """Per resource: distinct pages, records and summed counts over latest copies."""
    latest = read_target(spark, target, PAGE_TARGET_SCHEMA, PAGE_FOLD)
    return latest.groupBy("resource_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("latest.records").cast("bigint").alias("records"),
        F.sum("latest.people").cast("bigint").alias("people"),
    )


def _as_stream_source(path: str) -> str:
    """A single-file table becomes a glob matching just it (streams read folders)."""
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def atlas_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the atlas upsert stream over the atlas export table into a new target."""
    run = fresh_folder(spark, "atlas-upsert")
    query = start_atlas_upsert(spark, _as_stream_source(table_path(data_dir, "atlas_rows")), f"{run}/target", f"{run}/checkpoint")
    query.awaitTermination()
    return atlas_target(spark, f"{run}/target")


def register_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the register snapshot stream over the saved datastore pages."""
    run = fresh_folder(spark, "register-snapshots")
    query = start_register_snapshots(
        spark, _as_stream_source(table_path(data_dir, "datastore_pages")), f"{run}/target", f"{run}/checkpoint"
    )
    query.awaitTermination()
    return register_totals(spark, f"{run}/target").select("resource_id", "pages", "records", "people")
