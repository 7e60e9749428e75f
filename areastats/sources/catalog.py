"""Saved responses of an open-data portal's catalog search.

Each response is a JSON document whose ``result.results`` array lists datasets with
translated titles and resources.  Responses are parsed with a fixed schema (no
inference) and unnested with ``posexplode``, so array order is kept as a position.
"Catalog order" is responses by fetch time and id, then datasets by position.
Finding the first dataset with a title is a global min aggregation: each task keeps
its own best candidate and one task compares those, so no dataset list is gathered
anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESOURCE = "struct<id:string,format:string,name:string,url:string>"
DATASET = f"struct<id:string,name:string,title_translated:struct<ca:string,es:string,en:string>,resources:array<{RESOURCE}>>"
CATALOG_SCHEMA = f"struct<result:struct<results:array<{DATASET}>>>"


def catalog_datasets(responses: DataFrame) -> DataFrame:
    """One row per dataset: ``response_id, fetched_at, dataset_pos, dataset_id,
    title`` (English title or null) and its ``resources`` array."""
    parsed = responses.select(
        "response_id", "fetched_at", F.from_json("body", CATALOG_SCHEMA).alias("doc")
    )
    exploded = parsed.select(
        "response_id", "fetched_at", F.posexplode("doc.result.results").alias("dataset_pos", "ds")
    )
    return exploded.select(
        "response_id",
        "fetched_at",
        F.col("dataset_pos").cast("int").alias("dataset_pos"),
        F.col("ds.id").alias("dataset_id"),
        F.col("ds.title_translated.en").alias("title"),
        F.col("ds.resources").alias("resources"),
    )


def flatten_catalog(responses: DataFrame) -> DataFrame:
    """One row per response, dataset and resource; a dataset without resources gives
    one row with null resource fields."""
    ds = catalog_datasets(responses)
    out = ds.select(
        "response_id",
        "dataset_pos",
        "dataset_id",
        "title",
        F.posexplode_outer("resources").alias("resource_pos", "r"),
    )
    return out.select(
        "response_id",
        "dataset_pos",
        "dataset_id",
        "title",
        F.col("resource_pos").cast("int").alias("resource_pos"),
        F.col("r.id").alias("resource_id"),
        F.col("r.format").alias("format"),
        F.col("r.name").alias("name"),
    )


def first_dataset_titled(responses: DataFrame, title: str) -> DataFrame:
    """At most one row: the first dataset in catalog order whose English title equals
    ``title`` exactly, with ``dataset_id`` and ``resources``."""
    ds = catalog_datasets(responses).where(F.col("title") == F.lit(title))
    best = ds.agg(
        F.min(F.struct("fetched_at", "response_id", "dataset_pos", "dataset_id", "resources")).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.dataset_id").alias("dataset_id"), F.col("b.resources").alias("resources")
    )


def dataset_resources(responses: DataFrame, title: str) -> DataFrame:
    """Resources of the first dataset with the given English title:
    ``dataset_id, resource_pos, resource_id``; no match gives no rows."""
    ds = first_dataset_titled(responses, title)
    out = ds.select("dataset_id", F.posexplode("resources").alias("resource_pos", "r"))
    return out.select(
        "dataset_id", F.col("resource_pos").cast("int").alias("resource_pos"), F.col("r.id").alias("resource_id")
    )


def _first_matching(resources, fmt: str, name_contains: str):
    indexed = F.transform(resources, lambda r, i: F.struct(i.alias("pos"), r.alias("r")))
    matches = F.filter(
        indexed, lambda x: (x["r"]["format"] == F.lit(fmt)) & x["r"]["name"].contains(name_contains)
    )
    return F.try_element_at(matches, F.lit(1))


def first_resource(responses: DataFrame, fmt: str, name_contains: str) -> DataFrame:
    """Per response and dataset, its first resource of format ``fmt`` (exact) whose
    name contains ``name_contains``; datasets without one give no row."""
    ds = catalog_datasets(responses)
    hit = ds.select(
        "response_id", "dataset_pos", "dataset_id", _first_matching(F.col("resources"), fmt, name_contains).alias("m")
    ).where(F.col("m").isNotNull())
    return hit.select(
        "response_id",
        "dataset_pos",
        "dataset_id",
        F.col("m.pos").cast("int").alias("resource_pos"),
        F.col("m.r.id").alias("resource_id"),
        F.col("m.r.name").alias("name"),
    )


def find_resource(responses: DataFrame, title: str, fmt: str, name_contains: str) -> DataFrame:
    """The first dataset titled ``title`` and its first resource of format ``fmt``
    whose name contains ``name_contains``: ``dataset_id, resource_id, resource_name``."""
    ds = first_dataset_titled(responses, title)
    hit = ds.select("dataset_id", _first_matching(F.col("resources"), fmt, name_contains).alias("m"))
    return hit.where(F.col("m").isNotNull()).select(
        "dataset_id", F.col("m.r.id").alias("resource_id"), F.col("m.r.name").alias("resource_name")
    )
