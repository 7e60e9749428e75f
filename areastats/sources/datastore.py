"""Saved pages of an open-data datastore API, unnested into one record table.

A datastore page is a JSON response whose records sit in an array.  Pages may have
been fetched more than once (a crawler restarted); only the latest copy of each
(resource, page) counts.  That choice is one aggregation keyed by page, and the
records are then unnested with ``inline`` from a fixed schema.  Every field is read
as text: JSON numbers become their digits, strings stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.parsing import to_integer

# Fields of a city register record, in the order the API returns them.
REGISTER_FIELDS = (
    "_id",
    "Data_Referencia",
    "Codi_Districte",
    "Nom_Districte",
    "Codi_Barri",
    "Nom_Barri",
    "SEXE",
    "EDAT_1",
    "Valor",
)


def records_schema(fields: Sequence[str], path: str) -> str:
    """DDL schema of a response holding text records at the dotted ``path``."""
    record = "struct<" + ",".join(f"`{f}`:string" for f in fields) + ">"
    schema = f"array<{record}>"
    for part in reversed(path.split(".")):
        schema = f"struct<`{part}`:{schema}>"
    return schema


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (resource_id, page_no): the copy with the latest ``fetched_at``
    (ties, which are re-saved copies, broken by body text)."""
    best = pages.groupBy("resource_id", "page_no").agg(F.max(F.struct("fetched_at", "body")).alias("b"))
    return best.select("resource_id", "page_no", F.col("b.fetched_at").alias("fetched_at"), F.col("b.body").alias("body"))


def page_records(pages: DataFrame, fields: Sequence[str] = REGISTER_FIELDS, path: str = "result.records") -> DataFrame:
    """Unnest the records of each page row as text columns, with resource and page."""
    schema = records_schema(fields, path)
    arr = F.from_json("body", schema)
    for part in path.split("."):
        arr = arr.getField(part)
    return pages.select("resource_id", "page_no", F.inline(arr))


def datastore_records(
    pages: DataFrame,
    fields: Sequence[str] = REGISTER_FIELDS,
    path: str = "result.records",
    id_field: str | None = "_id",
) -> DataFrame:
    """Records of the latest copy of every page: ``resource_id, page_no`` and the
    fields as text (``id_field`` as bigint)."""
    out = page_records(latest_pages(pages), fields, path)
    if id_field:
        out = out.withColumn(id_field, to_integer(F.col(id_field)))
    return out
