"""Areas that a release loses because one of its files lacks them.

The atlas and the census keep an area and year only if every file of its group has it.
This finds what falls out, and the files to blame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import finest_label, location_codes, slice_text
from areastats.plans.census import FIRST_YEAR

AREA = ("Municipality_code", "District_code", "Section_code", "Year")


def missing_from_files(rows: DataFrame) -> DataFrame:
    """One row per area and file of its group that has no row for the area.

    ``rows`` hold ``group_pos``, ``file_id`` and the area columns.  Every file with a row belongs
    to its group; rows without a municipality count for nothing else.
    """
    # Both lists are bounded by the number of files in a group.
    groups = rows.groupBy("group_pos").agg(F.collect_set("file_id").alias("files"))
    areas = rows.where("Municipality_code is not null").groupBy("group_pos", *AREA).agg(F.collect_set("file_id").alias("having"))
    lost = areas.join(groups, "group_pos").select(F.explode(F.array_except("files", "having")).alias("file_id"), *AREA)
    return lost.select("file_id", *AREA)


def atlas_areas(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Province group, file and area of every atlas row."""
    return rows.join(manifest.select("file_id", "group_pos"), "file_id").select(
        "group_pos",
        "file_id",
        slice_text("municipalities", 1, 5).alias("Municipality_code"),
        slice_text("distritos", 6, 2).alias("District_code"),
        slice_text("secciones", 8, 3).alias("Section_code"),
        F.col("periodo").try_cast("int").alias("Year"),
    )


def census_areas(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Year group, file and area of every census row.

    District rows lose their municipality, as the census sums districts from sections instead.
    """
    location = finest_label("secciones", "municipios", "provincias", "total_nacional", "seccion_censal")
    located = rows.join(manifest.select("file_id", "group_pos"), "file_id").withColumn("at", location_codes(location))
    counted = F.col("at.district").isNull() | F.col("at.section").isNotNull()
    return located.select(
        "group_pos",
        "file_id",
        F.when(counted, F.col("at.municipality")).alias("Municipality_code"),
        F.col("at.district").alias("District_code"),
        F.col("at.section").alias("Section_code"),
        (F.lit(FIRST_YEAR) + F.col("group_pos")).cast("int").alias("Year"),
    )
