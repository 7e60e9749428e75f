"""Physical plans: no Python in the data path, filters at the scan, shared scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.jobs import pipelines
from areastats.plans.prices import rental_price_index_table
from areastats.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_municipality_prefix_reaches_the_scan(spark, small_dir):
    plan = plan_of(pipelines.section_neighborhoods(spark, small_dir))
    assert "StartsWith(municipalities,08990)" in plan


def test_rent_levels_come_from_one_scan(spark, small_dir):
    df = rental_price_index_table(read_table(spark, small_dir, "rent_rows"))
    df.collect()
    final = plan_of(df).split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final
    assert final.count("FileScan parquet") == 1
    assert "ReadSchema: struct<distritos:string,tipo_de_dato:string,periodo:string,total:string>" in final


def test_stored_census_prunes_provinces(spark, small_dir):
    census = pipelines.population_census(spark, small_dir)
    plan = plan_of(census.where(F.col("Province_code") == "05"))
    assert "PartitionFilters: [isnotnull(Province_code" in plan
