"""Reading the raw tables the jobs start from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder
(local path or any URI Spark can read).  Reading is lazy: Catalyst prunes columns
and pushes filters into the scan, so a job that needs two columns reads two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
