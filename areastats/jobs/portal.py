"""Jobs over the open-data portal's saved responses: catalog search results and
datastore pages of the city register, plus the register's cleaning steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.parsing import local_to_utc as local_to_utc_expr
from areastats.functions.parsing import to_integer as to_integer_expr
from areastats.functions.parsing import zero_pad as zero_pad_expr
from areastats.operators.columns import rename_concat as rename_concat_op
from areastats.operators.columns import transform_columns as transform_columns_op
from areastats.operators.combine import decode_dimensions as decode_dimensions_op
from areastats.operators.rollup import append_aggregates as append_aggregates_op
from areastats.plans.register import ZONE
from areastats.sources.catalog import dataset_resources, find_resource, first_resource, flatten_catalog
from areastats.sources.datastore import datastore_records as records_of
from areastats.sources.tables import read_table

REGISTER_TITLE = "Population by sex and age"
ADMINISTRATIVE_UNITS_TITLE = "Administrative units of the city of Barcelona"


def catalog_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per catalog response, dataset and resource."""
    return flatten_catalog(read_table(spark, data_dir, "catalog_responses"))


def catalog_by_title(spark: SparkSession, data_dir: str, title: str = REGISTER_TITLE) -> DataFrame:
    """Resource ids of the first catalog dataset with the given English title."""
    return dataset_resources(read_table(spark, data_dir, "catalog_responses"), title)


def catalog_resource_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census-section JSON resource of the administrative-units dataset."""
    return find_resource(
        read_table(spark, data_dir, "catalog_responses"), ADMINISTRATIVE_UNITS_TITLE, "JSON", "SeccionsCensals"
    )


def first_resource_job(spark: SparkSession, data_dir: str, fmt: str = "JSON", contains: str = ".json") -> DataFrame:
    """Each catalog dataset's first resource of a format whose name contains a text."""
    return first_resource(read_table(spark, data_dir, "catalog_responses"), fmt, contains)


def register_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records of the latest copy of every datastore page, as text."""
    return records_of(read_table(spark, data_dir, "datastore_pages"))


def datastore_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records unnested from the datastore pages, re-fetched pages once."""
    return register_records(spark, data_dir).select(
        "resource_id",
        "page_no",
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


def decode_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records with sex and age codes replaced by their English labels."""
    records = register_records(spark, data_dir)
    decoded = decode_dimensions_op(
        records,
        read_table(spark, data_dir, "register_dimensions"),
        ["SEXE", "EDAT_1"],
        "desc_dimensio",
        "codi_dimensio",
        "desc_valor_en",
    )
    return decoded.select("resource_id", "_id", "SEXE", "EDAT_1", "Codi_Districte", "Codi_Barri", "Data_Referencia", "Valor")


def rename_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records renamed to the harmonised names, with a district-neighbourhood area."""
    records = register_records(spark, data_dir)
    return rename_concat_op(
        records,
        {
            "District_code": ["Codi_Districte"],
            "Neighborhood_code": ["Codi_Barri"],
            "Sex": ["SEXE"],
            "DateStart": ["Data_Referencia"],
            "NumberOfPeople": ["Valor"],
            "Age": ["EDAT_1"],
            "Area": ["Codi_Districte", F.lit("-"), "Codi_Barri"],
        },
        keep=["resource_id", "_id"],
    )


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register district and neighbourhood codes printed with at least two digits."""
    records = register_records(spark, data_dir)
    return records.select(
        "resource_id",
        "_id",
        zero_pad_expr("Codi_Districte").alias("District_code"),
        zero_pad_expr("Codi_Barri").alias("Neighborhood_code"),
    )


def to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register head counts as 64-bit integers."""
    records = register_records(spark, data_dir)
    return records.select("resource_id", "_id", to_integer_expr("Valor").alias("NumberOfPeople"))


def local_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register reference times converted from Madrid wall-clock time to UTC."""
    records = register_records(spark, data_dir)
    return records.select("resource_id", "_id", "Data_Referencia", local_to_utc_expr("Data_Referencia", ZONE).alias("DateStart"))


def transform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records with codes padded, counts typed and times in UTC, in place."""
    records = register_records(spark, data_dir)
    out = transform_columns_op(
        records,
        {
            "Codi_Districte": zero_pad_expr,
            "Codi_Barri": zero_pad_expr,
            "Valor": to_integer_expr,
            "Data_Referencia": lambda c: local_to_utc_expr(c, ZONE),
        },
    )
    return out.select("resource_id", "_id", "Data_Referencia", "Codi_Districte", "Codi_Barri", "SEXE", "EDAT_1", "Valor")


def append_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register detail rows followed by totals per date, district, sex and age and per
    date and sex."""
    records = register_records(spark, data_dir)
    detail = records.select(
        F.col("Data_Referencia").alias("Date"),
        F.col("Codi_Districte").alias("District_code"),
        F.col("Codi_Barri").alias("Neighborhood_code"),
        F.col("SEXE").alias("Sex"),
        F.col("EDAT_1").alias("Age"),
        to_integer_expr("Valor").alias("NumberOfPeople"),
    )
    return append_aggregates_op(
        detail,
        [
            (["Date", "District_code", "Sex", "Age"], [("NumberOfPeople", "sum")]),
            (["Date", "Sex"], [("NumberOfPeople", "sum")]),
        ],
    ).select("Date", "District_code", "Neighborhood_code", "Sex", "Age", "NumberOfPeople")
