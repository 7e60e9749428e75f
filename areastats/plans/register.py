"""City register population by district, neighbourhood, sex and age.

The register is published on an open-data portal: the catalog names the dataset and
its yearly resources, and each resource's records come as saved datastore pages.
The job picks the dataset by title, keeps the latest copy of every page, decodes sex
and age codes with the portal's dimension dictionary, pads area codes, types the
head count, converts the local reference time to UTC and appends district totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.parsing import local_to_utc, to_integer, zero_pad
from areastats.operators.combine import decode_dimensions
from areastats.operators.rollup import append_aggregates
from areastats.sources.catalog import dataset_resources
from areastats.sources.datastore import datastore_records

REGISTER_TITLE = "Population by sex and age"
ZONE = "Europe/Madrid"
DECODED = ("SEXE", "EDAT_1")
OUTPUT = ("District_code", "Neighborhood_code", "Sex", "Age", "DateStart", "NumberOfPeople")


def dataset_pages(responses: DataFrame, pages: DataFrame, title: str = REGISTER_TITLE) -> DataFrame:
    """Saved pages of every resource of the first dataset with the given title."""
    resources = dataset_resources(responses, title).select(F.col("resource_id")).distinct()
    return pages.join(resources, "resource_id", "left_semi")


def decode_register(records: DataFrame, dictionary: DataFrame, trim_labels: bool = True) -> DataFrame:
    return decode_dimensions(
        records,
        dictionary,
        DECODED,
        "desc_dimensio",
        "codi_dimensio",
        "desc_valor_en",
        label=F.trim if trim_labels else None,
    )


def typed_register(records: DataFrame, zone: str = ZONE) -> DataFrame:
    """Decoded records with padded codes, integer counts and UTC start times."""
    return records.select(
        zero_pad("Codi_Districte").alias("District_code"),
        zero_pad("Codi_Barri").alias("Neighborhood_code"),
        F.col("SEXE").alias("Sex"),
        F.col("EDAT_1").alias("Age"),
        local_to_utc("Data_Referencia", zone).alias("DateStart"),
        to_integer("Valor").alias("NumberOfPeople"),
    )


def municipal_population_table(
    responses: DataFrame,
    pages: DataFrame,
    dictionary: DataFrame,
    title: str = REGISTER_TITLE,
) -> DataFrame:
    """Neighbourhood rows followed by one district total per snapshot, district, sex
    and age (neighbourhood null; all-null counts sum to null)."""
    records = datastore_records(dataset_pages(responses, pages, title))
    typed = typed_register(decode_register(records, dictionary))
    return append_aggregates(
        typed,
        [(["DateStart", "District_code", "Sex", "Age"], [("NumberOfPeople", "sum")])],
    ).select(*OUTPUT)
