"""The city register over time and beside the census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.parsing import local_time, local_to_utc, to_integer, zero_pad
from areastats.jobs.pipelines import BIG_CITY, census_table
from areastats.jobs.reports import age_band
from areastats.plans.census import POPULATION
from areastats.plans.register import ZONE, dataset_pages, decode_register
from areastats.sources.datastore import datastore_records
from areastats.sources.tables import read_table

#: The register's labels of the sexes and the census's.
CENSUS_SEX = {"Female": "Females", "Male": "Males"}
#: Lowest ages of the census's five-year bands; from 100 on there is one band.
BAND_STARTS = range(0, 100, 5)
OLDEST = 100


def register_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register records with ``reference_time`` as written, ``DateStart`` in UTC, area, sex, age and count."""
    pages = dataset_pages(read_table(spark, data_dir, "catalog_responses"), read_table(spark, data_dir, "datastore_pages"))
    # Decoding would replace the age's number by its label.
    records = datastore_records(pages).withColumn("age_number", to_integer("EDAT_1"))
    return decode_register(records, read_table(spark, data_dir, "register_dimensions")).select(
        local_time("Data_Referencia").alias("reference_time"),
        local_to_utc("Data_Referencia", ZONE).alias("DateStart"),
        zero_pad("Codi_Districte").alias("District_code"),
        F.col("SEXE").alias("Sex"),
        F.col("age_number").alias("age"),
        to_integer("Valor").alias("people"),
    )


def census_bands(spark: SparkSession, data_dir: str, municipality: str) -> DataFrame:
    """Census population of a municipality's districts, one row per year, sex and age band."""
    bands = {f"{a}-{a + 4}": f"{a}_{a + 4}" for a in BAND_STARTS} | {">99": "over_99"}
    cells = [(sex, band, f"{POPULATION}_Sex_{sex}_Age_{name}") for sex in CENSUS_SEX.values() for band, name in bands.items()]
    table = census_table(spark, data_dir, columns=[column for *_, column in cells])
    districts = table.where((F.col("level") == "Districts") & (F.col("Municipality_code") == municipality))
    counts = F.array(*(
        F.struct(F.lit(sex).alias("Sex"), F.lit(band).alias("Age"), F.col(column).alias("census_population")) for sex, band, column in cells
    ))
    return districts.select("District_code", "Year", F.inline(counts))


def register_census_comparison(spark: SparkSession, data_dir: str, municipality: str = BIG_CITY) -> DataFrame:
    """Register population by snapshot, district, sex and age band beside the census of the same year.

    Districts that only the census has add no rows.
    """
    sex = F.col("Sex")
    for label, name in CENSUS_SEX.items():
        sex = F.when(F.col("Sex") == label, name).otherwise(sex)
    people = register_people(spark, data_dir).select(
        "DateStart", F.year("reference_time").alias("Year"), "District_code", sex.alias("Sex"), age_band(F.col("age")).alias("Age"), "people"
    )
    counted = people.groupBy("DateStart", "Year", "District_code", "Sex", "Age").agg(F.sum("people").alias("register_population"))
    both = counted.join(census_bands(spark, data_dir, municipality), ["District_code", "Year", "Sex", "Age"], "left")
    return both.select(
        "DateStart", "Year", "District_code", "Sex", "Age", "register_population", "census_population",
        (F.col("register_population") - F.col("census_population")).alias("difference"),
    )


def register_cohort_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each birth cohort of the register beside itself a year earlier, by district and sex.

    What changes within a cohort is migration and deaths, not ageing.  The oldest age is open, so
    it is compared with the two ages that grow into it.  A suppressed count makes its cohort unknown.
    """
    people = register_people(spark, data_dir).where(F.col("reference_time").isNotNull() & F.col("age").between(0, OLDEST))
    total = lambda column: F.when(F.count(column) == F.count(F.lit(1)), F.sum(column))
    keys = ["reference_time", "District_code", "Sex"]
    now = people.groupBy(*keys, F.col("age").cast("int").alias("Age")).agg(total("people").alias("population"))
    ages = F.when(F.col("grown") == OLDEST, 2).otherwise(1)
    before = now.groupBy(*(F.col(k).alias(f"_{k}") for k in keys), F.least(F.col("Age") + 1, F.lit(OLDEST)).alias("grown")).agg(
        total("population").alias("sum"), F.count(F.lit(1)).alias("ages")
    ).withColumn("previous", F.when(F.col("ages") == ages, F.col("sum")))
    same = (
        (F.col("reference_time") - F.expr("INTERVAL 1 YEAR") == F.col("_reference_time"))
        & (F.col("Age") == F.col("grown"))
        & F.col("District_code").eqNullSafe(F.col("_District_code"))
        & F.col("Sex").eqNullSafe(F.col("_Sex"))
    )
    return now.join(before, same, "left").select(
        *keys, "Age", "population", "previous",
        (F.col("population") - F.col("previous")).alias("change"),
        F.try_divide(F.col("population").cast("double"), F.col("previous").cast("double")).alias("ratio"),
    )
