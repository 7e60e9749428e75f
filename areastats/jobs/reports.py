"""Reports across datasets and checks of the raw exports.

These combine the pipelines (income with rent, rent with prices, income with
population) or audit the exports themselves.  Each builds only the columns it
needs: asking the atlas or the census for one indicator pivots that one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.labels import slice_text
from areastats.functions.parsing import is_locale_number, is_missing_text, local_to_utc, parse_decimal, parse_quarter, to_integer, zero_pad
from areastats.plans.register import ZONE, dataset_pages, decode_register
from areastats.jobs.pipelines import BIG_CITY, atlas_table, census_table, section_directory
from areastats.operators.combine import enrich, union_by_name
from areastats.plans.atlas import NET_INCOME_PER_PERSON
from areastats.plans.census import POPULATION
from areastats.plans.prices import (
    GENERAL_CLASS, GENERAL_CLASS_LABEL, cpi_long, general_cpi, house_price_by_community, rental_price_index_table,
)
from areastats.session import fresh_folder
from areastats.sources.datastore import datastore_records
from areastats.sources.lookups import SPENDING_CLASSES
from areastats.sources.tables import read_table

EXPORT_TABLES = ("atlas_rows", "census_rows", "rent_rows", "hpi_rows", "cpi_rows")


def atlas_income(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """``Municipality_code, District_code, Section_code, Year, net_income`` of one level."""
    table = atlas_table(spark, data_dir, columns=[NET_INCOME_PER_PERSON])
    return table.where(F.col("level") == F.lit(level)).select(
        "Province_code",
        "Municipality_code",
        "District_code",
        "Section_code",
        "Year",
        F.col(NET_INCOME_PER_PERSON).alias("net_income"),
    )


def census_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census table holding only the total population column."""
    return census_table(spark, data_dir, columns=[POPULATION])


def income_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of section net income per person
    by province and year (exact count)."""
    values = atlas_income(spark, data_dir, "Sections").where(F.col("net_income").isNotNull())
    q = values.groupBy("Province_code", "Year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("net_income", [0.1, 0.5, 0.9], 10000).alias("p"),
    )
    return q.select("Province_code", "Year", "n", *[F.col("p")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def distinct_sections_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct census sections with atlas data per province."""
    rows = read_table(spark, data_dir, "atlas_rows").where(F.col("secciones").isNotNull() & (F.col("secciones") != ""))
    section = F.struct(
        slice_text("municipalities", 1, 5), slice_text("distritos", 6, 2), slice_text("secciones", 8, 3)
    )
    return rows.groupBy(slice_text("municipalities", 1, 2).alias("Province_code")).agg(
        F.approx_count_distinct(section, 0.01).alias("sections_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def census_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each municipality's reported census population against the sum of its sections."""
    table = census_population(spark, data_dir).where(F.col("level").isin("Municipality", "Sections"))
    is_muni = F.col("level") == F.lit("Municipality")
    is_section = F.col("level") == F.lit("Sections")
    g = table.groupBy("Municipality_code", "Year").agg(
        F.max(F.when(is_muni, F.col(POPULATION))).alias("reported"),
        F.count(F.when(is_muni, F.lit(1))).alias("_munis"),
        F.sum(F.when(is_section, F.coalesce(F.col(POPULATION), F.lit(0)))).alias("sections_sum"),
    )
    reported = F.when(F.col("_munis") > 0, F.col("reported"))
    return g.select(
        "Municipality_code",
        "Year",
        reported.cast("bigint").alias("reported"),
        F.col("sections_sum").cast("bigint").alias("sections_sum"),
        (reported - F.col("sections_sum")).cast("bigint").alias("difference"),
    )


def income_rent_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """District net income per person beside the district rental index of the year."""
    income = atlas_income(spark, data_dir, "Districts").select("Municipality_code", "District_code", "Year", "net_income")
    rent = rental_price_index_table(read_table(spark, data_dir, "rent_rows")).where(F.col("level") == F.lit("Districts"))
    rent = rent.select("Municipality_code", "District_code", "Year", F.col("Household_rental_index").alias("rent_index"))
    joined = income.join(rent, ["Municipality_code", "District_code", "Year"])
    ratio = F.when(F.col("net_income") != 0, F.col("rent_index") / F.col("net_income"))
    return joined.select("Municipality_code", "District_code", "Year", "net_income", "rent_index", ratio.alias("rent_to_income"))


def real_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal rental index deflated by the year's mean general consumer price index."""
    rent = rental_price_index_table(read_table(spark, data_dir, "rent_rows")).where(F.col("level") == F.lit("Municipality"))
    cpi = general_cpi(read_table(spark, data_dir, "cpi_rows")).groupBy("Year").agg(F.avg("general").alias("cpi_mean"))
    joined = rent.select("Municipality_code", "Year", F.col("Household_rental_index").alias("rent_index")).join(cpi, "Year")
    return joined.select(
        "Municipality_code", "Year", "rent_index", "cpi_mean", F.try_divide(F.col("rent_index") * 100, F.col("cpi_mean")).alias("real_index")
    )


def house_price_cpi_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community whole-market house price index in constant prices of the quarter."""
    hpi = house_price_by_community(read_table(spark, data_dir, "hpi_rows")).select(
        "Autonomous_community_code", "Year", "Quarter", F.col("Whole_housing_market").alias("whole_market")
    )
    monthly = general_cpi(read_table(spark, data_dir, "cpi_rows"))
    cpi = monthly.groupBy("Year", F.ceil(F.col("Month") / 3).cast("int").alias("Quarter")).agg(
        F.avg("general").alias("cpi_mean")
    )
    joined = hpi.join(cpi, ["Year", "Quarter"])
    return joined.select(
        "Autonomous_community_code",
        "Year",
        "Quarter",
        "whole_market",
        "cpi_mean",
        F.try_divide(F.col("whole_market") * 100, F.col("cpi_mean")).alias("real_index"),
    )


def section_income_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted mean net income per person of each municipality's sections."""
    keys = ["Municipality_code", "District_code", "Section_code", "Year"]
    income = atlas_income(spark, data_dir, "Sections").select(*keys, "net_income")
    population = census_population(spark, data_dir).where(F.col("level") == F.lit("Sections")).select(*keys, POPULATION)
    both = income.join(population, keys).where(F.col("net_income").isNotNull() & F.col(POPULATION).isNotNull())
    g = both.groupBy("Municipality_code", "Year").agg(
        F.count(F.lit(1)).alias("sections"),
        F.sum(POPULATION).cast("bigint").alias("population"),
        F.sum(F.col("net_income") * F.col(POPULATION)).alias("_weighted"),
    )
    weighted = F.when(F.col("population") != 0, F.col("_weighted") / F.col("population"))
    return g.select("Municipality_code", "Year", "sections", "population", weighted.alias("weighted_income"))


def population_change_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each census section's total population."""
    sections = census_population(spark, data_dir).where(F.col("level") == F.lit("Sections"))
    w = Window.partitionBy("Municipality_code", "District_code", "Section_code").orderBy("Year").rangeBetween(-1, -1)
    with_prev = sections.select(
        "Municipality_code", "District_code", "Section_code", "Year", POPULATION, F.max(POPULATION).over(w).alias("previous")
    )
    change = F.col(POPULATION) - F.col("previous")
    pct = F.when(F.col("previous") != 0, change * 100.0 / F.col("previous"))
    return with_prev.select(
        "Municipality_code",
        "District_code",
        "Section_code",
        "Year",
        F.col(POPULATION).alias("Population"),
        F.col("previous").cast("bigint").alias("previous"),
        change.cast("bigint").alias("change"),
        pct.alias("pct_change"),
    )


def enrich_natural(spark: SparkSession, data_dir: str, municipality: str = BIG_CITY) -> DataFrame:
    """The city's atlas sections and years joined to the section directory on every
    shared column (district and section code, exact text)."""
    rows = read_table(spark, data_dir, "atlas_rows").where(
        F.col("municipalities").startswith(municipality)
        & (F.col("distritos") != "")
        & (F.col("secciones") != "")
    )
    facts = rows.select(
        slice_text("distritos", 6, 2).alias("District_code"),
        slice_text("secciones", 8, 3).alias("Section_code"),
        F.col("periodo").try_cast("int").alias("Year"),
    ).distinct()
    joined = enrich(facts, section_directory(spark, data_dir))
    return joined.select(
        "District_code",
        "Section_code",
        "Year",
        "District_name",
        "Geometry_ETRS89",
        "Geometry_WGS84",
        "Neighborhood_name",
        "AEB_code",
        "Neighborhood_code",
    )


def export_quality(tables: dict[str, DataFrame], manifest: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Per export file: rows, exact repeats (ignoring line numbers), missing and
    malformed statistics.  Rows with malformed totals are written to
    ``quarantine_path`` when it is given."""
    per_file = []
    quarantined = []
    for name, df in tables.items():
        content = [c for c in df.columns if c != "line_no"]
        # Level 1: one row per distinct row content; level 2 sums per file.
        distinct = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
        missing = is_missing_text(F.col("total"))
        malformed = ~missing & ~is_locale_number(F.col("total"))
        per_file.append(
            distinct.groupBy("file_id").agg(
                F.sum("_n").alias("rows"),
                F.count(F.lit(1)).alias("_distinct"),
                F.sum(F.when(missing, F.col("_n")).otherwise(0)).alias("missing"),
                F.sum(F.when(malformed, F.col("_n")).otherwise(0)).alias("malformed"),
            )
        )
        bad = df.where(~is_missing_text(F.col("total")) & ~is_locale_number(F.col("total")))
        quarantined.append(bad.withColumn("source_table", F.lit(name)))
    if quarantine_path is not None:
        # One write for every table's malformed rows, partitioned by table.
        union_by_name(quarantined).write.partitionBy("source_table").parquet(quarantine_path)
    stacked = per_file[0]
    for p in per_file[1:]:
        stacked = stacked.unionByName(p)
    report = stacked.groupBy("file_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("_distinct").alias("_distinct"),
        F.sum("missing").alias("missing"),
        F.sum("malformed").alias("malformed"),
    )
    sources = manifest.select("file_id", "source").dropDuplicates(["file_id"])
    return report.join(sources, "file_id", "left").select(
        "file_id",
        "source",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
        F.col("missing").cast("bigint").alias("missing"),
        F.col("malformed").cast("bigint").alias("malformed"),
    )


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every export file; malformed rows go to a new quarantine folder."""
    tables = {t: read_table(spark, data_dir, t) for t in EXPORT_TABLES}
    return export_quality(tables, read_table(spark, data_dir, "export_files"), fresh_folder(spark, "quarantine"))


def cpi_annual_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly general consumer price index with its change over the same month of
    the year before, in percent (null without a previous value or when it is 0)."""
    monthly = general_cpi(read_table(spark, data_dir, "cpi_rows")).where(F.col("Year").isNotNull() & F.col("Month").isNotNull())
    previous = monthly.select((F.col("Year") + 1).alias("Year"), "Month", F.col("general").alias("previous"))
    joined = monthly.join(previous, ["Year", "Month"], "left")
    change = F.when(F.col("previous") != 0, (F.col("general") / F.col("previous") - 1) * 100)
    return joined.select("Year", "Month", "general", "previous", change.alias("annual_change_pct"))


def spending_class_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly price level of each spending class against all consumer prices, under English names.

    Both means cover the months in which the class and the general index have a value.
    """
    rows = read_table(spark, data_dir, "cpi_rows")
    monthly = cpi_long(rows).groupBy("label", "Year", "Month").agg(F.min("value").alias("value"))
    months = monthly.join(general_cpi(rows), ["Year", "Month"], "left")
    both = F.col("value").isNotNull() & F.col("general").isNotNull()
    yearly = months.groupBy("label", "Year").agg(
        F.count_if(both).alias("months"),
        F.avg(F.when(both, F.col("value"))).alias("mean_index"),
        F.avg(F.when(both, F.col("general"))).alias("general_index"),
    )
    names = F.create_map(*(F.lit(x) for name in SPENDING_CLASSES for x in (name[:4], name)))
    english = F.coalesce(F.try_element_at(names, F.regexp_extract("label", "^[0-9]{4}", 0)), "label")
    return yearly.select(
        F.when(F.col("label") == GENERAL_CLASS, GENERAL_CLASS_LABEL).otherwise(F.col("label")).alias("class_label"),
        english.alias("class_name"), "Year", "months", "mean_index", "general_index",
        F.try_divide(100 * F.col("mean_index"), F.col("general_index")).alias("relative_price"),
    )


def rent_variation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """District rent index change recomputed from the index beside the annual
    variation the export reports, and their difference in percentage points."""
    rows = read_table(spark, data_dir, "rent_rows").where(F.col("distritos").isNotNull())
    keys = ["Municipality_code", "District_code", "Year"]
    parsed = rows.select(
        "tipo_de_dato",
        slice_text("distritos", 1, 5).alias("Municipality_code"),
        slice_text("distritos", 6, 2).alias("District_code"),
        F.col("periodo").try_cast("int").alias("Year"),
        parse_decimal("total").alias("value"),
    ).where(F.col("tipo_de_dato").isin("Índice", "Variación anual"))
    # Index and reported variation side by side: one aggregation, smallest value of a
    # repeated cell.
    wide = parsed.groupBy(*keys).agg(
        F.min(F.when(F.col("tipo_de_dato") == "Índice", F.col("value"))).alias("rent_index"),
        F.min(F.when(F.col("tipo_de_dato") == "Variación anual", F.col("value"))).alias("reported_change"),
        F.count(F.when(F.col("tipo_de_dato") == "Índice", F.lit(1))).alias("_has_index"),
    )
    current = wide.where(F.col("_has_index") > 0).drop("_has_index")
    previous = current.select(
        "Municipality_code", "District_code", (F.col("Year") + 1).alias("Year"), F.col("rent_index").alias("previous_index")
    )
    joined = current.join(previous, keys, "left")
    computed = F.when(F.col("previous_index") != 0, (F.col("rent_index") / F.col("previous_index") - 1) * 100)
    return joined.select(
        *keys,
        "rent_index",
        "previous_index",
        computed.alias("computed_change"),
        "reported_change",
        (computed - F.col("reported_change")).alias("difference"),
    )


def district_income_ranking(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` districts of each municipality and year by net income per person
    (ties share a rank; districts without a value are not ranked)."""
    income = atlas_income(spark, data_dir, "Districts").where(F.col("net_income").isNotNull())
    w = Window.partitionBy("Municipality_code", "Year").orderBy(F.col("net_income").desc())
    ranked = income.select("Municipality_code", "District_code", "Year", "net_income", F.rank().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("int"))


def house_price_variation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-market house price index change over the same quarter a year earlier,
    recomputed from the index, beside the annual variation the export reports."""
    rows = read_table(spark, data_dir, "hpi_rows").where(
        (F.col("index_type") == F.lit("General")) & F.col("indices_and_rates").isin("Index", "Annual variation")
    )
    period = parse_quarter("periodo")
    parsed = rows.select(
        slice_text("communities", 1, 2).alias("Autonomous_community_code"),
        period["year"].alias("Year"),
        period["quarter"].alias("Quarter"),
        "indices_and_rates",
        parse_decimal("total").alias("value"),
    )
    keys = ["Autonomous_community_code", "Year", "Quarter"]
    wide = parsed.groupBy(*keys).agg(
        F.min(F.when(F.col("indices_and_rates") == "Index", F.col("value"))).alias("index"),
        F.min(F.when(F.col("indices_and_rates") == "Annual variation", F.col("value"))).alias("reported_change"),
        F.count(F.when(F.col("indices_and_rates") == "Index", F.lit(1))).alias("_has_index"),
    )
    current = wide.where(F.col("_has_index") > 0).drop("_has_index")
    previous = current.select(
        F.col("Autonomous_community_code").alias("_community"),
        (F.col("Year") + 1).alias("_year"),
        F.col("Quarter").alias("_quarter"),
        F.col("index").alias("previous_index"),
    )
    # The national series has a null community code; it matches its own previous year.
    joined = current.join(
        previous,
        F.col("Autonomous_community_code").eqNullSafe(F.col("_community"))
        & (F.col("Year") == F.col("_year"))
        & (F.col("Quarter") == F.col("_quarter")),
        "left",
    )
    computed = F.when(F.col("previous_index") != 0, (F.col("index") / F.col("previous_index") - 1) * 100)
    return joined.select(
        *keys,
        "index",
        "previous_index",
        computed.alias("computed_change"),
        "reported_change",
        (computed - F.col("reported_change")).alias("difference"),
    )


# Five-year age bands written as the census writes them after normalising.
def age_band(age):
    """'0-4' ... '95-99' for ages 0 to 99, '>99' from 100, null otherwise."""
    low = (F.floor(age / 5) * 5).cast("int")
    return (
        F.when(age >= 100, F.lit(">99"))
        .when(age >= 0, F.concat(low.cast("string"), F.lit("-"), (low + 4).cast("string")))
    )


def register_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """City register population by snapshot, district, sex and five-year age band, in
    the census's band labels so the two sources can be compared."""
    pages = dataset_pages(read_table(spark, data_dir, "catalog_responses"), read_table(spark, data_dir, "datastore_pages"))
    records = datastore_records(pages).withColumn("_age_code", F.col("EDAT_1"))
    decoded = decode_register(records, read_table(spark, data_dir, "register_dimensions"), trim_labels=True)
    rows = decoded.select(
        local_to_utc("Data_Referencia", ZONE).alias("DateStart"),
        zero_pad("Codi_Districte").alias("District_code"),
        F.col("SEXE").alias("Sex"),
        age_band(to_integer(records_age_code())).alias("Age_band"),
        to_integer("Valor").alias("NumberOfPeople"),
    )
    return rows.groupBy("DateStart", "District_code", "Sex", "Age_band").agg(
        F.sum("NumberOfPeople").cast("bigint").alias("NumberOfPeople")
    )


def records_age_code():
    """The raw age code kept beside the decoded age label."""
    return F.col("_age_code")
