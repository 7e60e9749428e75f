"""Analysis tables of areas across datasets, and the release that holds them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.functions.labels import finest_label, location_codes, slice_text
from areastats.functions.parsing import zero_pad
from areastats.jobs import pipelines
from areastats.jobs.pipelines import BIG_CITY, atlas_table, census_table, padded_directory, stored
from areastats.operators.columns import q
from areastats.plans.atlas import NET_INCOME_PER_PERSON
from areastats.plans.census import FIRST_YEAR, POPULATION
from areastats.plans.losses import atlas_areas, census_areas, missing_from_files
from areastats.plans.prices import general_cpi, house_price_index_table, rental_price_index_table
from areastats.sources.tables import read_table

RESIDENTS = "Poblacion"
OVER_64 = "Porcentaje_de_poblacion_Nationality_Total_Age_over_64"
FOREIGN = "Porcentaje_de_poblacion_Nationality_Foreign"
SECTION = ("Municipality_code", "District_code", "Section_code", "Year")


def merge_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas and years that the atlas and the census lose, with each file that lacks them."""
    manifest = read_table(spark, data_dir, "export_files")
    atlas = missing_from_files(atlas_areas(read_table(spark, data_dir, "atlas_rows"), manifest))
    census = missing_from_files(census_areas(read_table(spark, data_dir, "census_rows"), manifest))
    return atlas.select(F.lit("atlas").alias("source"), "*").unionByName(census.select(F.lit("census").alias("source"), "*"))


def area_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, population, rents, house prices and consumer prices of municipalities and districts by year.

    An area and year appears if the atlas, the census or the rent index has it; prices, which hold
    for a province or the country, are added to what is there.
    """
    rents = rental_price_index_table(read_table(spark, data_dir, "rent_rows"))
    sources = [
        (atlas_table(spark, data_dir, columns=[NET_INCOME_PER_PERSON]), NET_INCOME_PER_PERSON, "net_income_per_person", "double"),
        (census_table(spark, data_dir, columns=[POPULATION]), POPULATION, "population", "bigint"),
        (rents, "Household_rental_index", "rent_index", "double"),
    ]
    keys = ["level", "Municipality_code", "District_code", "Year"]
    parts = [df.select(*keys, F.col(column).cast(kind).alias(name)) for df, column, name, kind in sources]
    # Stacked, the datasets align in one aggregation, whichever of them have an area.
    stacked = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    stacked = stacked.where(F.col("level").isin("Municipality", "Districts") & F.col("Year").isNotNull())
    areas = stacked.groupBy(*keys).agg(*(F.min(name).alias(name) for *_, name, _ in sources))
    houses = house_price_index_table(read_table(spark, data_dir, "hpi_rows")).where("Province_code is not null and Year is not null")
    houses = houses.groupBy("Province_code", "Year").agg(F.avg("Whole_housing_market").alias("house_price_index"))
    prices = general_cpi(read_table(spark, data_dir, "cpi_rows")).groupBy("Year").agg(F.avg("general").alias("consumer_price_index"))
    areas = areas.withColumn("Province_code", F.substring("Municipality_code", 1, 2))
    return areas.join(houses, ["Province_code", "Year"], "left").join(prices, "Year", "left").select(
        *keys, "net_income_per_person", "population", "rent_index", "house_price_index", "consumer_price_index"
    )


def area_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every municipality, district and section of the atlas, the census and the rents, with the years each covers.

    A row counts for its own area and for those above it.  A municipality has its latest name.
    """
    manifest = read_table(spark, data_dir, "export_files").select("file_id", "group_pos")
    atlas, census = read_table(spark, data_dir, "atlas_rows"), read_table(spark, data_dir, "census_rows").join(manifest, "file_id")
    year, nameless = F.col("periodo").try_cast("int"), F.lit(None).cast("string")
    census_label = finest_label("secciones", "municipios", "provincias", "total_nacional", "seccion_censal")
    parts = {
        "atlas": (atlas, finest_label("secciones", "distritos", "municipalities"), year, F.nullif(F.trim(slice_text("municipalities", 7)), F.lit(""))),
        "census": (census, census_label, (F.lit(FIRST_YEAR) + F.col("group_pos")).cast("int"), nameless),
        "rent": (read_table(spark, data_dir, "rent_rows"), F.col("distritos"), year, nameless),
    }
    rows = reduce(DataFrame.unionByName, (
        df.select(F.lit(source).alias("source"), location_codes(label).alias("at"), when.alias("year"), name.alias("name"))
        for source, (df, label, when, name) in parts.items()
    ))
    # Few rows are left per area, source and year before they are repeated for the areas above.
    codes = {"Municipality_code": "municipality", "District_code": "district", "Section_code": "section"}
    seen = rows.where("at.municipality is not null").groupBy("source", "year", *(F.col(f"at.{part}").alias(c) for c, part in codes.items()))
    seen = seen.agg(F.min("name").alias("name"))
    # The smallest name of the latest year: years count backwards.
    names = seen.where("name is not null").groupBy("Municipality_code").agg(
        F.min(F.struct(F.coalesce(-F.col("year"), F.lit(2**31 - 1)).alias("age"), "name"))["name"].alias("Municipality_name")
    )
    levels = []
    for depth, level in enumerate(("Municipality", "Districts", "Sections"), start=1):
        kept = [F.when(F.lit(i < depth), F.col(c)).alias(c) for i, c in enumerate(codes)]
        levels.append(F.when(F.col(list(codes)[depth - 1]).isNotNull(), F.struct(F.lit(level).alias("level"), *kept)))
    spread = seen.select("source", "year", F.explode(F.array_compact(F.array(*levels))).alias("area")).select("source", "year", "area.*")
    # An area has no more years than the exports cover.
    years = [F.size(F.collect_set(F.when(F.col("source") == source, F.col("year")))).cast("bigint").alias(f"{source}_years") for source in parts]
    areas = spread.groupBy("level", *codes).agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), *years)
    return areas.join(names, "Municipality_code", "left").select(
        "level", *codes, "Municipality_name", "first_year", "last_year", *(f"{source}_years" for source in parts)
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Mean of a column by weight over the rows that have both; null without weight."""
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    total = F.sum(F.when(both, F.col(weight)))
    return F.when(total != 0, F.sum(F.col(value) * F.col(weight)) / total)


def neighborhood_profile(spark: SparkSession, data_dir: str, municipality: str = BIG_CITY) -> DataFrame:
    """Population, income, age and nationality of the city's neighbourhoods by year, from their sections."""
    atlas = atlas_table(
        spark, data_dir, municipality_codes=[municipality], columns=[RESIDENTS, NET_INCOME_PER_PERSON, OVER_64, FOREIGN]
    ).where(F.col("level") == "Sections")
    # A section listed twice in a neighbourhood counts once there.
    places = padded_directory(spark, data_dir).select(
        "District_code", "Section_code", zero_pad("Neighborhood_code", 2).alias("Neighborhood_code")
    ).distinct()
    joined = atlas.join(places, ["District_code", "Section_code"])
    means = {"net_income_per_person": NET_INCOME_PER_PERSON, "pct_over_64": OVER_64, "pct_foreign": FOREIGN}
    return joined.groupBy("Neighborhood_code", "Year").agg(
        F.count(F.lit(1)).alias("sections"),
        F.sum(RESIDENTS).alias("population"),
        *(weighted_mean(column, RESIDENTS).alias(name) for name, column in means.items()),
    )


AGES = tuple(f"{POPULATION}_Age_{band}" for band in [*(f"{a}_{a + 4}" for a in range(0, 100, 5)), "over_99"])


def census_age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each municipality's census population aged 65 and over, by year.

    A suppressed count is not zero, so a sum with one is null.
    """
    table = census_table(spark, data_dir, columns=list(AGES)).where(F.col("level") == "Municipality")
    everyone = reduce(lambda x, y: x + y, map(F.col, AGES))
    older = reduce(lambda x, y: x + y, map(F.col, AGES[13:]))
    sums = table.select("Municipality_code", "Year", everyone.alias("population"), older.alias("population_65_and_over"))
    share = F.when(F.col("population") != 0, F.col("population_65_and_over") * 100.0 / F.col("population"))
    return sums.withColumn("pct_65_and_over", share)


def residential_segregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly foreign and Spanish nationals live across the sections of each municipality, by year.

    ``dissimilarity`` is the share of either group that would have to move for an even spread,
    ``isolation`` the foreign share in the average foreign resident's section.
    """
    columns = {"f": f"{POPULATION}_Nationality_Foreign", "s": f"{POPULATION}_Nationality_Spanish"}
    table = census_table(spark, data_dir, columns=list(columns.values())).where(F.col("level") == "Sections")
    rows = table.select("Municipality_code", "Year", *(F.col(c).alias(n) for n, c in columns.items())).where("f is not null and s is not null")
    town = Window.partitionBy("Municipality_code", "Year")
    rows = rows.withColumns({"foreign": F.sum("f").over(town), "spanish": F.sum("s").over(town)})
    gap = F.abs(F.try_divide("f", "foreign") - F.try_divide("s", "spanish"))
    own = F.coalesce(F.try_divide(F.col("f") * F.col("f"), F.col("f") + F.col("s")), F.lit(0.0))
    return rows.groupBy("Municipality_code", "Year", "foreign", "spanish").agg(
        F.count(F.lit(1)).alias("sections"), (F.sum(gap) / 2).alias("dissimilarity"), F.try_divide(F.sum(own), F.first("foreign")).alias("isolation")
    ).select("Municipality_code", "Year", "sections", "foreign", "spanish", "dissimilarity", "isolation")


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Theil index of section incomes by province and year, between and within municipalities.

    It follows from sums of p*y and p*y*ln(y), so sections are read once and municipalities are
    what moves.
    """
    table = atlas_table(spark, data_dir, columns=[NET_INCOME_PER_PERSON, RESIDENTS]).where(F.col("level") == "Sections")
    sections = table.groupBy("Province_code", *SECTION).agg(F.min(NET_INCOME_PER_PERSON).alias("y"), F.min(RESIDENTS).alias("p")).where("y > 0 and p > 0")
    income = F.col("p") * F.col("y")
    towns = sections.groupBy("Province_code", "Municipality_code", "Year").agg(
        F.count(F.lit(1)).alias("sections"), F.sum("p").alias("p"), F.sum(income).alias("w"), F.sum(income * F.ln("y")).alias("e")
    )
    found = towns.groupBy("Province_code", "Year").agg(
        F.sum("sections").alias("sections"), F.sum("p").alias("population"), F.sum("w").alias("w"), F.sum("e").alias("e"),
        F.sum(F.col("w") * F.ln(F.col("w") / F.col("p"))).alias("b"), F.count(F.lit(1)).alias("towns"),
    ).withColumn("mean_income", F.col("w") / F.col("population"))
    # Differences of logarithms carry rounding of this size.
    rounded = lambda c: F.when(c < 1e-12, 0.0).otherwise(c)
    theil = rounded(F.col("e") / F.col("w") - F.ln("mean_income"))
    between = F.when(F.col("towns") == 1, 0.0).otherwise(rounded(F.col("b") / F.col("w") - F.ln("mean_income")))
    found = found.withColumns({"theil": theil, "between_municipalities": between})
    within = rounded(F.col("theil") - F.col("between_municipalities")).alias("within_municipalities")
    return found.select("Province_code", "Year", "sections", "population", "mean_income", "theil", "between_municipalities", within)


TOWN = ["Municipality_code"]
#: The levels of each dataset and the area codes that a level always keeps.
RELEASE = {
    "income_atlas": {"Municipality": TOWN, "Districts": [*TOWN, "District_code"], "Sections": [*TOWN, "District_code", "Section_code"]},
    "population_census": {"Municipality": TOWN, "Districts": [*TOWN, "District_code"], "Sections": [*TOWN, "District_code", "Section_code"]},
    "rental_price_index": {"Municipality": TOWN, "Districts": [*TOWN, "District_code"]},
    "house_price_index": {"Province": ["Province_code"]},
    "consumer_price_index": {"National": ["Country_code"]},
}
PERIODS = ("Year", "Quarter", "Month")
SOURCES = ("atlas_rows", "census_rows", "rent_rows", "hpi_rows", "cpi_rows", "export_files")


def is_indicator(column: str) -> bool:
    """Whether a column is a measure rather than an area's code or name, the level or a period."""
    area = column.startswith(("Country_", "Autonomous_community_", "Province_", "Municipality_", "District_", "Section_"))
    return not area and column != "level" and column not in PERIODS


def dataset_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds all datasets, stores every level as its own table and reports what each holds.

    A stored level has no columns without values, but keeps its area codes and periods.  Later
    runs read the stored tables.
    """
    report = []
    for dataset, levels in RELEASE.items():
        table = getattr(pipelines, dataset)(spark, data_dir)
        if "level" not in table.columns:
            table = table.withColumn("level", F.lit(next(iter(levels))))
        names = [c for c in table.columns if c != "level"]
        counts = [F.count(q(c)).alias(f"n{i}") for i, c in enumerate(names)]
        # One row per level: what it holds decides its columns.
        found = table.groupBy("level").agg(F.count(F.lit(1)).alias("rows"), F.min("Year").alias("first"), F.max("Year").alias("last"), *counts)
        by_level = {r["level"]: r for r in found.collect()}
        for level, codes in levels.items():
            row = by_level.get(level)
            filled = [c for i, c in enumerate(names) if row and row[f"n{i}"]]
            kept = [c for c in names if c in filled or c in codes or c in PERIODS]
            part = table.where(F.col("level") == level).select(*map(q, kept))
            stored(spark, f"release/{dataset}/{level}", data_dir, SOURCES, lambda part=part: part)
            times = (row["first"], row["last"]) if row else (None, None)
            report.append((dataset, level, row["rows"] if row else 0, sum(map(is_indicator, filled)), *times))
    schema = "dataset string, level string, rows bigint, indicators bigint, first_year int, last_year int"
    return spark.createDataFrame(report, schema)
