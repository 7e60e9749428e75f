"""Price indices: household rent by district, house prices by community and consumer
prices by spending class.

Each index arrives as one export holding several kinds of measure (the index and its
variations); the jobs keep the index level, parse periods and locale numbers, and
shape the result: rents averaged up to municipalities, house prices pivoted by market
and repeated for every province of a community, consumer prices pivoted to one
column per class.  Repeated rows count once; when one cell is reported twice with
different values the smallest wins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import column_name, slice_text
from areastats.functions.parsing import parse_decimal, parse_month, parse_quarter
from areastats.operators.columns import filter_measure, rename_strict
from areastats.operators.combine import fan_out
from areastats.operators.levels import drop_empty_columns_by_level
from areastats.operators.reshape import distinct_values, labels_by_column, pivot_wide
from areastats.sources.lookups import region_dimension

INDEX_KIND = "Índice"

# ---------------------------------------------------------------- rental price index

RENT_COLUMNS = {
    "file_id": "file_id",
    "line_no": "line_no",
    "distritos": "District_label",
    "periodo": "Year_text",
    "total": "Household_rental_index_text",
}
RENT_LEVEL_COLUMNS = (
    "level", "Country_code", "Province_code", "Municipality_code", "District_code", "Year", "Household_rental_index",
)


def rent_districts(rows: DataFrame, kind: str = INDEX_KIND) -> DataFrame:
    """One row per municipality, district and year of one measure kind, with the
    smallest value reported for it.  Fails on an unknown export column."""
    kept = filter_measure(rows, "tipo_de_dato", kind).where(F.col("distritos").isNotNull())
    named = rename_strict(kept.drop("total_nacional", "tipo_de_dato"), RENT_COLUMNS)
    parsed = named.select(
        slice_text("District_label", 1, 5).alias("Municipality_code"),
        slice_text("District_label", 6, 2).alias("District_code"),
        F.col("Year_text").try_cast("int").alias("Year"),
        parse_decimal("Household_rental_index_text").alias("Household_rental_index"),
    )
    return parsed.groupBy("Municipality_code", "District_code", "Year").agg(
        F.min("Household_rental_index").alias("Household_rental_index")
    )


def rental_price_index_table(rows: DataFrame) -> DataFrame:
    """District rows and their municipality means (each district counted once,
    unweighted, nulls skipped) under a ``level`` column."""
    districts = rent_districts(rows)
    # District rows and municipal means as two grouping sets over the district table:
    # one scan and one district shuffle feed both levels.  A district group holds one
    # row, so its mean is its value.
    keys = ["Municipality_code", "District_code", "Year"]
    both = (
        districts.groupingSets([keys, ["Municipality_code", "Year"]], *keys)
        .agg(F.grouping_id().alias("_set"), F.avg("Household_rental_index").alias("Household_rental_index"))
        .where((F.col("_set") == 0) | F.col("Municipality_code").isNotNull())
        .withColumn("level", F.when(F.col("_set") == 0, F.lit("Districts")).otherwise(F.lit("Municipality")))
    )
    return both.select(
        "level",
        F.lit("ES").alias("Country_code"),
        F.substring("Municipality_code", 1, 2).alias("Province_code"),
        "Municipality_code",
        "District_code",
        "Year",
        "Household_rental_index",
    )


# ---------------------------------------------------------------- house price index

MARKETS = {
    "General": "Whole_housing_market",
    "New dwelling": "First_hand_housing_market",
    "Second-hand dwelling": "Second_hand_housing_market",
}
HPI_COLUMNS = (
    "Autonomous_community_code",
    "Autonomous_community_name",
    "Province_code",
    "Province_name",
    "Year",
    "Quarter",
    *MARKETS.values(),
)


def house_price_long(rows: DataFrame) -> DataFrame:
    kept = rows.where(F.col("indices_and_rates") == F.lit("Index"))
    period = parse_quarter("periodo")
    return kept.select(
        slice_text("communities", 1, 2).alias("Autonomous_community_code"),
        period["year"].alias("Year"),
        period["quarter"].alias("Quarter"),
        F.col("index_type").alias("market"),
        parse_decimal("total").alias("value"),
    )


def house_price_by_community(rows: DataFrame) -> DataFrame:
    """One row per community (null for national), year and quarter, one column per market."""
    return pivot_wide(
        house_price_long(rows),
        ["Autonomous_community_code", "Year", "Quarter"],
        "market",
        "value",
        values=list(MARKETS),
        names=MARKETS,
        on_duplicate="min",
    )


def house_price_index_table(rows: DataFrame) -> DataFrame:
    """Community rows repeated for each of its provinces; provinces of communities
    without data appear once with null periods and values; national rows keep null
    codes and names."""
    spark = rows.sparkSession
    by_community = house_price_by_community(rows)
    out = fan_out(region_dimension(spark), by_community, "Autonomous_community_code")
    return out.select(*HPI_COLUMNS)


# ---------------------------------------------------------------- consumer price index

GENERAL_CLASS_LABEL = "Índice general"
GENERAL_CLASS = "General"
CPI_PREFIX = "CPI_2015_base_Class_"


def cpi_long(rows: DataFrame, kind: str = INDEX_KIND) -> DataFrame:
    """``Year, Month, label, value`` of one measure kind; class labels are trimmed
    and the general index is called 'General'."""
    kept = filter_measure(rows, "tipo_de_dato", kind)
    label = F.trim(F.col("clases"))
    label = F.when(label == F.lit(GENERAL_CLASS_LABEL), F.lit(GENERAL_CLASS)).otherwise(label)
    period = parse_month("periodo")
    return kept.select(
        period["year"].alias("Year"),
        period["month"].alias("Month"),
        label.alias("label"),
        parse_decimal("total").alias("value"),
    )


def consumer_price_index_table(rows: DataFrame, columns=None, names: Mapping[str, str] | None = None) -> DataFrame:
    """One national row per year and month, one double column per spending class
    (``CPI_2015_base_Class_`` + the class label made a column name).  Fails when two
    classes share a column name.

    ``names`` gives classes other names, such as English ones, by their leading code ('0111')
    or, without one, by their label; classes that it doesn't list keep theirs."""
    long = cpi_long(rows)
    if names:
        code = F.coalesce(F.nullif(F.regexp_extract("label", "^[0-9]+", 0), F.lit("")), F.col("label"))
        named = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
        long = long.withColumn("label", F.coalesce(F.try_element_at(named, code), "label"))
    spark = rows.sparkSession
    labels = distinct_values(long, "label")
    # Column names are made once per distinct class label, not per row.
    named = spark.createDataFrame([(lab,) for lab in labels], "label string").select(
        "label", F.concat(F.lit(CPI_PREFIX), column_name(F.col("label"), symbols={})).alias("column")
    )
    by_column = labels_by_column((r["label"], r["column"]) for r in named.collect()) if labels else {}
    wanted = [c for c in (by_column if columns is None else columns) if c in by_column]
    names = {by_column[c]: c for c in wanted}
    wide = pivot_wide(long, ["Year", "Month"], "label", "value", values=list(names), names=names, on_duplicate="min")
    return wide.select(F.lit("ES").alias("Country_code"), "Year", "Month", *[F.col(f"`{c}`") for c in wanted])


def general_cpi(rows: DataFrame) -> DataFrame:
    """``Year, Month, general`` without pivoting the other classes."""
    long = cpi_long(rows).where(F.col("label") == F.lit(GENERAL_CLASS))
    return long.groupBy("Year", "Month").agg(F.min("value").alias("general"))


def rental_price_index(rows: DataFrame) -> dict[str, DataFrame]:
    """``{"Municipality", "Districts"}`` tables without the columns a level never fills."""
    base = ["level", "Country_code", "Province_code", "Municipality_code", "Year"]
    keys = {"Municipality": base, "Districts": base + ["District_code"]}
    return drop_empty_columns_by_level(rental_price_index_table(rows), "level", keys)


def house_price_index(rows: DataFrame) -> dict[str, DataFrame]:
    """``{"Province": table}``: the quarterly index repeated for every province."""
    return {"Province": house_price_index_table(rows)}


def consumer_price_index(rows: DataFrame, names: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """``{"National": table}``: one row per month, one column per spending class, renamed by ``names``."""
    return {"National": consumer_price_index_table(rows, names=names)}
