"""Jobs over the raw export tables: cleaning steps and operators on whole tables.

Each job takes a Spark session and the folder holding the raw tables and returns a
lazy DataFrame.  These are the building blocks of the dataset pipelines, runnable
on their own to inspect or test one step on real exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.labels import (
    composite_label,
    empty_to_null,
    finest_label,
    location_codes,
    normalize_age_band,
    recode,
    slice_text,
)
from areastats.functions.parsing import is_numeric, parse_count, parse_decimal, parse_month, parse_quarter
from areastats.operators.columns import filter_areas, filter_measure, project, rename, rename_strict, slice_codes
from areastats.operators.combine import fan_out, union_aligned, union_by_name
from areastats.operators.levels import assign_level, kept_columns, non_null_counts
from areastats.operators.ordering import assign_periods, number_by_first_appearance, rank_nulls_last, translated_label
from areastats.operators.reshape import dedupe_min, merge_wide, pivot_composite, pivot_wide
from areastats.plans import census
from areastats.plans.atlas import atlas_header
from areastats.sources.lookups import region_dimension
from areastats.sources.tables import read_table

CELL_KEYS = ("file_id", "municipalities", "distritos", "secciones", "indicator", "sex", "age_ranges", "nationality", "periodo")
#: Subgroup columns of the census exports and their names in headers.
CENSUS_MEMBERS = {
    "sexo": "Sex", "edad": "Age", "nacionalidad": "Nationality",
    "lugar_nacimiento": "Place of birth", "relacion_nacimiento": "Detailed place of birth",
}


# ---------------------------------------------------------------- projections and filters


def filter_area_codes(spark: SparkSession, data_dir: str, codes=("08990", "01001")) -> DataFrame:
    """Rent export rows of the chosen municipalities (code = district label chars 1-5)."""
    rows = read_table(spark, data_dir, "rent_rows")
    with_code = rows.withColumn("Municipality_code", slice_text("distritos", 1, 5))
    return filter_areas(with_code, "Municipality_code", codes)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer price rows with country and measure name added and columns renamed."""
    rows = read_table(spark, data_dir, "cpi_rows")
    return project(
        rows,
        copy={"Class": "clases", "Period": "periodo", "Value": "total"},
        constants={"Country_code": "ES", "Value_name": "CPI 2015 base"},
        keep=["file_id", "line_no"],
    ).select("file_id", "line_no", "Country_code", "Value_name", "Class", "Period", "Value")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """House price rows with community, market and period columns renamed."""
    rows = read_table(spark, data_dir, "hpi_rows")
    return rename(
        rows,
        {"communities": "Autonomous_community_code", "index_type": "Housing_market", "periodo": "Period"},
    )


def rename_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent rows renamed column by column; any column the mapping lacks fails the job."""
    rows = read_table(spark, data_dir, "rent_rows").drop("total_nacional", "tipo_de_dato")
    return rename_strict(
        rows,
        {
            "file_id": "file_id",
            "line_no": "line_no",
            "distritos": "District_code",
            "periodo": "Year",
            "total": "Household_rental_index",
        },
    )


def filter_measure_kind(spark: SparkSession, data_dir: str, kind: str = "Índice") -> DataFrame:
    """Consumer price rows of one measure kind."""
    return filter_measure(read_table(spark, data_dir, "cpi_rows"), "tipo_de_dato", kind)


def split_code_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas rows with province, municipality, district and section codes and the
    municipality name sliced from the labels."""
    rows = read_table(spark, data_dir, "atlas_rows")
    return slice_codes(
        rows,
        {
            "Province_code": ("municipalities", 1, 2),
            "Municipality_code": ("municipalities", 1, 5),
            "Municipality_name": ("municipalities", 7, None),
            "District_code": ("distritos", 6, 2),
            "Section_code": ("secciones", 8, 3),
        },
    ).select("file_id", "line_no", "Province_code", "Municipality_code", "Municipality_name", "District_code", "Section_code")


def finest_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows with the finest non-null area label of the split hierarchy."""
    rows = read_table(spark, data_dir, "census_rows")
    return rows.select(
        "file_id", "line_no", finest_label("secciones", "municipios", "provincias", "total_nacional").alias("Location")
    )


def census_location(rows: DataFrame):
    return finest_label("seccion_censal", "secciones", "municipios", "provincias", "total_nacional")


def is_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each census location label starts with a digit (a code)."""
    rows = read_table(spark, data_dir, "census_rows")
    first = F.nullif(F.substring(census_location(rows), 1, 1), F.lit(""))
    return rows.select("file_id", "line_no", first.alias("first_char"), is_numeric(first).alias("is_numeric"))


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province, municipality, district and section codes of each census location."""
    rows = read_table(spark, data_dir, "census_rows")
    loc = census_location(rows)
    codes = location_codes(loc)
    return rows.select(
        "file_id",
        "line_no",
        loc.alias("Location"),
        codes["province"].alias("Province_code"),
        codes["municipality"].alias("Municipality_code"),
        codes["district"].alias("District_code"),
        codes["section"].alias("Section_code"),
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census dimension members recoded to English."""
    rows = read_table(spark, data_dir, "census_rows")
    return rows.select(
        "file_id",
        "line_no",
        recode("sexo", census.SEX).alias("sexo"),
        recode("nacionalidad", census.NATIONALITY).alias("nacionalidad"),
        recode("lugar_nacimiento", census.PLACE_OF_BIRTH).alias("lugar_nacimiento"),
        recode("relacion_nacimiento", census.DETAILED_PLACE_OF_BIRTH).alias("relacion_nacimiento"),
    )


def normalize_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census age bands rewritten as '0-4' ... '>99'."""
    rows = read_table(spark, data_dir, "census_rows")
    return rows.select("file_id", "line_no", "edad", normalize_age_band("edad").alias("Age"))


def parse_quarter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and quarter of each house price period."""
    rows = read_table(spark, data_dir, "hpi_rows")
    p = parse_quarter("periodo")
    return rows.select("file_id", "line_no", "periodo", p["year"].alias("Year"), p["quarter"].alias("Quarter"))


def parse_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month of each consumer price period."""
    rows = read_table(spark, data_dir, "cpi_rows")
    p = parse_month("periodo")
    return rows.select("file_id", "line_no", "periodo", p["year"].alias("Year"), p["month"].alias("Month"))


def parse_decimal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas values parsed from Spanish-locale text."""
    rows = read_table(spark, data_dir, "atlas_rows")
    return rows.select("file_id", "line_no", "total", parse_decimal("total").alias("value"))


def parse_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census head counts parsed from text with thousands separators."""
    rows = read_table(spark, data_dir, "census_rows")
    return rows.select("file_id", "line_no", "total", parse_count("total").alias("count"))


def composite_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One header per census row: 'Population' and every non-null member, raw."""
    rows = read_table(spark, data_dir, "census_rows")
    label = composite_label([F.lit(census.POPULATION)], [(name, F.col(c)) for c, name in CENSUS_MEMBERS.items()])
    return rows.select("file_id", "line_no", label.alias("label"))


def elide_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas headers from the raw members with ' ~ Sex:Total' left out."""
    rows = read_table(spark, data_dir, "atlas_rows")
    return rows.select("file_id", "line_no", atlas_header(recoded=False).alias("header"))


# ---------------------------------------------------------------- levels


def atlas_level_rules():
    """Level of a raw atlas row by which of its district and section labels are empty."""
    district, section = empty_to_null("distritos"), empty_to_null("secciones")
    return (
        ("Municipality", district.isNull() & section.isNull()),
        ("Districts", district.isNotNull() & section.isNull()),
        ("Sections", district.isNotNull() & section.isNotNull()),
    )

ATLAS_LEVEL_KEYS = {
    "Municipality": ["municipalities"],
    "Districts": ["municipalities", "distritos"],
    "Sections": ["municipalities", "distritos", "secciones"],
}


def split_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas rows labelled Municipality, Districts or Sections by which codes are empty."""
    rows = read_table(spark, data_dir, "atlas_rows")
    labelled = assign_level(rows, atlas_level_rules())
    return labelled.select("level", *rows.columns)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per atlas level, the columns it fills (with their non-null counts) and its keys."""
    rows = read_table(spark, data_dir, "atlas_rows")
    labelled = assign_level(rows, atlas_level_rules())
    counts = non_null_counts(labelled, "level", list(ATLAS_LEVEL_KEYS), rows.columns)
    return kept_columns(counts, ATLAS_LEVEL_KEYS)


# ---------------------------------------------------------------- aggregation and reshaping


def atlas_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "atlas_rows")
    return rows.select(*CELL_KEYS, parse_decimal("total").alias("value"))


def dedupe_min_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per atlas cell with the smallest parsed value."""
    return dedupe_min(atlas_values(spark, data_dir), "value", CELL_KEYS)


def duplicate_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atlas cells reported more than once, with their number of distinct values."""
    cells = atlas_values(spark, data_dir)
    audit = cells.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return audit.where(F.col("n_rows") >= 2)


def pivot_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """House price index per community and period, one column per index type; a
    repeated cell fails the job."""
    rows = read_table(spark, data_dir, "hpi_rows").where(F.col("indices_and_rates") == F.lit("Index"))
    long = rows.select("communities", "periodo", "index_type", parse_decimal("total").alias("value"))
    names = {"General": "General", "New dwelling": "New_dwelling", "Second-hand dwelling": "Second_hand_dwelling"}
    return pivot_wide(long, ["communities", "periodo"], "index_type", "value", values=list(names), names=names)


def pivot_composite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census exports as wide tables: one row per file and area, one column per combination of
    sex, age, nationality and birthplace that occurs.  Of a repeated cell the smallest count stays."""
    rows = read_table(spark, data_dir, "census_rows")
    long = rows.select("file_id", census_location(rows).alias("area"), *CENSUS_MEMBERS, parse_count("total").alias("total"))
    long = long.withColumn("measure", F.lit(census.POPULATION))
    return pivot_composite(long, ["file_id", "area"], "total", ["measure"], CENSUS_MEMBERS, CENSUS_MEMBERS.values(), "min")


def rent_kind_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Rent rows of one kind with codes, year and value; exact repeats once."""
    distinct = rows.where(F.col("tipo_de_dato") == F.lit(kind)).drop("line_no").distinct()
    return distinct.select(
        slice_text("distritos", 1, 5).alias("Municipality_code"),
        slice_text("distritos", 6, 2).alias("District_code"),
        F.col("periodo").try_cast("int").alias("Year"),
        parse_decimal("total").alias("value"),
    )


def rollup_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual rent variation by district plus its unweighted mean per municipality."""
    rows = read_table(spark, data_dir, "rent_rows").where(F.col("distritos").isNotNull())
    detail = rent_kind_rows(rows, "Variación anual")
    rolled = (
        detail.groupBy("Municipality_code", "Year")
        .agg(F.avg("value").alias("value"))
        .withColumn("District_code", F.lit(None).cast("string"))
    )
    return detail.unionByName(rolled).select("Municipality_code", "District_code", "Year", "value")


CENSUS_DIMENSIONS = ("sexo", "edad", "nacionalidad", "lugar_nacimiento", "relacion_nacimiento")


def rollup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census section counts plus their per-district sums (nulls as 0)."""
    rows = read_table(spark, data_dir, "census_rows")
    label = finest_label("secciones", "seccion_censal")
    sections = rows.where(label.rlike(r"^[0-9]{10}\z")).drop("line_no").distinct()
    label = finest_label("secciones", "seccion_censal")
    detail = sections.select(
        "file_id",
        F.substring(label, 1, 5).alias("Municipality_code"),
        F.substring(label, 6, 2).alias("District_code"),
        F.substring(label, 8, 3).alias("Section_code"),
        *CENSUS_DIMENSIONS,
        parse_count("total").alias("Population"),
    )
    # Grouping keys may be null here (absent dimensions), so the roll-up groups them
    # as they are instead of dropping null keys.
    rolled = detail.groupBy("file_id", "Municipality_code", "District_code", *CENSUS_DIMENSIONS).agg(
        F.coalesce(F.sum("Population"), F.lit(0).cast("bigint")).alias("Population")
    ).withColumn("Section_code", F.lit(None).cast("string"))
    return detail.unionByName(rolled)


def merge_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent index and annual variation side by side, keyed by area and year."""
    keys = ["Municipality_code", "District_code", "Year"]

    def side(kind: str, value: str) -> DataFrame:
        rows = read_table(spark, data_dir, "rent_rows").where(F.col("tipo_de_dato") == F.lit(kind))
        parsed = rows.select(
            slice_text("distritos", 1, 5).alias("Municipality_code"),
            slice_text("distritos", 6, 2).alias("District_code"),
            F.col("periodo").try_cast("int").alias("Year"),
            parse_decimal("total").alias(value),
        )
        return parsed.groupBy(*keys).agg(F.min(value).alias(value)).withColumn("Country_code", F.lit("ES"))

    merged = merge_wide([side("Índice", "index"), side("Variación anual", "annual_variation")], keys)
    return merged.select(*keys, "Country_code", "index", "annual_variation")


def fan_out_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters with a general house price index per community, repeated for each of
    its provinces; provinces without data and the national row kept."""
    rows = read_table(spark, data_dir, "hpi_rows").where(
        (F.col("indices_and_rates") == F.lit("Index")) & (F.col("index_type") == F.lit("General"))
    )
    facts = rows.select(
        slice_text("communities", 1, 2).alias("Autonomous_community_code"),
        F.when(parse_decimal("total").isNotNull(), F.col("periodo")).alias("period"),
    ).groupBy("Autonomous_community_code").agg(F.count_distinct("period").alias("quarters"))
    dim = region_dimension(spark).select("Autonomous_community_code", "Province_code")
    return fan_out(dim, facts, "Autonomous_community_code").select(
        "Autonomous_community_code", "Province_code", "quarters"
    )


def union_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent, house price and consumer price rows stacked by column name."""
    return union_by_name([read_table(spark, data_dir, t) for t in ("rent_rows", "hpi_rows", "cpi_rows")])


def union_aligned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer price rows without class, then rent rows aligned to those columns."""
    first = read_table(spark, data_dir, "cpi_rows").drop("clases")
    return union_aligned([first, read_table(spark, data_dir, "rent_rows")])


# ---------------------------------------------------------------- order


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every rent row by its parsed value, ascending, nulls last."""
    rows = read_table(spark, data_dir, "rent_rows")
    values = rows.select("file_id", "line_no", parse_decimal("total").alias("value"))
    return rank_nulls_last(values, "value").select("file_id", "line_no", "value", "rank")


def translate_by_position(spark: SparkSession, data_dir: str, translations=None) -> DataFrame:
    """Consumer price classes numbered by first appearance and paired with a list of
    translations by position (default: 'Class 0' ... 'Class 100')."""
    if translations is None:
        translations = [f"Class {i}" for i in range(101)]
    rows = read_table(spark, data_dir, "cpi_rows")
    numbered = number_by_first_appearance(rows, "clases", ["file_id", "line_no"])
    return numbered.select("clases", "position", translated_label("clases", translations).alias("label"))


def ordinal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of each census file from the position of its file group."""
    files = read_table(spark, data_dir, "export_files").where(F.col("source") == F.lit("census"))
    return assign_periods(files.select("file_id", "group_pos"), "group_pos", census.FIRST_YEAR).select(
        "file_id", "group_pos", "Year"
    )
