"""Yearly population census by sex, age, nationality and birthplace.

The census arrives as one group of export files per year; the files carry no year,
the group's position does (group 0 is 2021).  Areas come either as a split
hierarchy (national, province, municipality, section columns) or as one mixed
label.  The job takes the finest label as the location, recodes the dimensions to
English, parses head counts, names one column per member combination (members
'Total' left out), merges the files of each year on the location, derives the
codes from the leading digits of the location, keeps municipality and section rows
and appends district rows summed from their sections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import composite_label, finest_label, location_codes, normalize_age_band, recode
from areastats.functions.parsing import parse_count
from areastats.operators.columns import rename_strict
from areastats.operators.levels import drop_empty_columns_by_level, level_expression
from areastats.operators.rollup import rollup_rows
from areastats.session import ensure_checkpoint_dir
from areastats.plans.wide import merge_file_groups, release_layout

FIRST_YEAR = 2021
POPULATION = "Population"
LEVELS = ("Municipality", "Districts", "Sections")
CODE_COLUMNS = ("Province_code", "Municipality_code", "District_code", "Section_code")

# Every column a census export may have, with the name the job gives it.
COLUMNS = {
    "file_id": "file_id",
    "line_no": "line_no",
    "total_nacional": "national",
    "provincias": "province",
    "municipios": "municipality",
    "secciones": "section",
    "seccion_censal": "mixed_location",
    "sexo": "Sex",
    "edad": "Age",
    "nacionalidad": "Nationality",
    "lugar_nacimiento": "Place of birth",
    "relacion_nacimiento": "Detailed place of birth",
    "total": "total",
}

# Member recodes of the census dimensions.
SEX = {"Hombre": "Males", "Mujer": "Females", "Ambos sexos": "Total"}
PLACE_OF_BIRTH = {"España": "Spain", "Extranjero": "Foreign country"}
NATIONALITY = {"Española": "Spanish", "Extranjera": "Foreign"}
DETAILED_PLACE_OF_BIRTH = {
    "Mismo municipio": "Born in the same municipality",
    "Distinto municipio de la misma provincia": "Born in a municipality of the same province",
    "Distinta provincia de la misma comunidad": "Born in a municipality of the same autonomous community",
    "Distinta comunidad": "Born in a municipality of another autonomous community",
    "Nacido en el extranjero": "Born in another country",
}
# Subgroup dimensions in header order.
SUBGROUPS = ("Sex", "Age", "Nationality", "Place of birth", "Detailed place of birth")


def recoded_dimensions(df: DataFrame) -> dict:
    """English members of the five census dimensions (columns already renamed)."""
    return {
        "Sex": recode("Sex", SEX),
        "Age": normalize_age_band("Age"),
        "Nationality": recode("Nationality", NATIONALITY),
        "Place of birth": recode("`Place of birth`", PLACE_OF_BIRTH),
        "Detailed place of birth": recode("`Detailed place of birth`", DETAILED_PLACE_OF_BIRTH),
    }


def census_header(dims: dict):
    return composite_label([F.lit(POPULATION)], [(name, dims[name]) for name in SUBGROUPS], elide_totals=SUBGROUPS)


def census_cells(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Long cells: ``group_pos, file_pos, Year, Location, label, value``.

    Fails while the plan is built when the export has a column the job does not know.
    """
    named = rename_strict(rows, COLUMNS)
    dims = recoded_dimensions(named)
    files = manifest.select("file_id", "group_pos", "file_pos")
    return named.join(files, "file_id").select(
        "group_pos",
        "file_pos",
        (F.lit(FIRST_YEAR) + F.col("group_pos")).cast("int").alias("Year"),
        finest_label("section", "municipality", "province", "national", "mixed_location").alias("Location"),
        census_header(dims).alias("label"),
        parse_count("total").alias("value"),
    )


def census_level():
    return level_expression(
        [
            ("Sections", F.col("District_code").isNotNull() & F.col("Section_code").isNotNull()),
            ("Districts", F.col("District_code").isNotNull() & F.col("Section_code").isNull()),
            ("Municipality", F.col("Municipality_code").isNotNull() & F.col("District_code").isNull()),
        ]
    )


def population_census_table(
    rows: DataFrame, manifest: DataFrame, columns: Sequence[str] | None = None, headers: DataFrame | None = None
) -> DataFrame:
    """The census as one table: ``level, Country_code, <codes>, Year`` and one bigint
    column per label (all labels, or ``columns``), district rows appended.

    National, province and district rows are dropped before the merge (districts are
    summed from their sections); the files holding each label are still decided over the
    whole release.  ``headers`` are the release's headers if they are known (see
    ``plans.wide.release_headers``).
    """
    cells = census_cells(rows, manifest)
    layout = release_layout(cells, headers=headers)
    labels = list(columns) if columns is not None else list(layout.columns)
    codes = location_codes(F.col("Location"))
    local = cells.withColumn("_codes", codes).where(
        "_codes.municipality is not null and (_codes.district is null or _codes.section is not null)"
    )
    local = local.select(
        "group_pos",
        "file_pos",
        "Year",
        "Location",
        *[F.col(f"_codes.{part}").alias(name) for part, name in zip(("province", "municipality", "district", "section"), CODE_COLUMNS)],
        "label",
        "value",
    )
    wide = merge_file_groups(local, ("Year", "Location", *CODE_COLUMNS), layout, labels).drop("group_pos", "Location")
    wide = wide.withColumn("Country_code", F.lit("ES"))
    # The section-level table feeds both the output and the district sums; a
    # reliable checkpoint (in the session's shared checkpoint folder) computes it once.
    ensure_checkpoint_dir(wide.sparkSession)
    wide = wide.checkpoint(eager=True)
    districts = rollup_rows(
        wide.where(F.col("Section_code").isNotNull()),
        ["Country_code", "Province_code", "Municipality_code", "District_code", "Year"],
        "Section_code",
        labels,
        how="sum",
        empty_sum_as_zero=True,
    )
    table = wide.unionByName(districts)
    return table.select(
        census_level().alias("level"),
        "Country_code",
        *CODE_COLUMNS,
        "Year",
        *[F.col(f"`{c}`") for c in labels],
    ).where(F.col("level").isNotNull())


def population_census(rows: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """``{"Municipality", "Districts", "Sections"}`` tables, each without the columns
    its level never fills (its key columns are always kept)."""
    table = population_census_table(rows, manifest)
    base = ["level", "Country_code", "Province_code", "Municipality_code", "Year"]
    keys = {
        "Municipality": base,
        "Districts": base + ["District_code"],
        "Sections": base + ["District_code", "Section_code"],
    }
    return drop_empty_columns_by_level(table, "level", keys)
