"""Income and demography atlas: indicators by municipality, district and section.

The atlas arrives as four export files per province, each a long table of area
labels, an indicator, optional sex, age and nationality members, a year and a
locale-formatted value.  The job slices the area codes out of the labels, parses
values, recodes members, names one column per indicator and member combination
(' ~ Sex:Total' left out), merges the files of each province (see ``plans.wide``)
and labels each row with its level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.labels import composite_label, recode, slice_text
from areastats.functions.parsing import parse_decimal
from areastats.operators.levels import drop_empty_columns_by_level, level_expression
from areastats.plans.wide import merge_file_groups, release_layout

AREA_KEYS = ("Municipality_name", "Municipality_code", "District_code", "Section_code", "Year")
LEVELS = ("Municipality", "Districts", "Sections")

# Member recodes of the atlas dimensions.
NATIONALITY = {"Extranjera": "Foreign"}
AGE_RANGES = {"Less than 18 years": "<18", "From 18 to 64 years old": "18-64", "65 and over": ">64"}
# Spanish indicator names published with an English header.
INDICATOR_NAMES = {
    "Tamaño medio del hogar": "Average size of households",
    "Fuente de ingreso: otras prestaciones": "Source:Other benefits ~ Average per person gross income",
    "Fuente de ingreso: otros ingresos": "Source:Other incomes ~ Average per person gross income",
    "Fuente de ingreso: pensiones": "Source:Pension ~ Average per person gross income",
    "Fuente de ingreso: prestaciones por desempleo": "Source:Unemployment benefits ~ Average per person gross income",
    "Fuente de ingreso: salario": "Source:Salary ~ Average per person gross income",
    "Porcentaje de hogares unipersonales": "Percentage of single-person households",
}
# Net income per person, the indicator the cross-dataset reports use.
NET_INCOME_PER_PERSON = "Renta_neta_media_por_persona"


def atlas_header(indicator="indicator", sex="sex", nationality="nationality", age="age_ranges", recoded: bool = True):
    """Header of an atlas cell: indicator, then Sex, Nationality and Age members;
    ' ~ Sex:Total' is left out."""
    ind = recode(indicator, INDICATOR_NAMES) if recoded else F.col(indicator)
    nat = recode(nationality, NATIONALITY) if recoded else F.col(nationality)
    ag = recode(age, AGE_RANGES) if recoded else F.col(age)
    return composite_label([ind], [("Sex", F.col(sex)), ("Nationality", nat), ("Age", ag)], elide_totals=["Sex"])


def atlas_cells(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Long cells with province group and file position from the manifest:
    ``group_pos, file_pos, <area keys>, label, value``; ``label`` is the raw header
    (column names are derived once per distinct header, see ``plans.wide``)."""
    files = manifest.select("file_id", "group_pos", "file_pos")
    return rows.join(files, "file_id").select(
        "group_pos",
        "file_pos",
        slice_text("municipalities", 7).alias("Municipality_name"),
        slice_text("municipalities", 1, 5).alias("Municipality_code"),
        slice_text("distritos", 6, 2).alias("District_code"),
        slice_text("secciones", 8, 3).alias("Section_code"),
        F.col("periodo").try_cast("int").alias("Year"),
        atlas_header().alias("label"),
        parse_decimal("total").alias("value"),
    )


def atlas_level():
    return level_expression(
        [
            ("Sections", F.col("District_code").isNotNull() & F.col("Section_code").isNotNull()),
            ("Districts", F.col("District_code").isNotNull() & F.col("Section_code").isNull()),
            ("Municipality", F.col("District_code").isNull() & F.col("Section_code").isNull()),
        ]
    )


def income_atlas_table(
    rows: DataFrame,
    manifest: DataFrame,
    municipality_codes=None,
    columns: Sequence[str] | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """The atlas as one table: ``level, Country_code, Province_code, <area keys>`` and
    one double column per indicator label (all labels, or ``columns``).

    ``municipality_codes`` (a code or a list) restricts the rows; column ownership
    and file presence are still decided over the whole release, so the result equals
    filtering the full table.  Rows that fit no level are left out.  ``headers`` are the
    release's headers if they are known (see ``plans.wide.release_headers``).
    """
    cells = atlas_cells(rows, manifest)
    layout = release_layout(cells, headers=headers)
    labels = list(columns) if columns is not None else list(layout.columns)
    main = cells
    if municipality_codes is not None:
        codes = [municipality_codes] if isinstance(municipality_codes, str) else list(municipality_codes)
        prefix = F.lit(False)
        for code in codes:
            prefix = prefix | F.col("municipalities").startswith(code)
        main = atlas_cells(rows.where(prefix), manifest).where(F.col("Municipality_code").isin(codes))
    wide = merge_file_groups(main, AREA_KEYS, layout, labels)
    return wide.select(
        atlas_level().alias("level"),
        F.lit("ES").alias("Country_code"),
        F.substring("Municipality_code", 1, 2).alias("Province_code"),
        *AREA_KEYS,
        *[F.col(f"`{c}`") for c in labels],
    ).where(F.col("level").isNotNull())


def income_atlas(rows: DataFrame, manifest: DataFrame, municipality_code=None) -> dict[str, DataFrame]:
    """``{"Municipality", "Districts", "Sections"}`` tables, each without the columns
    its level never fills (its key columns are always kept)."""
    table = income_atlas_table(rows, manifest, municipality_code)
    keys = {
        "Municipality": ["level", "Country_code", "Province_code", "Municipality_code", "Municipality_name", "Year"],
        "Districts": ["level", "Country_code", "Province_code", "Municipality_code", "Municipality_name", "District_code", "Year"],
        "Sections": [
            "level", "Country_code", "Province_code", "Municipality_code", "Municipality_name",
            "District_code", "Section_code", "Year",
        ],
    }
    return drop_empty_columns_by_level(table, "level", keys)
