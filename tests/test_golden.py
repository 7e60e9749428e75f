"""Each dataset pipeline on a few hand-written export rows with results worked out by
hand.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime
import json

import pytest

from areastats.operators.reshape import CollidingColumnsError
from areastats.plans.atlas import income_atlas, income_atlas_table
from areastats.plans.census import population_census_table
from areastats.plans.prices import consumer_price_index_table, house_price_index_table, rental_price_index_table
from areastats.plans.register import municipal_population_table
from areastats.plans.wide import merge_file_groups, release_layout

RENT = "file_id bigint, line_no bigint, total_nacional string, distritos string, tipo_de_dato string, periodo string, total string"
HPI = ("file_id bigint, line_no bigint, national_total string, communities string, index_type string, "
       "indices_and_rates string, periodo string, total string")
CPI = "file_id bigint, line_no bigint, clases string, tipo_de_dato string, periodo string, total string"
ATLAS = ("file_id bigint, line_no bigint, municipalities string, distritos string, secciones string, indicator string, "
         "sex string, age_ranges string, nationality string, periodo string, total string")
CENSUS = ("file_id bigint, line_no bigint, total_nacional string, provincias string, municipios string, secciones string, "
          "seccion_censal string, sexo string, edad string, nacionalidad string, lugar_nacimiento string, "
          "relacion_nacimiento string, total string")
MANIFEST = "file_id bigint, source string, group_pos int, file_pos int, table_id string, url string"


def test_rental_index_averages_districts(spark):
    rows = spark.createDataFrame(
        [
            (1, 1, "Total Nacional", None, "Índice", "2022", "115,0"),
            (1, 2, "Total Nacional", "0801901 d01", "Índice", "2022", "110,0"),
            (1, 3, "Total Nacional", "0801902 d02", "Índice", "2022", "121,0"),
            (1, 4, "Total Nacional", "0801903 d03", "Índice", "2022", ".."),
            (1, 5, "Total Nacional", "0801901 d01", "Variación anual", "2022", "2,1"),
            (1, 6, "Total Nacional", "0801902 d02", "Índice", "2022", "121,0"),
        ],
        RENT,
    )
    got = {(r.level, r.District_code): r.Household_rental_index for r in rental_price_index_table(rows).collect()}
    assert got == {
        ("Municipality", None): 115.5,
        ("Districts", "01"): 110.0,
        ("Districts", "02"): 121.0,
        ("Districts", "03"): None,
    }
    row = rental_price_index_table(rows).where("level = 'Municipality'").first()
    assert (row.Country_code, row.Province_code, row.Municipality_code, row.Year) == ("ES", "08", "08019", 2022)


def test_house_price_index_repeats_community_for_its_provinces(spark):
    rows = spark.createDataFrame(
        [
            (4, 1, "National", None, "General", "Index", "2023QIV", "148,2"),
            (4, 2, "National", "09 Cataluña", "General", "Index", "2023QIV", "160,5"),
            (4, 3, "National", "09 Cataluña", "New dwelling", "Index", "2023QIV", "175,0"),
            (4, 4, "National", "09 Cataluña", "General", "Annual variation", "2023QIV", "3,4"),
        ],
        HPI,
    )
    out = house_price_index_table(rows).collect()
    assert len(out) == 53
    catalonia = sorted((r.Province_code, r.Year, r.Quarter, r.Whole_housing_market, r.First_hand_housing_market)
                       for r in out if r.Autonomous_community_code == "09")
    assert catalonia == [(p, 2023, 4, 160.5, 175.0) for p in ("08", "17", "25", "43")]
    national = [r for r in out if r.Autonomous_community_code is None]
    assert len(national) == 1 and national[0].Whole_housing_market == 148.2 and national[0].Province_code is None
    empty = [r for r in out if r.Autonomous_community_code not in (None, "09")]
    assert len(empty) == 48 and all(r.Year is None and r.Whole_housing_market is None for r in empty)


def test_consumer_price_index_one_column_per_class(spark):
    rows = spark.createDataFrame(
        [
            (5, 1, "Índice general", "Índice", "2024M03", "114,674"),
            (5, 2, "0111 Pan y cereales ", "Índice", "2024M03", "128,1"),
            (5, 3, "0111 Pan y cereales", "Variación mensual", "2024M03", "0,2"),
        ],
        CPI,
    )
    out = consumer_price_index_table(rows)
    assert out.columns == ["Country_code", "Year", "Month", "CPI_2015_base_Class_0111_Pan_y_cereales", "CPI_2015_base_Class_General"]
    assert [tuple(r) for r in out.collect()] == [("ES", 2024, 3, 128.1, 114.674)]


def atlas_inputs(spark):
    rows = spark.createDataFrame(
        [
            (10, 1, "08019 Barcelona", None, None, "Net income", None, None, None, "2021", "17.500"),
            (10, 2, "08019 Barcelona", "0801901 d01", None, "Net income", None, None, None, "2021", "12.340"),
            (10, 3, "08019 Barcelona", "0801901 d01", "0801901001 s001", "Net income", None, None, None, "2021", "9.900"),
            (10, 4, "08019 Barcelona", "0801901 d01", "0801901001 s001", "Net income", None, None, None, "2021", "9.870,5"),
            (10, 5, "08019 Barcelona", "0801901 d01", "0801901001 s001", "Net income", None, None, None, "2021", "."),
            (10, 6, "08015 Badalona", None, None, "Net income", None, None, None, "2021", "13.000"),
            (11, 1, "08019 Barcelona", None, None, "Share", "Total", "65 and over", None, "2021", "12,5"),
            (11, 2, "08019 Barcelona", "0801901 d01", None, "Share", "Males", "65 and over", None, "2021", "20,1"),
            (11, 3, "08019 Barcelona", "0801901 d01", "0801901001 s001", "Share", "Total", "65 and over", None, "2021", "30,0"),
        ],
        ATLAS,
    )
    manifest = spark.createDataFrame(
        [(10, "atlas", 0, 0, "1", "u"), (11, "atlas", 0, 1, "2", "u")], MANIFEST
    )
    return rows, manifest


def test_income_atlas_merges_files_and_splits_levels(spark):
    rows, manifest = atlas_inputs(spark)
    table = income_atlas_table(rows, manifest)
    got = {
        r.level: (r.Municipality_code, r.Municipality_name, r.District_code, r.Section_code, r.Year,
                  r.Net_income, r.Share_Age_over_64, r.Share_Sex_Males_Age_over_64)
        for r in table.collect()
    }
    assert got == {
        "Municipality": ("08019", "Barcelona", None, None, 2021, 17500.0, 12.5, None),
        "Districts": ("08019", "Barcelona", "01", None, 2021, 12340.0, None, 20.1),
        "Sections": ("08019", "Barcelona", "01", "001", 2021, 9870.5, 30.0, None),
    }
    levels = income_atlas(rows, manifest)
    assert "Share_Sex_Males_Age_over_64" not in levels["Municipality"].columns
    assert "Section_code" not in levels["Districts"].columns
    assert levels["Sections"].count() == 1


def test_population_census_sums_sections_to_districts(spark):
    def row(line, prov, mun, sec, sex, total):
        return (20, line, "Total Nacional", prov, mun, sec, None, sex, None, None, None, None, total)

    rows = spark.createDataFrame(
        [
            row(1, None, None, None, "Ambos sexos", "47.000.000"),
            row(2, "08 Barcelona", None, None, "Ambos sexos", "5.700.000"),
            row(3, "08 Barcelona", "08019 Barcelona", None, "Ambos sexos", "1.600.000"),
            row(4, "08 Barcelona", "08019 Barcelona", "0801901001", "Ambos sexos", "1.200"),
            row(5, "08 Barcelona", "08019 Barcelona", "0801901001", "Hombre", "590"),
            row(6, "08 Barcelona", "08019 Barcelona", "0801901002", "Ambos sexos", "800"),
            row(7, "08 Barcelona", "08019 Barcelona", "0801902001", "Ambos sexos", "."),
            # A district that the source gives itself is replaced by the sum of its sections.
            row(8, "08 Barcelona", "08019 Barcelona", "0801901", "Ambos sexos", "1.999"),
        ],
        CENSUS,
    )
    manifest = spark.createDataFrame([(20, "census", 0, 0, "1", "u")], MANIFEST)
    table = population_census_table(rows, manifest)
    assert table.count() == 6
    got = {(r.level, r.District_code, r.Section_code): (r.Population, r.Population_Sex_Males) for r in table.collect()}
    assert got == {
        ("Municipality", None, None): (1600000, None),
        ("Districts", "01", None): (2000, 590),
        ("Districts", "02", None): (0, 0),
        ("Sections", "01", "001"): (1200, 590),
        ("Sections", "01", "002"): (800, None),
        ("Sections", "02", "001"): (None, None),
    }
    assert {(r.Country_code, r.Province_code, r.Municipality_code, r.Year) for r in table.collect()} == {("ES", "08", "08019", 2021)}


def test_population_census_fails_on_unknown_column(spark):
    rows = spark.createDataFrame([(20, 1, "x")], "file_id bigint, line_no bigint, unexpected string")
    manifest = spark.createDataFrame([(20, "census", 0, 0, "1", "u")], MANIFEST)
    with pytest.raises(ValueError, match="unexpected"):
        population_census_table(rows, manifest)


def test_municipal_population_decodes_types_and_totals(spark):
    catalog = {"result": {"results": [
        {"id": "other", "title_translated": {"en": "Population by sex and age "}, "resources": [{"id": "r0"}]},
        {"id": "ds", "title_translated": {"en": "Population by sex and age"}, "resources": [{"id": "r1", "format": "CSV"}]},
    ]}}
    records = [
        {"_id": 1, "Data_Referencia": "2023-01-01T00:00:00", "Codi_Districte": 1, "Codi_Barri": 1, "SEXE": 1, "EDAT_1": 30, "Valor": "40"},
        {"_id": 2, "Data_Referencia": "2023-01-01T00:00:00", "Codi_Districte": 1, "Codi_Barri": 2, "SEXE": 1, "EDAT_1": "30", "Valor": "25"},
    ]
    stale = [dict(records[0], Valor="999")]
    responses = spark.createDataFrame([(1, datetime.datetime(2025, 1, 1), json.dumps(catalog))], "response_id bigint, fetched_at timestamp, body string")
    pages = spark.createDataFrame(
        [
            ("r1", 0, datetime.datetime(2025, 1, 2), json.dumps({"result": {"records": records}})),
            ("r1", 0, datetime.datetime(2025, 1, 1), json.dumps({"result": {"records": stale}})),
            ("r0", 0, datetime.datetime(2025, 1, 1), json.dumps({"result": {"records": stale}})),
        ],
        "resource_id string, page_no bigint, fetched_at timestamp, body string",
    )
    dictionary = spark.createDataFrame(
        [("SEXE", "1", None, None, "Female "), ("EDAT_1", "30", None, None, "30 years")],
        "desc_dimensio string, codi_dimensio string, desc_valor_ca string, desc_valor_es string, desc_valor_en string",
    )
    out = municipal_population_table(responses, pages, dictionary)
    got = sorted((tuple(r) for r in out.collect()), key=str)
    start = datetime.datetime(2022, 12, 31, 23, 0)
    assert got == sorted(
        [
            ("01", "01", "Female", "30 years", start, 40),
            ("01", "02", "Female", "30 years", start, 25),
            ("01", None, "Female", "30 years", start, 65),
        ],
        key=str,
    )


def test_consumer_price_classes_under_other_names(spark):
    rows = spark.createDataFrame([(5, 1, "0111 Pan", "Índice", "2024M03", "7,0"), (5, 2, "0112 Carne", "Índice", "2024M03", "9,0")], CPI)
    out = consumer_price_index_table(rows, names={"0111": "Bread", "General": "All items"})
    assert out.columns[3:] == ["CPI_2015_base_Class_0112_Carne", "CPI_2015_base_Class_Bread"]
    assert tuple(out.first()) == ("ES", 2024, 3, 9.0, 7.0)


def test_consumer_price_classes_differing_in_spaces_are_one_class(spark):
    rows = spark.createDataFrame(
        [
            (5, 1, "0111 Pan", "Índice", "2024M03", "128,1"),
            (5, 2, " 0111 Pan ", "Índice", "2024M04", "129,0"),
        ],
        CPI,
    )
    out = consumer_price_index_table(rows)
    assert out.columns == ["Country_code", "Year", "Month", "CPI_2015_base_Class_0111_Pan"]
    assert sorted(tuple(r) for r in out.collect()) == [("ES", 2024, 3, 128.1), ("ES", 2024, 4, 129.0)]


@pytest.mark.parametrize("other", ["0111-Pan", "0111 PAN"])
def test_consumer_price_classes_sharing_a_column_name_fail(spark, other):
    rows = spark.createDataFrame(
        [(5, 1, "0111 Pan", "Índice", "2024M03", "7,0"), (5, 2, other, "Índice", "2024M03", "9,0")], CPI
    )
    with pytest.raises(CollidingColumnsError, match="0111 Pan"):
        consumer_price_index_table(rows)


def test_wide_tables_need_every_file_at_any_position_and_distinct_column_names(spark):
    schema = "group_pos int, file_pos int, area string, label string, value int"
    cells = [(0, p, area, f"Label {p}", p) for p in (0, 61, 62, 130) for area in ("a", "b") if (p, area) != (130, "b")]
    frame = spark.createDataFrame(cells, schema)
    wide = merge_file_groups(frame, ["area"], release_layout(frame)).collect()
    assert [(r.area, r.Label_0, r.Label_61, r.Label_62, r.Label_130) for r in wide] == [("a", 0, 61, 62, 130)]
    clash = spark.createDataFrame([*cells, (0, 0, "a", "Label-0", 5)], schema)
    with pytest.raises(CollidingColumnsError, match="Label-0"):
        release_layout(clash)
