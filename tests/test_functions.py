"""Column functions on hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from areastats.functions import (
    column_name,
    is_locale_number,
    is_numeric,
    local_to_utc,
    location_codes,
    normalize_age_band,
    parse_count,
    parse_decimal,
    parse_month,
    parse_quarter,
    recode,
    slice_text,
    to_integer,
    zero_pad,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {dtype}")


def test_parse_decimal(spark):
    values = ["1.234,5", "12.340", "12,5", "-3,25", "+7", ".", "..", "", None, "nan", "inf", "1e5", "1,2,3", " 5", ",5"]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal("s")).collect()]
    assert got == [1234.5, 12340.0, 12.5, -3.25, 7.0, None, None, None, None, None, None, None, None, None, 0.5]


def test_parse_count(spark):
    values = ["1.234", "1.234,5", "47.000.000", ".", "..", None, "12a", "99999999999999999999", "-5"]
    got = [r[0] for r in one_column(spark, values).select(parse_count("s")).collect()]
    assert got == [1234, 12345, 47000000, None, None, None, None, None, -5]


def test_to_integer_allows_surrounding_space(spark):
    values = [" 40 ", "40", "..", "", None, "4.0", "+3", "- 3"]
    got = [r[0] for r in one_column(spark, values).select(to_integer("s")).collect()]
    assert got == [40, 40, None, None, None, None, 3, None]


def test_zero_pad_never_truncates(spark):
    values = ["1", "01", "123", "x", None, " 7"]
    got = [r[0] for r in one_column(spark, values).select(zero_pad("s")).collect()]
    assert got == ["01", "01", "123", None, None, "07"]
    assert one_column(spark, ["5"]).select(zero_pad("s", 3)).first()[0] == "005"


def test_is_numeric_and_locale_number(spark):
    df = one_column(spark, ["0", "9x", "a", "", None, "1.234,5", "1234", "12.34", "-1,5"])
    rows = df.select(is_numeric("s"), is_locale_number("s")).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False, True, True, True, False]
    assert [r[1] for r in rows] == [True, False, False, False, False, True, True, False, True]


def test_parse_quarter_and_month(spark):
    q = one_column(spark, ["2023QIV", "2023QI", "2023QV", "20x3QII", None]).select(parse_quarter("s").alias("p"))
    assert [(r.p.year, r.p.quarter) if r.p else None for r in q.collect()] == [
        (2023, 4), (2023, 1), (2023, None), (None, 2), (None, None)
    ]
    m = one_column(spark, ["2024M03", "2024M13", "2024-03", None]).select(parse_month("s").alias("p"))
    assert [(r.p.year, r.p.month) for r in m.collect()] == [(2024, 3), (2024, None), (None, None), (None, None)]


def test_local_to_utc_daylight_saving_edges(spark):
    values = [
        "2023-01-01T00:00:00",  # winter, UTC+1
        "2023-07-01T12:00:00",  # summer, UTC+2
        "2023-10-29T02:30:00",  # repeated autumn hour: the later, standard-time instant
        "2023-03-26T02:30:00",  # spring gap: read with the standard offset
        "2023-02-30T00:00:00",
        "2023-01-01 00:00:00",
        None,
    ]
    got = [r[0] for r in one_column(spark, values).select(local_to_utc("s")).collect()]
    assert got == [
        datetime.datetime(2022, 12, 31, 23, 0),
        datetime.datetime(2023, 7, 1, 10, 0),
        datetime.datetime(2023, 10, 29, 1, 30),
        datetime.datetime(2023, 3, 26, 1, 30),
        None,
        None,
        None,
    ]


def test_location_codes_use_leading_digits_only(spark):
    values = ["Total Nacional", "08 Barcelona", "08019 Barcelona", "0801901001", "Calle 2 de mayo 1234567", None, "080"]
    rows = one_column(spark, values).select(location_codes(F.col("s")).alias("c")).collect()
    got = [tuple(r.c) for r in rows]
    assert got == [
        (None, None, None, None),
        ("08", None, None, None),
        ("08", "08019", None, None),
        ("08", "08019", "01", "001"),
        (None, None, None, None),
        (None, None, None, None),
        ("08", "080", None, None),
    ]


def test_age_bands_recode_and_slices(spark):
    df = one_column(spark, ["De 0 a 4 años", "100 y más años", "Total", None])
    assert [r[0] for r in df.select(normalize_age_band("s")).collect()] == ["0-4", ">99", "Total", None]
    df = one_column(spark, ["Hombre", "hombre", None])
    assert [r[0] for r in df.select(recode("s", {"Hombre": "Males"})).collect()] == ["Males", "hombre", None]
    df = one_column(spark, ["08019 Barcelona", "0801", None, "08019"])
    got = [tuple(r) for r in df.select(slice_text("s", 1, 5), slice_text("s", 7)).collect()]
    assert got == [("08019", "Barcelona"), ("0801", None), (None, None), ("08019", None)]


def test_column_name(spark):
    df = one_column(spark, ["Población ~ Age:>99", "Share ~ Age:<18", " Índice general (x) "])
    got = [r[0] for r in df.select(column_name("s")).collect()]
    assert got == ["Poblacion_Age_over_99", "Share_Age_under_18", "Indice_general_x"]


def test_parse_month_of_malformed_text(spark, tmp_path):
    """Malformed months read from a file become null and don't stop the job."""
    rows = [("",), ("2024",), ("garbage",), ("2024M0x",), (None,), ("2024M03",)]
    spark.createDataFrame(rows, "period string").write.parquet(str(tmp_path / "periods"))
    found = spark.read.parquet(str(tmp_path / "periods")).select(parse_month("period").alias("p")).collect()
    assert sorted((r.p.year or 0, r.p.month or 0) for r in found) == [(0, 0)] * 5 + [(2024, 3)]
