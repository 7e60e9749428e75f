"""Section boundaries, density and types, and yearly prices of spending classes.  All rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.functions.geometry import polygon_area
from areastats.jobs import reports, sections

SHAPES = [
    ("POLYGON ((0 0, 4 0, 4 3, 0 3, 0 0))", 12.0),
    ("polygon((4 3,0 3,0 0,4 0))", 12.0),
    (" Polygon  ( ( 0 0 , 0 3 , 4 3 , 4 0 , 0 0 ) , (1 1, 2 1, 2 2, 1 2, 1 1) ) ", 11.0),
    ("MULTIPOLYGON (((0 0, 4 0, 4 3, 0 3, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((10 10, 12 10, 12 12, 10 12, 10 10)))", 15.0),
    ("POLYGON ((400000.5 4500000, 400002.5 4500000, 400002.5 4500001, 400000.5 4500001))", 2.0),
    ("POLYGON ((-1e1 0, 0 0, 0 +1.5, -10 1.5))", 15.0),
    ("POLYGON EMPTY", None),
    ("POLYGON ((0 0, 4 x, 4 3))", None),
    ("POLYGON ((0 0, 4 0, 4 3)", None),
    ("MULTIPOLYGON ((0 0, 4 0, 4 3))", None),
    ("POINT (1 2)", None),
    ("", None),
    (None, None),
]


def test_area_of_polygons(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(SHAPES)], "i int, shape string")
    found = {r.i: r.area for r in rows.select("i", polygon_area("shape").alias("area")).collect()}
    assert [found[i] for i in range(len(SHAPES))] == [pytest.approx(area) if area else area for _, area in SHAPES]


def test_area_of_a_long_boundary(spark):
    angles = np.linspace(0, 2 * math.pi, 50_000, endpoint=False)
    ring = ", ".join(f"{400000 + 100 * math.cos(a):.6f} {4500000 + 100 * math.sin(a):.6f}" for a in angles)
    rows = spark.createDataFrame([(f"POLYGON (({ring}))",)], "shape string")
    assert rows.select(polygon_area("shape")).first()[0] == pytest.approx(math.pi * 10_000, rel=1e-6)


def test_density_divides_people_by_area(spark, small_dir):
    rows = sections.section_density(spark, small_dir).collect()
    assert any(r.density for r in rows) and len({(r.District_code, r.Section_code, r.Year) for r in rows}) == len(rows)
    for r in rows:
        assert r.density == (pytest.approx(r.population / r.area_km2) if r.area_km2 and r.population is not None else None)


NAMES = list(sections.PROFILE)


def atlas_of(spark, monkeypatch, profiles):
    rows = [("Sections", "08019", "01", f"{i:03d}", 2020 + i % 2, *map(float, p)) for i, p in enumerate(profiles)]
    rows.append(("Sections", "08019", "02", "001", 2020, 9000.0, None, 5.0))
    rows.append(("Districts", "08019", "02", None, 2020, 1.0, 1.0, 1.0))
    columns = ", ".join(f"`{c}` double" for c in sections.PROFILE.values())
    table = spark.createDataFrame(rows, f"level string, Municipality_code string, District_code string, Section_code string, Year int, {columns}")
    monkeypatch.setattr(sections, "atlas_table", lambda *_, **__: table)


def profiles_of(rows):
    """Values of typed rows, each standardised within its year."""
    values, years = np.array([[r[n] for n in NAMES] for r in rows]), np.array([r.Year for r in rows])
    for year in set(years):
        part = values[years == year]
        spread = part.std(axis=0)
        values[years == year] = (part - part.mean(axis=0)) / np.where(spread > 0, spread, 1)
    return values


def test_sections_belong_to_their_nearest_type(spark, monkeypatch):
    draw = np.random.default_rng(7)
    atlas_of(spark, monkeypatch, draw.normal([12000, 20, 15], [3000, 5, 6], (600, 3)))
    found = sections.section_typology(spark, "").collect()
    assert len(found) == 601 and sum(r.type is None and r.distance is None for r in found) == 1
    typed = [r for r in found if r.type]
    profiles, types = profiles_of(typed), np.array([r.type for r in typed])
    assert set(types) == set(range(1, 7))
    means = np.array([profiles[types == t].mean(axis=0) for t in range(1, 7)])
    distances = np.linalg.norm(profiles[:, None] - means, axis=2)
    own = distances[np.arange(len(types)), types - 1]
    assert np.allclose(own, [r.distance for r in typed])
    assert (own > distances.min(axis=1) + 1e-9).mean() <= 0.01
    income = [np.mean([r.net_income_per_person for r in typed if r.type == t]) for t in range(1, 7)]
    assert income == sorted(income)
    assert sorted(map(str, sections.section_typology(spark, "").select("Section_code", "type").collect())) == sorted(
        str(r) for r in spark.createDataFrame([(r.Section_code, r.type) for r in found], "Section_code string, type int").collect()
    )


def test_few_profiles_are_a_type_each(spark, monkeypatch):
    atlas_of(spark, monkeypatch, [(1000 * (1 + i // 2 % 3), 20, 5) for i in range(24)])
    found = sections.section_typology(spark, "").where(F.col("type").isNotNull()).collect()
    assert {(r.net_income_per_person, r.type) for r in found} == {(1000.0, 1), (2000.0, 2), (3000.0, 3)}
    assert max(r.distance for r in found) < 1e-6


def test_types_without_complete_sections(spark, monkeypatch):
    atlas_of(spark, monkeypatch, [])
    assert [(r.type, r.distance) for r in sections.section_typology(spark, "").collect()] == [(None, None)]


def test_spending_classes_against_all_prices(spark, monkeypatch):
    rows = [
        ("Índice general", "2024M01", "100,0"), ("Índice general", "2024M02", "110,0"), ("Índice general", "2024M03", ".."),
        (" 0111 Pan", "2024M01", "120,0"), ("0111 Pan", "2024M01", "130,0"), ("0111 Pan", "2024M02", ".."), ("0111 Pan", "2024M03", "150,0"),
        ("9999 Otros", "2023M01", "90,0"),
    ]
    table = spark.createDataFrame(
        [(1, i, label, "Índice", period, total) for i, (label, period, total) in enumerate(rows)] + [(1, 99, "0111 Pan", "Variación", "2024M01", "1,0")],
        "file_id bigint, line_no bigint, clases string, tipo_de_dato string, periodo string, total string",
    )
    monkeypatch.setattr(reports, "read_table", lambda *_: table)
    assert sorted(map(tuple, reports.spending_class_prices(spark, "").collect())) == [
        ("0111 Pan", "0111 Bread and cereals", 2024, 1, 120.0, 100.0, 120.0),
        ("9999 Otros", "9999 Otros", 2023, 0, None, None, None),
        ("Índice general", "General", 2024, 2, 105.0, 105.0, 100.0),
    ]
