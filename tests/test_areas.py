"""Analysis tables of areas against SQL over the stored datasets, and the release report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.jobs import areas, pipelines
from areastats.plans.losses import missing_from_files
from tests.oracle import SQL_DIR, compare, duck
from tests.registry import JOBS

DATASETS = ("income_atlas", "population_census", "rental_price_index", "house_price_index", "consumer_price_index")
NAMES = sorted(p.stem for p in (SQL_DIR / "areas").glob("*.sql"))


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def stored(spark, request):
    data_dir = request.getfixturevalue(request.param)
    con = duck(data_dir)
    for name in DATASETS:
        con.register(name, getattr(pipelines, name)(spark, data_dir).toArrow())
    return data_dir, con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_over_datasets(spark, stored, name):
    data_dir, con = stored
    compare(JOBS[name](spark, data_dir), con, (SQL_DIR / "areas" / f"{name}.sql").read_text(encoding="utf-8"), name)


def test_lost_areas_are_found_with_the_files_that_lack_them(spark):
    place = "group_pos int, file_id long, Municipality_code string, District_code string, Section_code string, Year int"
    rows = [
        (0, 10, "08019", None, None, 2021), (0, 11, "08019", None, None, 2021), (0, 12, None, None, None, 2021),
        (0, 10, "08019", "01", None, 2021), (0, 10, "08019", "01", None, 2021), (0, 11, "08019", "01", None, 2022),
        (1, 20, "08019", "01", None, 2021),
    ]
    lost = missing_from_files(spark.createDataFrame(rows, place))
    assert sorted((r.file_id, r.District_code or "", r.Year) for r in lost.collect()) == [
        (10, "01", 2022), (11, "01", 2021), (12, "", 2021), (12, "01", 2021), (12, "01", 2022)
    ]


def test_lost_areas_are_missing_from_the_atlas(spark, odd_dir):
    keys = ["Municipality_code", "District_code", "Section_code", "Year"]
    lost = areas.merge_loss_audit(spark, odd_dir).where("source = 'atlas'").select(keys).collect()
    assert lost and not set(lost) & set(pipelines.income_atlas(spark, odd_dir).select(keys).collect())


def test_release_reports_ten_levels_and_repeats(spark, small_dir):
    first = areas.dataset_release(spark, small_dir).collect()
    assert len(first) == 10
    assert areas.dataset_release(spark, small_dir).collect() == first
    census = {r.level: r for r in first if r.dataset == "population_census"}
    table = pipelines.population_census(spark, small_dir)
    for level, row in census.items():
        part = table.where(F.col("level") == level)
        filled = part.agg(*(F.count(f"`{c}`").alias(c) for c in part.columns if c.startswith("Population"))).first()
        assert (row.rows, row.indicators) == (part.count(), sum(n > 0 for n in filled))


def test_later_reports_skip_the_layout_pass(spark, small_dir, monkeypatch):
    expected = pipelines.atlas_table(spark, small_dir, columns=["Poblacion"]).count()

    def again(*_):
        raise AssertionError("the layout was read again")

    monkeypatch.setattr(pipelines, "release_headers", again)
    monkeypatch.setattr("areastats.plans.wide.release_headers", again)
    assert pipelines.atlas_table(spark, small_dir, columns=["Poblacion"]).count() == expected
