"""Operators and sources on rows built by the tests, with odd rows mixed in."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from areastats.operators.columns import UnknownColumnError, filter_areas, rename, rename_strict
from areastats.operators.combine import DuplicateKeyError, MissingColumnError, decode_dimensions, fan_out, union_aligned
from areastats.operators.levels import drop_empty_columns_by_level
from areastats.operators.ordering import number_by_first_appearance, rank_nulls_last
from areastats.operators.reshape import CollidingColumnsError, dedupe_min, merge_wide, pivot_composite, pivot_wide
from areastats.operators.rollup import append_aggregates, append_rollup
from areastats.sources.store import materialize


def test_rename_strict_names_the_unknown_column(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert rename_strict(df, {"a": "x", "b": "y"}).columns == ["x", "y"]
    with pytest.raises(UnknownColumnError, match="'b'"):
        rename_strict(df, {"a": "x"})


def test_filter_areas_forms(spark):
    df = spark.createDataFrame([("08019",), ("01001",), (None,)], "m string")
    assert filter_areas(df, "m", None).count() == 3
    assert filter_areas(df, "m", "08019").count() == 1
    assert filter_areas(df, "m", ["08019", "01001"]).count() == 2
    with pytest.raises(TypeError):
        filter_areas(df, "m", 8019)


def test_union_aligned_drops_extras_and_fails_on_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("y", 2, "extra")], "v string, k int, e string")
    assert sorted(union_aligned([a, b]).collect()) == sorted([(1, "x"), (2, "y")])
    with pytest.raises(MissingColumnError):
        union_aligned([a, spark.createDataFrame([(3,)], "k int")])


def test_dedupe_min_keeps_smallest_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("a", None, 3.0), ("a", None, 1.0), ("a", None, None), ("b", "x", None), ("b", "x", None)], "k string, n string, v double"
    )
    got = sorted(dedupe_min(df, "v").collect(), key=str)
    assert got == sorted([("a", None, 1.0), ("b", "x", None)], key=str)


def test_pivot_refuses_duplicate_cells(spark):
    df = spark.createDataFrame([("k", "A", 1.0), ("k", "B", 2.0), ("k", "A", 3.0)], "key string, lab string, v double")
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_wide(df, ["key"], "lab", "v", values=["A", "B"]).collect()
    out = pivot_wide(df, ["key"], "lab", "v", values=["A", "B", "C"], on_duplicate="min").collect()
    assert [tuple(r) for r in out] == [("k", 1.0, 2.0, None)]


def test_pivot_composite_names_the_combinations_that_occur(spark):
    rows = [
        ("a", "Income", "Total", None, 1.0), ("a", "Income", "Men", "Total", 2.0), ("a", "Rent", None, None, None), (None, "Income", "Men", "Total", 3.0),
    ]
    df = spark.createDataFrame(rows, "area string, kind string, sex string, `age.band` string, v double")
    out = pivot_composite(df, ["area"], "v", ["kind"], {"sex": "Sex", "age.band": "Age"}, ["Sex"])
    assert out.columns == ["area", "Income", "Income ~ Sex:Men ~ Age:Total", "Rent"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("a", 1.0, 2.0, None), (None, None, 3.0, None)], key=str)
    assert pivot_composite(df, ["area"], "v").columns[1:] == ["kind:Income ~ sex:Men ~ age.band:Total", "kind:Income ~ sex:Total", "kind:Rent"]
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_composite(df.unionByName(df), ["area"], "v").collect()
    with pytest.raises(CollidingColumnsError):
        pivot_composite(spark.createDataFrame([(1, "x", 1.0), (1, "X", 2.0)], "k int, d string, v double"), ["k"], "v")
    assert pivot_composite(df.limit(0), ["area"], "v").columns == ["area"]


def test_merge_wide_null_keys_match_and_first_table_wins(spark):
    a = spark.createDataFrame([(None, 1, 10.0, "a"), ("m", 1, 11.0, "a2"), ("only_a", 1, 0.0, "z")], "m string, y int, x double, s string")
    b = spark.createDataFrame([(None, 1, 99.0, 5.0), ("m", 1, 98.0, 6.0)], "m string, y int, x double, t double")
    got = sorted(merge_wide([a, b], ["m", "y"]).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([(None, 1, 10.0, "a", 5.0), ("m", 1, 11.0, "a2", 6.0)], key=str)


def test_fan_out_keeps_both_unmatched_sides(spark):
    dim = spark.createDataFrame([("01", "p1"), ("01", "p2"), ("02", "p3")], "c string, p string")
    facts = spark.createDataFrame([("01", 5), (None, 7), ("09", 1)], "c string, n int")
    got = sorted((tuple(r) for r in fan_out(dim, facts, "c").select("c", "p", "n").collect()), key=str)
    assert got == sorted([("01", "p1", 5), ("01", "p2", 5), (None, None, 7), ("09", None, 1), ("02", "p3", None)], key=str)


def test_decode_dimensions_fails_on_repeated_keys(spark):
    records = spark.createDataFrame([("1", "30"), ("3", None)], "SEXE string, EDAT_1 string")
    good = spark.createDataFrame([("SEXE", "1", "Female "), ("EDAT_1", "30", "30 years")], "d string, c string, l string")
    got = decode_dimensions(records, good, ["SEXE", "EDAT_1"], "d", "c", "l").collect()
    assert sorted(tuple(r) for r in got) == sorted([("Female ", "30 years"), ("3", None)], key=str)
    bad = good.unionByName(spark.createDataFrame([("SEXE", "1", "Woman")], "d string, c string, l string"))
    with pytest.raises(DuplicateKeyError):
        decode_dimensions(records, bad, ["SEXE"], "d", "c", "l")


def test_rollups(spark):
    df = spark.createDataFrame(
        [("m", "01", 1, 2), ("m", "02", 1, None), ("m", None, 1, 100), ("n", "01", 1, None)], "m string, d string, y int, v bigint"
    )
    out = append_rollup(df, ["m", "y"], "d", ["v"], how="sum").where(F.col("d").isNull() & F.col("v").isNotNull())
    got = sorted(tuple(r) for r in out.collect())
    # the district-less source row stays; sums use only rows with a district; all-null sums to 0
    assert got == [("m", None, 1, 2), ("m", None, 1, 100), ("n", None, 1, 0)]
    agg = append_aggregates(df, [(["m"], [("v", "sum")]), (["y"], [("v", "sum")])])
    assert agg.count() == 4 + 2 + 1


def test_global_rank_matches_window_and_ignores_partitioning(spark):
    values = [3.0, None, 1.0, 3.0, 2.0, None, 1.0] * 5
    for parts in (1, 7):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").repartition(parts)
        got = {r.i: r.rank for r in rank_nulls_last(df, "v").collect()}
        non_null = sorted(v for v in values if v is not None)
        expected = {i: (1 + sum(1 for x in non_null if x < v)) if v is not None else len(non_null) + 1 for i, v in enumerate(values)}
        assert got == expected


@pytest.mark.parametrize("ranges", [2, 5, 1000])
def test_rank_with_a_value_in_half_the_rows(spark, ranges):
    values = [7.0] * 300 + [float(i % 97) for i in range(250)] + [None] * 40 + [-0.0, float("nan"), float("inf"), -1e300]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double").repartition(5)
    ranked = rank_nulls_last(df, "v", ranges=ranges)
    plain = df.withColumn("rank", F.expr("rank() over (order by v asc nulls last)").cast("bigint"))
    assert sorted((r.i, r["rank"]) for r in ranked.collect()) == sorted((r.i, r["rank"]) for r in plain.collect())
    assert "Join" not in ranked._jdf.queryExecution().optimizedPlan().toString()


def test_rank_of_whole_numbers_nulls_and_no_rows(spark):
    df = spark.createDataFrame([(2**62 + 1,), (2**62,), (None,), (None,)], "v long")
    assert sorted((r.rank, r.v or 0) for r in rank_nulls_last(df, "v").collect()) == [(1, 2**62), (2, 2**62 + 1), (3, 0), (3, 0)]
    assert [r.rank for r in rank_nulls_last(df.where("v is null"), "v").collect()] == [1, 1]
    assert rank_nulls_last(df.limit(0), "v").collect() == []


def test_first_appearance_numbering(spark):
    df = spark.createDataFrame([(2, 1, "b"), (1, 5, "a"), (1, 9, "b"), (3, 0, None), (1, 2, "c")], "f int, l int, x string")
    got = {r.x: r.position for r in number_by_first_appearance(df, "x", ["f", "l"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_drop_empty_columns_by_level_keeps_keys_of_empty_levels(spark):
    df = spark.createDataFrame([("A", "k1", None, 1.0), ("A", "k2", None, None)], "level string, key string, extra string, v double")
    out = drop_empty_columns_by_level(df, "level", {"A": ["level", "key"], "B": ["level", "key", "extra"]})
    assert out["A"].columns == ["level", "key", "v"]
    assert out["B"].columns == ["level", "key", "extra"] and out["B"].count() == 0


def test_materialize_builds_once_and_ignores_unfinished_copies(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/ds"
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([("007", 1)], "code string, n int")

    # An unfinished earlier attempt (no completion marker) must not be read.
    spark.createDataFrame([("999", 9)], "code string, n int").write.parquet(f"{path}/attempt-stopped")
    first = materialize(spark, path, build).collect()
    second = materialize(spark, path, build).collect()
    assert first == second == [("007", 1)]
    assert len(calls) == 1


def test_level_tables_drop_what_a_level_never_fills(spark, small_dir):
    from areastats.plans.census import population_census
    from areastats.plans.prices import rental_price_index
    from areastats.sources.tables import read_table

    rent = rental_price_index(read_table(spark, small_dir, "rent_rows"))
    assert "District_code" not in rent["Municipality"].columns
    assert "District_code" in rent["Districts"].columns
    census = population_census(read_table(spark, small_dir, "census_rows"), read_table(spark, small_dir, "export_files"))
    assert "Section_code" not in census["Districts"].columns
    assert {"District_code", "Section_code", "Population"} <= set(census["Sections"].columns)
    assert census["Municipality"].count() > 0


def test_global_rank_across_many_range_partitions(spark):
    import random

    rng = random.Random(7)
    values = [rng.choice([None, float(rng.randint(0, 700))]) if i % 10 == 0 else float(rng.randint(0, 700)) for i in range(4000)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
        got = {r.i: r.rank for r in rank_nulls_last(df, "v").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    non_null = sorted(v for v in values if v is not None)
    import bisect

    expected = {i: (1 + bisect.bisect_left(non_null, v)) if v is not None else len(non_null) + 1 for i, v in enumerate(values)}
    assert got == expected


def test_materialize_partitioned_keeps_codes_order_and_prunes(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/ds"
    df = spark.createDataFrame([("a", "08", 1), ("b", "01", 2), ("c", None, 3)], "name string, province string, n int")
    first = materialize(spark, path, lambda: df, ["province"])
    again = materialize(spark, path, lambda: (_ for _ in ()).throw(AssertionError("rebuilt")), ["province"])
    assert first.columns == again.columns == ["name", "province", "n"]
    assert sorted(again.collect(), key=str) == sorted([("a", "08", 1), ("b", "01", 2), ("c", None, 3)], key=str)
    plan = again.where("province = '08'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(province" in plan


def test_rename_ignores_absent_columns(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert rename(df, {"a": "x", "absent": "y"}).columns == ["x", "b"]
