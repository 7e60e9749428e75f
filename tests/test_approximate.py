"""Approximate reports checked against exact answers computed by brute force."""

from __future__ import annotations

from collections import defaultdict

from areastats.jobs.reports import atlas_income, distinct_sections_estimate, income_quantiles_by_province
from tests.oracle import duck


def test_income_quantiles_pick_a_value_of_the_right_rank(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        values = defaultdict(list)
        for r in atlas_income(spark, data_dir, "Sections").where("net_income IS NOT NULL").collect():
            values[(r.Province_code, r.Year)].append(r.net_income)
        got = {(r.Province_code, r.Year): r for r in income_quantiles_by_province(spark, data_dir).collect()}
        assert set(got) == set(values)
        for key, vals in values.items():
            vals.sort()
            n = len(vals)
            row = got[key]
            assert row.n == n
            for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
                ranks = [i + 1 for i, x in enumerate(vals) if x == v]
                slack = max(1.0, 0.01 * n)
                assert ranks and any(abs(rank - q * n) <= slack + 1 for rank in ranks), (key, q, v)


def test_distinct_sections_estimate_within_five_percent(spark, small_dir, odd_dir):
    sql = """
        SELECT nullif(substr(municipalities, 1, 2), '') AS p,
               count(DISTINCT (substr(municipalities, 1, 5), substr(distritos, 6, 2), substr(secciones, 8, 3))) AS exact,
               count(*) AS rows
        FROM atlas_rows WHERE secciones IS NOT NULL AND secciones <> '' GROUP BY 1"""
    for data_dir in (small_dir, odd_dir):
        exact = {r[0]: (r[1], r[2]) for r in duck(data_dir).sql(sql).fetchall()}
        got = {r.Province_code: r for r in distinct_sections_estimate(spark, data_dir).collect()}
        assert set(got) == set(exact)
        for p, (n, rows) in exact.items():
            assert got[p].rows == rows
            assert abs(got[p].sections_estimate - n) <= 0.05 * n
