"""Properties over generated inputs: each example list is checked in one Spark job."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areastats.functions import parse_count, parse_decimal
from areastats.operators.reshape import pivot_wide


def spanish(cents: int) -> str:
    """A number of hundredths written the way the statistics office prints it."""
    sign = "-" if cents < 0 else ""
    whole, frac = divmod(abs(cents), 100)
    grouped = f"{whole:,}".replace(",", ".")
    return f"{sign}{grouped},{frac:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**13, max_value=10**13), min_size=1, max_size=200))
def test_locale_format_then_parse_is_identity(spark, cents):
    df = spark.createDataFrame([(spanish(c), c) for c in cents], "s string, c bigint")
    bad = df.where(parse_decimal("s") != F.col("c") / 100).count()
    assert bad == 0
    whole = spark.createDataFrame([(f"{abs(c):,}".replace(",", "."), abs(c)) for c in cents], "s string, c bigint")
    assert whole.where(parse_count("s") != F.col("c")).count() == 0


cells = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.sampled_from(["A", "B", "C"]), st.one_of(st.none(), st.floats(-1e6, 1e6))),
    min_size=1,
    max_size=60,
    unique_by=lambda t: (t[0], t[1]),
)


@settings(max_examples=5, deadline=None)
@given(cells)
def test_unpivot_of_pivot_restores_non_null_cells(spark, rows):
    df = spark.createDataFrame(rows, "key string, lab string, v double")
    wide = pivot_wide(df, ["key"], "lab", "v", values=["A", "B", "C"])
    long = wide.select("key", F.expr("stack(3, 'A', A, 'B', B, 'C', C) AS (lab, v)")).where("v IS NOT NULL")
    expected = sorted(((k, lab, v) for k, lab, v in rows if v is not None), key=str)
    assert sorted((tuple(r) for r in long.collect()), key=str) == expected
