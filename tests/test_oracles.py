"""Every job with SQL stating its expected result equals that SQL run by DuckDB on the same tables,
on the small sample and on the sample with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tests.oracle import compare, duck, oracle_names, oracle_text
from tests.registry import JOBS

NAMES = [n for n in oracle_names() if n in JOBS]
# The sample with repeated keys repeats pivot cells, which the pivot must refuse.
FAILS_ON = {("pivot_single", "odd_dir")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    if (name, folder) in FAILS_ON:
        with pytest.raises(Exception, match="duplicate cell"):
            JOBS[name](spark, data_dir).collect()
        return
    df = JOBS[name](spark, data_dir)
    compare(df, duck(data_dir), oracle_text(name), name)
