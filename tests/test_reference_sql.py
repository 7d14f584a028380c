"""Every query with reference SQL: the Spark job and DuckDB agree on the same tables.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
keys) when that folder is present.
"""

import os

import pytest

from ledgerlens import jobs
from ledgerlens.plans.reference_sql import REFERENCE_SQL
from tests.compare import differences, duckdb_rows


def folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.001")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    cols, expected = duckdb_rows(folder, REFERENCE_SQL[name])
    assert cols == df.columns
    diff = differences(rows, expected)
    assert not diff, diff
