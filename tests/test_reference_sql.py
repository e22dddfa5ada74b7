"""Each job with reference SQL returns what the SQL returns, on two table sets."""

import os

import pytest

from pricegrid.cli import JOBS
from pricegrid.plans.reference_sql import all_reference_sql
from tests.compare import diff_rows, duck_with_views

SQL = all_reference_sql()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, tables):
    folder = os.path.join(data_root, tables)
    got = JOBS[name](spark, folder)
    expected = duck_with_views(folder).execute(SQL[name])
    cols = [d[0] for d in expected.description]
    assert got.columns == cols
    problems = diff_rows([tuple(r) for r in got.collect()], expected.fetchall())
    assert not problems, "\n".join(problems)
