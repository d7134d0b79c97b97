"""Every report that has a DuckDB statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from cartwheel import jobs
from cartwheel.plans import statements
from tests.conftest import assert_same_rows, data_dir, duck_rows

NAMES = sorted(statements.all_statements())


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name, extract):
    folder = data_dir(extract)
    df = getattr(jobs, name)(spark, folder)
    expected = duck_rows(folder, statements.all_statements()[name])
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
