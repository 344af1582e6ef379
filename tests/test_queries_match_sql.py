"""Compare each query that has a SQL equivalent with its DuckDB reference result."""

import pytest

from clicktide.plans.catalog import QUERIES, equivalent_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("name", [name for name in QUERIES if equivalent_sql(name)])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, equivalent_sql(name))

    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
