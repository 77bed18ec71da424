"""Check that each query with reference SQL returns exactly the result DuckDB computes from that SQL."""

import pytest

from hashpulse.plans.catalog import QUERIES
from tests.helpers import assert_matches_sql, get_reference_sql


@pytest.fixture(scope="module")
def comparisons(spark, data_dirs, side_by_side):
    def compare_with_reference(tables, name):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            data_dirs[tables],
            get_reference_sql(name),
        )

    return side_by_side(test_query_matches_its_sql, compare_with_reference)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_its_sql(comparisons, request, tables, name):
    comparisons[request.node.callspec.id].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
