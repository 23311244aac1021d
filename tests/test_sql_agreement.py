"""Tests that each query with reference SQL returns the same schema and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from homeband.queries.catalog import QUERIES
from tests.comparing import REFERENCE_SQL, assert_matches_sql, get_executed_plan


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(
    spark, subtests, tables, awkward_tables, empty_tables, name
):
    def check_query(folder):
        result_df = QUERIES[name](spark, folder)
        assert_matches_sql(result_df, folder, REFERENCE_SQL[name])
        plan = get_executed_plan(result_df)
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if node in plan
        ]

    with ThreadPoolExecutor() as pool:
        futures = {
            folder: pool.submit(check_query, folder)
            for folder in (tables, awkward_tables, empty_tables)
        }
    for folder, future in futures.items():
        with subtests.test(folder):
            future.result()
