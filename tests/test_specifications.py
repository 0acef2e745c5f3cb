"""Tests that every catalog query matches its reference SQL, if it has any, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gustline.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_matches_sql, sample_data_path

QUERIES = all_queries()
CASES = [
    (name, dataset)
    for name, query in QUERIES.items()
    for dataset in (
        ("sample", "odd", "empty") if get_reference_sql(query) else ("empty",)
    )
]


def check(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    reference_sql = get_reference_sql(QUERIES[name])
    if reference_sql:
        assert_matches_sql(result_df, reference_sql, data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, odd_data, empty_data):
    """Run the selected cases concurrently; on tables this small, a single query leaves most cores idle."""
    data_dirs = {
        "sample": sample_data_path("sf0.001"),
        "odd": odd_data,
        "empty": empty_data,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_rows(checks, name, tables):
    checks[name, tables].result()
