"""Check every registered query that has an exact result against its reference SQL."""

from __future__ import annotations

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.plans.registry import all_queries
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.odd_tables import write_edge_case_tables

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    edge_case_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Run the selected comparisons concurrently, since Spark overhead dominates on small tables."""

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, folder)
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )
        assert_matches_sql(result_df, STATEMENTS[name], folder)

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
