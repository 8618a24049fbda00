"""Tests that every named query runs on every data folder and matches its SQL definition, if it has one."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelwright.queries import all_queries
from reelwright.queries.definitions import defined_queries
from tests.support import (
    assert_same_table,
    run_sql_definition,
    physical_plan,
    capture_write_plans,
)

QUERIES = all_queries()
CASES = [
    (name, dataset) for dataset in ("generated", "awkward", "empty") for name in QUERIES
]
UNSCALABLE = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.fixture(scope="module")
def intermediate_plans():
    with capture_write_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, data_folders, intermediate_plans):
    """Yield a future for the result and physical plan of each selected case.

    Small queries spend most of their time waiting, so several run concurrently.
    """

    def run_query(name, dataset):
        result = QUERIES[name](spark, data_folders[dataset])
        return result.toArrow(), physical_plan(result)

    selected_items = [
        item for item in request.session.items if item.function is test_query
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        cases = (item.callspec.params["case"] for item in selected_items)
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(case, outcomes, data_folders):
    name, dataset = case
    result, plan = outcomes[case].result()
    assert not UNSCALABLE.search(plan)
    if name in defined_queries():
        assert_same_table(result, run_sql_definition(data_folders[dataset], name))
    elif dataset == "empty":
        assert result.num_rows == 0


def test_intermediate_plans_have_no_unscalable_operators(intermediate_plans):
    assert not list(filter(UNSCALABLE.search, intermediate_plans))


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
