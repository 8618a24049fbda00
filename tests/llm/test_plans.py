"""Check the intermediate and final physical plans of corpus queries for disallowed operators."""

import re

import pytest

from reelwright.llm import queries
from tests.support import physical_plan, capture_write_plans, shared_data_dir


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.url_verdicts, queries.shard_assignments]
)
def test_native_queries_use_no_python_operators_or_cross_joins(spark, query):
    with capture_write_plans() as plans:
        plans.append(physical_plan(query(spark, shared_data_dir("sf0.001"))))
    assert len(plans) > 1
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|CartesianProduct|NestedLoopJoin",
        "".join(plans),
    )
