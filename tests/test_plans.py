"""Plan checks: every batch job stays in the JVM and forms no cross product."""

from __future__ import annotations

import pytest

from tests.test_risk import CASES as RISK_CASES
from tests.test_transit import CASES as TRANSIT_CASES

JOBS = [job for job, _ in RISK_CASES + TRANSIT_CASES]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_and_no_cross_product(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for node in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
