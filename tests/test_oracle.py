"""Every job with oracle SQL returns the same multiset of rows as that SQL, on sf0.01 and the odd tables."""

import os

import pytest

from compare import mismatch
from epiframe.plans import jobs
from epiframe.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_matches_oracle_sql(spark, data_root, name, size):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is missing")
    result = getattr(jobs, name)(spark, folder)
    problem = mismatch(result, folder, ORACLE_SQL[name])
    assert problem is None, problem
