"""Results do not depend on how many partitions the shuffles use.

Keys, order and counts must be identical; doubles may differ only by the
rounding of floating-point sums, whose order follows the partitioning.
"""

import math
import os

import pytest

from epiframe.plans import jobs

ORDERED = [
    "busiest_days", "tweets_per_day", "tweets_per_month", "cases_per_day", "hashtags_by_region",
    "cooccurring_hashtags", "region_totals", "region_rate_change", "peak_day_by_hour",
]
KEYED = [
    "top_hashtags_ranked", "rank_sum_of_avg", "gdp_change", "first_major_peak", "rate_change_extremes",
    "top_by_development_tier", "top_border_discrepancies", "discussion_trend", "union_region_feeds",
    "region_gdp_peak_correlation", "metric_histogram", "cases_by_band",
]


def run_with(spark, partitions, job, folder):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return [tuple(r) for r in job(spark, folder).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ORDERED + KEYED)
def test_same_rows_for_any_partitioning(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    job = getattr(jobs, name)
    one = run_with(spark, 1, job, folder)
    many = run_with(spark, 13, job, folder)
    if name not in ORDERED:
        one, many = sorted(one, key=key_of), sorted(many, key=key_of)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert len(a) == len(b) and all(same(x, y) for x, y in zip(a, b)), (a, b)


def key_of(row):
    return tuple(repr(v) for v in row if not isinstance(v, float))


def same(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
    return x == y
