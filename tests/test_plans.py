"""Plan checks: every job stays JVM-side and never pairs rows without a key."""

import contextlib
import io
import os
import re

import pytest

from epiframe.plans import jobs
from epiframe.plans.oracle import ORACLE_SQL

SIDE_EFFECTS = {
    "write_by_country", "write_top_csv", "write_bucketed", "write_by_date", "write_single_csv",
    "top_hashtags_per_region", "hashtag_report", "first_peak_report", "live_region_totals",
    "live_hashtag_counts", "live_rate_change", "upsert_latest_snapshots",
}
PLAIN = sorted((set(ORACLE_SQL) - SIDE_EFFECTS) | {"approx_top_hashtags", "region_profile", "country_records"})
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def formatted_plan(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAIN)
def test_plan_has_no_python_and_no_keyless_join(spark, data_root, name):
    plan = formatted_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_feed_scan_prunes_columns(spark, data_root):
    plan = formatted_plan(jobs.infection_rate(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema" in plan and "stringency_index" not in plan


@pytest.mark.parametrize("name", ["clean_cases", "forecast_new_cases"])
def test_feed_scan_reads_only_the_needed_daily_fields(spark, data_root, name):
    plan = formatted_plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    daily = re.search(r"data:array<struct<([^>]*)>>", plan).group(1)
    assert len(daily.split(",")) == {"clean_cases": 5, "forecast_new_cases": 2}[name]


def test_topic_matching_reads_the_tweets_once_more_at_most(spark, data_root):
    """The topic tags are stored by then, so the plan itself has a single scan of the tweets."""
    plan = formatted_plan(jobs.cooccurring_hashtags(spark, os.path.join(data_root, "sf0.001")), mode="simple")
    assert plan.count("tweets.parquet") == 1


def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_root):
    plan = formatted_plan(jobs.top_hashtags_ranked(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


GROUPED_OVER_LARGE_TABLES = [
    "tweets_per_day", "tweets_per_month", "cases_per_day", "hashtags_by_region", "cooccurring_hashtags",
    "union_region_feeds", "snapshot_rate_change", "approx_top_hashtags", "peak_day_by_hour",
]


@pytest.mark.parametrize("name", GROUPED_OVER_LARGE_TABLES)
def test_grouping_is_partial_before_the_shuffle(spark, data_root, name):
    """A key holding a large share of the rows is reduced on each partition before it is shuffled."""
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = formatted_plan(df, mode="simple")
    first_exchange = plan.rfind("Exchange hashpartitioning")
    assert first_exchange >= 0, name
    assert "partial_" in plan[first_exchange:], name
