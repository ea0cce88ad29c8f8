import datetime as dt

import pytest

from epiframe.operators import snapshots

DAY_MS = 86_400_000
T0 = int(dt.datetime(2021, 1, 30, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
CURRENT_SCHEMA = (
    "region string, country string, updated bigint, cases bigint, todayCases bigint, deaths bigint, "
    "todayDeaths bigint, recovered bigint, todayRecovered bigint"
)
SNAP_SCHEMA = (
    "country string, updated bigint, cases bigint, population bigint, todayCases bigint, casesPerOneMillion double, "
    "todayDeaths bigint, deathsPerOneMillion double, todayRecovered bigint, recoveredPerOneMillion double"
)


def test_percent_and_total_row(spark):
    current = spark.createDataFrame(
        [("A", "a", 1, 100, 10, 100, 10, 100, 10), ("B", "b", 1, 1000, 10, 1000, 10, 1000, 10)], CURRENT_SCHEMA
    )
    totals = snapshots.region_totals(current)
    got = {r["region"]: r for r in snapshots.append_total_row(totals).collect()}
    assert got["A"]["cases_pct"] == 10.0 and got["B"]["cases_pct"] == 1.0
    assert got["Total"]["cases_pct"] == 5.5 and got["Total"]["total_cases"] == 1100


def test_zero_total_gives_null_percent(spark):
    current = spark.createDataFrame([("A", "a", 1, 0, 0, 0, 0, None, None)], CURRENT_SCHEMA)
    (r,) = snapshots.region_totals(current).collect()
    assert r["cases_pct"] is None and r["recovered_pct"] is None and r["total_recovered"] is None


def test_newest_snapshot_wins_and_repeats_collapse(spark):
    rows = [
        ("A", "a", 2, 12, 0, 0, 0, 0, 0),
        ("A", "a", 1, 10, 0, 0, 0, 0, 0),
        ("A", "a", 1, 10, 0, 0, 0, 0, 0),
        ("A", "b", 1, 5, 0, 0, 0, 0, 0),
    ]
    df = spark.createDataFrame(rows, CURRENT_SCHEMA).withColumnRenamed("region", "feed")
    current = snapshots.union_region_feeds(df)
    (r,) = snapshots.region_totals(current).collect()
    assert r["total_cases"] == 17


def test_rate_change_formula(spark):
    rows = [
        ("x", T0, 1000, 1_000_000, 150, 2000.0, 0, 0.0, 0, 0.0),
        ("x", T0 - DAY_MS, 900, 1_000_000, 100, 2000.0, 0, 0.0, 0, 0.0),
        ("y", T0, 1000, 1_000_000, 150, 2000.0, 0, 0.0, 0, 0.0),
        ("y", T0 - DAY_MS, 900, 1_000_000, 100, 0.0, 0, 0.0, 0, 0.0),
        ("z", T0, 1000, 1_000_000, 150, 2000.0, 0, 0.0, 0, 0.0),
    ]
    changes = {r["country"]: r for r in snapshots.snapshot_rate_change(spark.createDataFrame(rows, SNAP_SCHEMA)).collect()}
    assert set(changes) == {"x", "y"}
    assert changes["x"]["infection"] == pytest.approx(2.5) and changes["x"]["infection_rounded"] == 2.5
    assert changes["y"]["infection"] is None


def test_rising_share(spark):
    df = spark.createDataFrame([(2.5,), (0.004,), (-1.0,), (None,)], "infection double").selectExpr(
        "infection", "bround(infection, 2) AS infection_rounded"
    )
    (r,) = snapshots.rising_share(df).collect()
    assert (r["rising"], r["countries"], r["share"]) == (1, 4, 25.0)
    assert snapshots.rising_share(df, divisor=218).collect()[0]["share"] == 0.46
