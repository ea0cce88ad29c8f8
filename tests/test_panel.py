import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epiframe.functions.columns import day_index
from epiframe.operators import panel

D = dt.date(2020, 5, 1)
PANEL_SCHEMA = (
    "region string, country string, date date, total_cases double, new_cases double, "
    "total_cases_per_million double, new_cases_per_million double, year int, "
    "current_prices_gdp double, gdp_per_capita double"
)


def panel_rows(spark, rows):
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def row(region, country, day, year=2020, total=0.0, new=0.0, tpm=0.0, npm=0.0, gdp=None, gpc=None):
    return (region, country, D + dt.timedelta(days=day), total, new, tpm, npm, year, gdp, gpc)


def test_population_from_case_ratio(spark):
    p = panel_rows(spark, [row("R", "X", 0, total=500.0, tpm=250.0), row("R", "Y", 0, total=5.0, tpm=0.0)])
    (r,) = panel.region_population(p).collect()
    assert r["population"] == 2.0


def test_sum_of_country_averages_drops_rounded_zeros(spark):
    rows = [row("R", "X", i, new=v) for i, v in enumerate([0.0, 0.4, 2.0, 4.0])] + [row("R", "Y", 0, new=10.0)]
    (r,) = panel.rank_sum_of_avg(panel_rows(spark, rows)).collect()
    assert r["value"] == 13.0 and r["rank"] == 1


def test_sum_of_max_is_numeric(spark):
    rows = [row("R", "X", 0, total=9.0), row("R", "X", 1, total=100.0)]
    (r,) = panel.rank_sum_of_max(panel_rows(spark, rows)).collect()
    assert r["value"] == 100.0


def test_gdp_change_divisors(spark):
    rows = [row("R", "X", 0, year=2019, gdp=100.0), row("R", "X", 0, year=2020, gdp=80.0)]
    p = panel_rows(spark, rows)
    assert panel.gdp_change(p).collect()[0]["delta_gdp"] == pytest.approx(-25.0)
    assert panel.gdp_change(p, base="earlier").collect()[0]["delta_gdp"] == pytest.approx(-20.0)


def test_gdp_change_weighs_by_daily_rows(spark):
    rows = []
    for day in range(3):
        rows += [row("R", "X", day, year=2019, gdp=100.0), row("R", "X", day, year=2020, gdp=80.0)]
    rows += [row("R", "Y", 0, year=2019, gdp=100.0), row("R", "Y", 0, year=2020, gdp=100.0)]
    (r,) = panel.gdp_change(panel_rows(spark, rows)).collect()
    assert r["delta_gdp"] == pytest.approx(-17.647, abs=1e-3)


def test_gdp_change_needs_both_years(spark):
    rows = [row("R", "X", 0, year=2020, gdp=80.0), row("S", "Y", 0, year=2019, gdp=1.0), row("S", "Y", 0, year=2020, gdp=2.0)]
    got = panel.gdp_change(panel_rows(spark, rows)).collect()
    assert [r["region"] for r in got] == ["S"]


def test_unknown_op_is_rejected(spark):
    with pytest.raises(ValueError):
        panel.rank_by_metric(panel_rows(spark, [row("R", "X", 0)]), op="median")


def test_day_index(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1),), (dt.date(2020, 3, 1),), (dt.date(2021, 1, 1),), (dt.date(2019, 12, 31),)], "date date"
    )
    assert [r[0] for r in df.select(day_index("date")).collect()] == [0, 60, 366, -1]


def test_clean_cases_zeroes_missing_metrics_and_drops_dateless(spark):
    daily = spark.createDataFrame(
        [("X", D, None, 3.0, None, None), ("X", None, 1.0, 1.0, 1.0, 1.0), ("X", D, None, 3.0, None, None)],
        "country string, date date, total_cases double, new_cases double, "
        "total_cases_per_million double, new_cases_per_million double",
    )
    got = panel.clean_cases(daily).collect()
    assert len(got) == 2 and all(r["total_cases"] == 0.0 and r["new_cases"] == 3.0 for r in got)


def test_histogram_bins(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [0, 1, 2, 10, None]], "v double")
    got = {r["bin"]: r["count"] for r in panel.metric_histogram(df, "v", bins=5).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1}
    flat = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [(r["bin"], r["count"]) for r in panel.metric_histogram(flat, "v").collect()] == [(1, 2)]
    empty = spark.createDataFrame([(None,)], "v double")
    assert panel.metric_histogram(empty, "v").collect() == []


def test_sum_option_is_a_real_sum(spark):
    rows = [row("R", "X", 0, new=2.0), row("R", "X", 1, new=3.0), row("R", "Y", 0, new=4.0)]
    p = panel_rows(spark, rows)
    assert panel.rank_by_metric(p, op="sum").collect()[0]["value"] == 9.0
    assert panel.rank_by_metric(p, op="max").collect()[0]["value"] == 4.0
    assert panel.rank_by_metric(p, op="avg").collect()[0]["value"] == 3.0


def test_region_histogram_bins_each_region_in_its_own_range(spark):
    rows = [("R", float(v)) for v in [0, 1, 2, 10]] + [("S", 5.0), ("S", 5.0), ("S", None)]
    df = spark.createDataFrame(rows, "region string, v double")
    got = {(r["region"], r["bin"]): r["count"] for r in panel.region_histogram(df, "v", bins=5).collect()}
    assert got == {("R", 1): 2, ("R", 2): 1, ("R", 3): 0, ("R", 4): 0, ("R", 5): 1, ("S", 1): 2}


def bins_by_hand(values, bins):
    """Equal-width binning written out in plain Python."""
    vals = [v for v in values if v is not None]
    if not vals:
        return {}
    lo, hi = min(vals), max(vals)
    n = 1 if lo == hi else bins
    w = (hi - lo) / n
    counts = {b: 0 for b in range(1, n + 1)}
    for v in vals:
        counts[1 if lo == hi else min(math.floor((v - lo) / w) + 1, bins)] += 1
    return counts


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=12),
)
def test_histograms_equal_binning_by_hand(spark, values, bins):
    df = spark.createDataFrame([("R", v) for v in values], "region string, v double")
    expected = bins_by_hand(values, bins)
    overall = {r["bin"]: r["count"] for r in panel.metric_histogram(df, "v", bins).collect()}
    per_region = {r["bin"]: r["count"] for r in panel.region_histogram(df, "v", bins).collect()}
    assert overall == expected and per_region == expected
