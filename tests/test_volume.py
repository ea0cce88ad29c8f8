import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from epiframe.operators import volume

NEWEST = dt.date(2021, 1, 31)


def per_day(spark, counts_newest_first):
    rows = [(NEWEST - dt.timedelta(days=i), c) for i, c in enumerate(counts_newest_first)]
    return spark.createDataFrame(rows, "date date, tweets bigint")


def test_trend_lines(spark):
    pd = per_day(spark, [5, 80] + [100] * 7)
    got = {r["baseline"]: r for r in volume.discussion_trend(pd).collect()}
    assert got["peak"]["current"] == 80
    for name in ("peak", "yesterday", "week"):
        assert got[name]["baseline_value"] == 100 and got[name]["trend"] == "down 20%"
    assert got["month"]["baseline_value"] == 23 and got["month"]["trend"] == "up 248%"


def test_equal_counts_read_up_zero(spark):
    pd = per_day(spark, [1, 50, 50])
    got = {r["baseline"]: r["trend"] for r in volume.discussion_trend(pd).collect()}
    assert got["yesterday"] == "up 0%"


def test_short_history(spark):
    one = per_day(spark, [5])
    assert volume.current_day_count(one).collect() == []
    assert volume.week_average_count(one).collect()[0]["average"] is None
    two = per_day(spark, [5, 7])
    assert volume.week_average_count(two).collect()[0]["average"] == 0
    assert volume.previous_day_count(two).collect() == []
    got = {r["baseline"]: r for r in volume.discussion_trend(two).collect()}
    assert got["week"]["percent"] is None and got["peak"]["percent"] == 0


def test_peak_day_prefers_earliest_tie_and_hours(spark):
    log = spark.createDataFrame(
        [
            (1, dt.date(2020, 3, 2), "07:00:01"),
            (2, dt.date(2020, 3, 2), "07:59:59.123"),
            (3, dt.date(2020, 3, 2), None),
            (4, dt.date(2020, 3, 1), "10:00:00"),
            (5, dt.date(2020, 3, 1), "10:00:00"),
            (6, dt.date(2020, 3, 1), "11:00:00"),
            (7, None, "11:00:00"),
        ],
        "tweet_id bigint, date date, time string",
    )
    pd = volume.tweets_per_day(log)
    assert volume.peak_day(pd).collect()[0]["date"] == dt.date(2020, 3, 1)
    hours = [(r["hour"], r["tweets"]) for r in volume.peak_day_by_hour(log, volume.peak_day(pd)).collect()]
    assert hours == [("10", 2), ("11", 1)]


def test_normalize_nulls_is_exact_and_idempotent(spark):
    rows = [("", "NULL", "a"), ("null", "Null", " NULL"), ("Missing", "NA", None)]
    df = spark.createDataFrame(rows, "current_status string, sex string, age_group string")
    once = volume.normalize_nulls(df, required=[])
    assert [tuple(r) for r in once.collect()] == [(None, None, "a"), (None, "Null", " NULL"), ("Missing", "NA", None)]
    twice = volume.normalize_nulls(once, required=[])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert volume.normalize_nulls(df).count() == 2


def test_age_bands_are_exact(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 5, 1), "0 - 9 Years"), (dt.date(2020, 5, 1), "0 - 9 years"), (dt.date(2020, 5, 1), None)],
        "cdc_report_dt date, age_group string",
    )
    assert volume.filter_age_groups(df).count() == 1


def test_month_label_format_is_an_argument(spark):
    log = spark.createDataFrame(
        [(1, dt.date(2020, 3, 1), None), (2, dt.date(2021, 3, 5), None), (3, dt.date(2020, 4, 1), None)],
        "tweet_id bigint, date date, time string",
    )
    assert [tuple(r) for r in volume.tweets_per_month(log).collect()] == [("03", 2), ("04", 1)]
    assert [tuple(r) for r in volume.tweets_per_month(log, "yyyy-MM").collect()] == [
        ("2020-03", 1), ("2020-04", 1), ("2021-03", 1)
    ]


def trend_by_hand(counts_newest_first):
    """The trend rules written out in plain Python."""
    from decimal import ROUND_HALF_UP, Decimal

    n = len(counts_newest_first)
    rank = {i + 1: c for i, c in enumerate(counts_newest_first)}
    current = rank.get(2)
    base = {
        "peak": max(counts_newest_first) if counts_newest_first else None,
        "yesterday": rank.get(3),
        "week": sum(rank.get(r, 0) for r in range(3, 10)) // 7 if n >= 2 else None,
        "month": sum(rank.get(r, 0) for r in range(3, 33)) // 30 if n >= 2 else None,
    }
    out = {}
    for name, b in base.items():
        if b is None or b == 0 or current is None:
            out[name] = (current, b, None, None)
            continue
        pct = int((Decimal(abs(b - current) * 100) / Decimal(b)).quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        out[name] = (current, b, pct, f"{'down' if b > current else 'up'} {pct}%")
    return out


def test_exact_halves_round_up(spark):
    peak = {r["baseline"]: r["percent"] for r in volume.discussion_trend(per_day(spark, [200, 143, 1])).collect()}["peak"]
    assert peak == 29


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=500), min_size=1, max_size=40))
def test_trend_equals_rules_by_hand(spark, counts):
    got = {r["baseline"]: (r["current"], r["baseline_value"], r["percent"], r["trend"])
           for r in volume.discussion_trend(per_day(spark, counts)).collect()}
    assert got == trend_by_hand(counts)
