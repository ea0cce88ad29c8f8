import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from epiframe.operators.peaks import first_major_peak, grouped_correlation

ORIGIN = dt.date(2020, 1, 1)


def series_frame(spark, series):
    rows = [
        (name, ORIGIN + dt.timedelta(days=i), float(y))
        for name, ys in series.items()
        for i, y in enumerate(ys)
    ]
    return spark.createDataFrame(rows, "country string, date date, v double")


def peaks_of(spark, series, **kw):
    out = first_major_peak(series_frame(spark, series), column="v", **kw).collect()
    return {r["country"]: (r["day_index"], r["peak_value"]) for r in out}


def loop_peak(ys, n=7, percent=10, floor_percent=5):
    """The first-peak rule written as a plain loop over the series."""
    floor = floor_percent / 100.0 * max(ys)
    start = next((i for i, y in enumerate(ys) if y > floor), None)
    if start is None:
        return (None, ys[0])
    for i in range(start, len(ys)):
        if i + n < len(ys) and ys[i] - sum(ys[i + 1 : i + 1 + n]) / float(n) > percent / 100.0 * ys[i]:
            return (i, ys[i])
    return (None, ys[0])


def test_hand_worked_peaks(spark):
    cases = {
        "spike": [0, 1, 5, 20, 10, 8, 6, 4, 2, 1, 1, 1],
        "rising": list(range(1, 13)),
        "short": [9, 1, 1, 1, 1, 1, 1],
        "zero": [0] * 10,
        "under_floor": [4] + [0] * 7 + [100] + [0] * 7,
        "exactly_ten": [100] + [90] * 7,
        "not_local_max": [50, 60] + [0] * 7,
    }
    got = peaks_of(spark, cases)
    assert got["spike"] == (3, 20.0)
    assert got["rising"] == (None, 1.0)
    assert got["short"] == (None, 9.0)
    assert got["zero"] == (None, 0.0)
    assert got["under_floor"] == (8, 100.0)
    assert got["exactly_ten"] == (None, 100.0)
    assert got["not_local_max"] == (0, 50.0)


def test_repeated_dates_keep_the_largest(spark):
    rows = [("a", ORIGIN, 1.0), ("a", ORIGIN, 1.0), ("a", ORIGIN, 30.0)] + [
        ("a", ORIGIN + dt.timedelta(days=i), 0.0) for i in range(1, 9)
    ]
    df = spark.createDataFrame(rows, "country string, date date, v double")
    (row,) = first_major_peak(df, column="v").collect()
    assert row["peak_date"] == ORIGIN and row["peak_value"] == 30.0 and row["day_index"] == 0


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(min_value=-3, max_value=60), min_size=1, max_size=25),
        min_size=1,
        max_size=12,
    )
)
def test_window_form_equals_loop(spark, many):
    series = {f"c{i}": ys for i, ys in enumerate(many)}
    got = peaks_of(spark, series)
    for name, ys in series.items():
        assert got[name] == loop_peak([float(y) for y in ys]), (name, ys)


def test_correlation_cases(spark):
    rows = [
        ("r1", 1.0, 1.0), ("r1", 2.0, 3.0), ("r1", 3.0, 2.0),
        ("flat", 1.0, 5.0), ("flat", 2.0, 5.0),
        ("single", 1.0, 1.0),
        ("nulls", None, 1.0), ("nulls", 2.0, None),
    ]
    df = spark.createDataFrame(rows, "region string, gdp_per_capita double, human_development_index double")
    got = {r["region"]: (r["r"], r["pairs"]) for r in grouped_correlation(df).collect()}
    assert abs(got["r1"][0] - 0.5) < 1e-12 and got["r1"][1] == 3
    assert got["flat"] == (None, 2)
    assert got["single"] == (None, 1)
    assert got["nulls"] == (None, 0)
