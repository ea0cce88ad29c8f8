"""Discussion volume from the tweet log, and case counts from case records.

Everything starts with a grouped count per date (or month, or hour), which
Spark computes partially on each partition before the shuffle, so the one
date that holds a tenth of the log is reduced map-side like any other. What
is left is at most one row per calendar day. Jobs that look only at the
newest dates take those with a top-k (``orderBy().limit()``), which each
partition answers on its own before a single small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import null_if_missing

YOUNG_BANDS = ["0 - 9 Years", "10 - 19 Years", "20 - 29 Years"]
# The single bands counted one by one in the age report.
SINGLE_BANDS = ["0 - 9 Years", "10 - 19 Years", "20 - 29 Years", "30 - 39 Years"]


def daily_counts(log: DataFrame) -> DataFrame:
    """Logged tweets per date, unordered; rows without a date are ignored.

    The input of every other volume job, which need no particular order.
    """
    return log.where(F.col("date").isNotNull()).groupBy("date").agg(F.count("*").alias("tweets"))


def tweets_per_day(log: DataFrame) -> DataFrame:
    """Logged tweets per date, in date order; rows without a date are ignored."""
    return daily_counts(log).orderBy("date")


def busiest_days(per_day: DataFrame) -> DataFrame:
    """Dates ranked by tweets, largest first, ties by earlier date.

    One row per calendar day reaches the ranking window.
    """
    w = Window.orderBy(F.col("tweets").desc(), F.col("date").asc())
    return per_day.select(F.row_number().over(w).alias("rank"), "date", "tweets")


def peak_day(per_day: DataFrame) -> DataFrame:
    """The date with the most tweets (the earliest among equals) and its count."""
    return per_day.orderBy(F.col("tweets").desc(), F.col("date").asc()).limit(1).select("date", "tweets")


def peak_day_by_hour(log: DataFrame, peak: DataFrame) -> DataFrame:
    """Tweets per hour (first two characters of the time) on the busiest date."""
    on_peak = log.join(peak.select("date"), "date", "left_semi")
    return (
        on_peak.groupBy("date", F.substring("time", 1, 2).alias("hour"))
        .agg(F.count("*").alias("tweets"))
        .orderBy(F.col("tweets").desc(), F.col("hour").asc_nulls_last())
    )


def tweets_per_month(log: DataFrame, fmt: str = "MM") -> DataFrame:
    """Tweets per two-digit month, merging the same month of different years.

    ``fmt`` is the date pattern of the label; ``'yyyy-MM'`` keeps years apart.
    """
    return (
        log.where(F.col("date").isNotNull())
        .groupBy(F.date_format("date", fmt).alias("months"))
        .agg(F.count("*").alias("tweets"))
        .orderBy(F.col("tweets").desc(), F.col("months").asc())
    )


def newest_days(per_day: DataFrame, depth: int = 32) -> DataFrame:
    """The ``depth`` newest dates with their counts, ranked from 1 = newest."""
    top = per_day.orderBy(F.col("date").desc()).limit(depth)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("date").desc())).alias("rank"), "date", "tweets"
    )


def day_at_rank(per_day: DataFrame, rank: int) -> DataFrame:
    """The date and tweets of the ``rank``-th newest date; no row when there is none."""
    return newest_days(per_day, rank).where(F.col("rank") == rank).select("date", "tweets")


def current_day_count(per_day: DataFrame) -> DataFrame:
    """The second newest date, the latest complete day (the newest is partial)."""
    return day_at_rank(per_day, 2)


def previous_day_count(per_day: DataFrame) -> DataFrame:
    """The third newest date, the day before the current one."""
    return day_at_rank(per_day, 3)


def _ranked_average(first: int, last: int) -> "F.Column":
    """Aggregate: sum of tweets at ranks ``first..last`` (0 if none), null below two dates."""
    total = F.coalesce(F.sum(F.when(F.col("rank").between(first, last), F.col("tweets"))), F.lit(0))
    return F.when(F.count("*") >= 2, total.cast("long"))


def _int_div(name: str, divisor: int) -> "F.Column":
    return F.expr(f"`{name}` div {int(divisor)}")


def average_count(per_day: DataFrame, first: int, last: int, divisor: int) -> DataFrame:
    """Sum of tweets at newest-ranks ``first..last``, integer-divided by ``divisor``.

    Missing ranks add 0; null when fewer than two dates exist.
    """
    ranks = newest_days(per_day, last)
    total = ranks.agg(_ranked_average(first, last).alias("total"))
    return total.select(_int_div("total", divisor).alias("average"))


def week_average_count(per_day: DataFrame) -> DataFrame:
    """Average tweets over the seven dates before the current day, integer division."""
    return average_count(per_day, 3, 9, 7)


def month_average_count(per_day: DataFrame) -> DataFrame:
    """Average tweets over the thirty dates before the current day, integer division."""
    return average_count(per_day, 3, 32, 30)


def discussion_trend(per_day: DataFrame) -> DataFrame:
    """Whether discussion is up or down against the peak, month, week and previous day.

    ``percent = round(|baseline - current| / baseline * 100)`` half up, and the
    trend reads ``down N%`` when the baseline is larger, ``up N%`` otherwise.
    All four baselines and the current count come from one aggregate over the
    32 newest dates plus the all-time peak.
    """
    ranks = newest_days(per_day, 32)
    peak = per_day.agg(F.max("tweets")).scalar()
    agg = ranks.agg(
        F.max(F.when(F.col("rank") == 2, F.col("tweets"))).alias("current"),
        F.max(F.when(F.col("rank") == 3, F.col("tweets"))).alias("yesterday"),
        _ranked_average(3, 9).alias("week_total"),
        _ranked_average(3, 32).alias("month_total"),
    ).select(
        "current",
        "yesterday",
        _int_div("week_total", 7).alias("week"),
        _int_div("month_total", 30).alias("month"),
        peak.alias("peak"),
    )
    rows = agg.select(
        "current",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("baseline"), F.col(name).cast("long").alias("baseline_value"))
                    for name in ("peak", "month", "week", "yesterday")
                ]
            )
        ).alias("b"),
    ).select("b.baseline", "current", "b.baseline_value")
    valid = (F.col("baseline_value") != 0) & F.col("current").isNotNull()
    pct = F.when(
        valid,
        # Whole numbers throughout: as doubles, exact halves can fall just short and round down.
        F.expr("(200 * abs(baseline_value - current) + baseline_value) div (2 * baseline_value)"),
    )
    trend = F.when(
        valid,
        F.format_string(
            "%s %d%%",
            F.when(F.col("baseline_value") > F.col("current"), F.lit("down")).otherwise(F.lit("up")),
            pct,
        ),
    )
    return rows.select("baseline", "current", "baseline_value", pct.alias("percent"), trend.alias("trend"))


def normalize_nulls(records: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Spell every missing text value as null, then drop rows lacking a required column.

    Only the exact spellings '', 'NULL' and 'null' count as missing.
    """
    required = ["age_group"] if required is None else required
    string_cols = {f.name for f in records.schema.fields if f.dataType.simpleString() == "string"}
    out = records.select(
        *[(null_if_missing(c) if c in string_cols else F.col(c)).alias(c) for c in records.columns]
    )
    return out.dropna(subset=required) if required else out


def filter_age_groups(records: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """Case records whose age group is exactly one of ``bands``."""
    bands = YOUNG_BANDS if bands is None else bands
    return records.where(F.col("age_group").isin(*bands)).select("cdc_report_dt", "age_group")


def cases_per_day(kept: DataFrame, order: str = "date") -> DataFrame:
    """Case records per report date, newest first (``order='date'``) or largest first (``'cases'``)."""
    counts = (
        kept.where(F.col("cdc_report_dt").isNotNull())
        .groupBy(F.col("cdc_report_dt").alias("date"))
        .agg(F.count("*").alias("cases"))
    )
    if order == "date":
        return counts.orderBy(F.col("date").desc())
    if order == "cases":
        return counts.orderBy(F.col("cases").desc(), F.col("date").desc())
    raise ValueError("order must be 'date' or 'cases'")


def cases_by_band(records: DataFrame, bands: list[str] | None = None) -> DataFrame:
    """Case records per age band and report date, ranked within each band by count.

    One grouped pass counts every band at once; ``rank`` runs from 1 per band,
    largest count first, ties by the later date.
    """
    bands = SINGLE_BANDS if bands is None else bands
    counts = (
        records.where(F.col("age_group").isin(*bands) & F.col("cdc_report_dt").isNotNull())
        .groupBy(F.col("age_group").alias("band"), F.col("cdc_report_dt").alias("date"))
        .agg(F.count("*").alias("cases"))
    )
    w = Window.partitionBy("band").orderBy(F.col("cases").desc(), F.col("date").desc())
    return counts.select("band", F.row_number().over(w).alias("rank"), "date", "cases")
