"""Daily series of each location: repaired where reports are patchy, and carried on into the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weekly growth that a forecast follows at most, and how many reports of an average day stand against each weekday's own.
WEEKLY_GROWTH, EVEN_REPORTS = (0.5, 2.0), 4.0

REPAIR_DAILY_SERIES_SQL = """
WITH reports AS (
  SELECT location AS country, 'cases' AS measure, d.date AS date, max(d.total_cases) AS total
  FROM (SELECT location, UNNEST(data) AS d FROM country_feed) WHERE d.date IS NOT NULL AND d.total_cases >= 0 GROUP BY ALL
  UNION ALL
  SELECT location, 'deaths', d.date, max(d.total_deaths)
  FROM (SELECT location, UNNEST(data) AS d FROM country_feed) WHERE d.date IS NOT NULL AND d.total_deaths >= 0 GROUP BY ALL),
corrected AS (
  SELECT country, measure, date, min(total) OVER (PARTITION BY country, measure ORDER BY date DESC) AS total FROM reports),
spread AS (
  SELECT *, lag(date) OVER w AS before, total - coalesce(lag(total) OVER w, 0) AS growth
  FROM corrected WINDOW w AS (PARTITION BY country, measure ORDER BY date)),
days AS (
  SELECT country, measure, UNNEST(generate_series(coalesce(before + 1, date), date, INTERVAL 1 DAY))::DATE AS date,
         growth / (date - coalesce(before, date - 1)) AS new FROM spread),
measures AS (SELECT *, sum(new) OVER (PARTITION BY country, measure ORDER BY date) AS total FROM days),
span AS (SELECT country, UNNEST(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM days GROUP BY country)
SELECT s.country, s.date, c.total AS total_cases, c.new AS new_cases, d.total AS total_deaths, d.new AS new_deaths
FROM span s LEFT JOIN measures c ON c.country = s.country AND c.date = s.date AND c.measure = 'cases'
LEFT JOIN measures d ON d.country = s.country AND d.date = s.date AND d.measure = 'deaths'
"""


def _repaired(daily: DataFrame, total: str, new: str) -> DataFrame:
    """``total`` and ``new`` on every day from the first to the last report of ``total``."""
    reported = daily.where(F.col("date").isNotNull() & (F.col(total) >= 0)).groupBy("country", "date").agg(F.max(total).alias("t"))
    by_date = Window.partitionBy("country").orderBy("date")
    corrected = reported.withColumn("t", F.min("t").over(by_date.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    first = F.coalesce(F.date_add(F.lag("date").over(by_date), 1), F.col("date"))
    growth = F.col("t") - F.coalesce(F.lag("t").over(by_date), F.lit(0.0))
    steps = corrected.select("country", "date", "t", growth.alias("growth"), F.sequence(first, F.col("date")).alias("days"))
    days = steps.select(
        "country", F.posexplode("days").alias("i", "day"), "t", "growth", F.size("days").alias("n")
    )
    left = (F.col("n") - F.col("i") - 1) / F.col("n")
    return days.select(
        "country", F.col("day").alias("date"), (F.col("t") - F.col("growth") * left).alias(total), (F.col("growth") / F.col("n")).alias(new)
    )


def repair_daily_series(daily: DataFrame) -> DataFrame:
    """An unbroken daily series of cases and deaths per location, made from its cumulative totals.

    Growth between two reports is spread evenly over the days between them. A total that is
    later corrected downwards is lowered to what still holds, so no day is negative and the
    last total is the one reported. A measure is null outside its own first and last report.
    """
    cases = _repaired(daily, "total_cases", "new_cases")
    deaths = _repaired(daily, "total_deaths", "new_deaths")
    found = cases.join(deaths, ["country", "date"], "full")
    # The two measures can leave days between them that neither covers.
    span = found.groupBy("country").agg(F.sequence(F.min("date"), F.max("date")).alias("days"))
    calendar = span.select("country", F.explode("days").alias("date"))
    return calendar.join(found, ["country", "date"], "left").select(
        "country", "date", "total_cases", "new_cases", "total_deaths", "new_deaths"
    )


def forecast_new_cases(daily: DataFrame, days: int = 14, memory: int = 28) -> DataFrame:
    """Expected new cases of each location on the ``days`` after its last report, beside a naive forecast.

    ``naive`` is the mean of the last seven calendar days. ``forecast`` carries on from the
    same level, follows the growth of the last two weeks for one more, and gives every weekday its
    usual share, learnt from the last ``memory`` days and drawn towards an even one where
    there are few reports. Negative corrections lower the
    level but never the forecast below 0.
    """
    known = daily.where("date is not null and new_cases is not null").select("country", "date", "new_cases")
    last = known.groupBy("country").agg(F.max("date").alias("last"))
    recent = known.join(last, "country").withColumn("age", F.datediff("last", "date")).where(F.col("age") < memory)
    weekday = F.weekday("date")
    levels = recent.groupBy("country", "last").agg(
        F.avg(F.when(F.col("age") < 7, F.col("new_cases"))).alias("naive"),
        F.avg(F.when((F.col("age") >= 7) & (F.col("age") < 14), F.col("new_cases"))).alias("previous"),
        F.avg(F.greatest("new_cases", F.lit(0.0))).alias("usual"),
    )
    shares = recent.groupBy("country", weekday.alias("weekday")).agg(
        F.sum(F.greatest("new_cases", F.lit(0.0))).alias("on_day"), F.count("*").alias("n")
    )
    ahead = levels.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(days))))
    ahead = ahead.withColumn("date", F.date_add("last", F.col("step"))).withColumn("weekday", weekday)
    rows = ahead.join(shares, ["country", "weekday"], "left")
    growth = F.least(F.greatest(F.coalesce(F.try_divide("naive", "previous"), F.lit(1.0)), F.lit(WEEKLY_GROWTH[0])), F.lit(WEEKLY_GROWTH[1]))
    trend = F.pow(growth, F.least(F.col("step"), F.lit(7)) / 7)
    share = (F.coalesce("on_day", F.lit(0.0)) + F.lit(EVEN_REPORTS) * F.col("usual")) / (F.coalesce("n", F.lit(0)) + F.lit(EVEN_REPORTS))
    share = F.coalesce(F.try_divide(share, F.col("usual")), F.lit(1.0))
    forecast = F.greatest(F.col("naive") * trend * share, F.lit(0.0))
    return rows.select("country", "date", forecast.alias("forecast"), "naive")
