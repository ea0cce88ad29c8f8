"""First major peak of each country's series, and the regional analyses built on it.

A country's series is first reduced to one value per date by a grouped
aggregate (partial aggregation absorbs any repeats), so the ordered window
that follows holds at most one row per calendar day of a country, however
large the raw feed. The peak test itself is a handful of window frames and
one conditional ``min`` of a struct, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import day_index
from epiframe.operators.panel import pearson


def first_major_peak(
    rows: DataFrame,
    column: str = "new_cases_per_million",
    n: int = 7,
    percent: float = 10,
    floor_percent: float = 5,
    key: str = "country",
) -> DataFrame:
    """Per ``key``, the first point that stands ``percent`` above the mean of the next ``n`` points.

    The series is one value per date (the largest when a date repeats) in date
    order. ``floor = floor_percent / 100 * max(y)`` and the search starts at the
    first point above the floor. The peak is the first point from there with
    at least ``n`` later points and ``y - (sum of the next n) / n > percent / 100 * y``.
    Without one, ``peak_date`` and ``day_index`` are null and ``peak_value`` is
    the series' first value.
    """
    series = (
        rows.where(F.col("date").isNotNull())
        .groupBy(key, "date")
        .agg(F.max(F.col(column)).alias("y"))
    )
    ordered = Window.partitionBy(key).orderBy("date")
    whole = Window.partitionBy(key)
    following = ordered.rowsBetween(1, n)
    flagged = series.select(
        key,
        "date",
        "y",
        F.max("y").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("running_max"),
        F.max("y").over(whole).alias("series_max"),
        F.sum("y").over(following).alias("next_sum"),
        F.count("y").over(following).alias("next_count"),
    )
    floor = F.lit(floor_percent / 100.0) * F.col("series_max")
    is_peak = (
        (F.col("running_max") > floor)
        & (F.col("next_count") == F.lit(n))
        & (F.col("y") - F.col("next_sum") / F.lit(float(n)) > F.lit(percent / 100.0) * F.col("y"))
    )
    per_key = flagged.groupBy(key).agg(
        F.min(F.when(is_peak, F.struct("date", "y"))).alias("peak"),
        F.min_by("y", "date").alias("first_y"),
    )
    return per_key.select(
        key,
        F.col("peak.date").alias("peak_date"),
        day_index(F.col("peak.date")).alias("day_index"),
        F.coalesce(F.col("peak.y"), F.col("first_y")).alias("peak_value"),
    )


def country_peak_gdp(panel: DataFrame, year: int = 2020) -> DataFrame:
    """Per country, its first-peak height in new cases per million and its mean GDP per capita.

    Uses the distinct (region, country, date, new cases per million, GDP per
    capita) rows of the panel's ``year`` that carry a GDP value.
    """
    rows = (
        panel.where((F.col("year") == year) & F.col("gdp_per_capita").isNotNull())
        .select("region", "country", "date", "new_cases_per_million", "gdp_per_capita")
        .distinct()
    )
    return peak_gdp_from_rows(rows)


def peak_gdp_from_rows(rows: DataFrame) -> DataFrame:
    """Peak height and mean GDP per country from distinct panel rows of one year."""
    peaks = first_major_peak(rows, "new_cases_per_million", 7, 10, 5).select(
        "country", F.col("peak_value").alias("peak")
    )
    gdp = rows.groupBy("region", "country").agg(F.avg("gdp_per_capita").alias("gdp"))
    return gdp.join(peaks, "country").select("region", "country", "peak", "gdp")


def region_gdp_peak_correlation(country_peaks: DataFrame) -> DataFrame:
    """Per region, Pearson's r between countries' mean GDP and first-peak height."""
    both = F.col("gdp").isNotNull() & F.col("peak").isNotNull()
    x = F.when(both, F.col("gdp"))
    y = F.when(both, F.col("peak"))
    return country_peaks.groupBy("region").agg(
        pearson(x, y).alias("r"), F.count(F.when(both, F.lit(1))).alias("countries")
    )


def region_days_to_peak(panel: DataFrame) -> DataFrame:
    """Per region, the mean days from 1 January 2020 to its countries' first major peak in new cases.

    Countries without a peak are left out, and so are regions where none has one.
    """
    rows = panel.select("region", "country", "date", "new_cases").distinct()
    peaks = first_major_peak(rows, "new_cases", 7, 10, 5).where(F.col("peak_date").isNotNull())
    regions = rows.select("country", "region").distinct()
    return (
        peaks.join(regions, "country")
        .groupBy("region")
        .agg(F.avg("day_index").alias("mean_days"), F.count("*").alias("countries"))
    )


def grouped_correlation(
    labelled: DataFrame, x: str = "gdp_per_capita", y: str = "human_development_index"
) -> DataFrame:
    """Per region, Pearson's r of two columns over the rows where both are present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return labelled.groupBy("region").agg(
        pearson(F.when(both, F.col(x)), F.when(both, F.col(y))).alias("r"),
        F.count(F.when(both, F.lit(1))).alias("pairs"),
    )
