"""Reports: several results of one question stacked into one long table.

Each report only composes the operators; its sections are unioned, so one
action computes them all and Spark reuses the shared scans and exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators import geo, peaks, snapshots, volume


def region_ranking_report(country_panel: DataFrame, earlier_year: int = 2019, later_year: int = 2020) -> DataFrame:
    """The eight regional rankings of infections and GDP change.

    Each ranking is the one its operator in ``epiframe.operators.panel``
    computes, but the work is shared: one grouped pass per country gives all
    maxima, the inferred population and both years' GDP sums, and one
    distinct pass per averaged metric gives the country means. Every ranking
    is then a few rows per region, so the panel is read three times instead
    of once per ranking. The per-region results are joined into one wide row
    per region and unpivoted, so each is consumed once and column pruning
    cannot split a shared aggregate into one copy per ranking.
    """
    year = F.col("year")

    def nonzero(c):
        return F.when(c != 0, c)

    def year_sum(metric: str, y: int):
        return F.sum(F.when((year == y) & F.col(metric).isNotNull(), F.col(metric)))

    per_country = country_panel.groupBy("region", "country").agg(
        F.max("total_cases").alias("max_total"),
        F.max("total_cases_per_million").alias("max_total_pm"),
        F.max(F.try_divide("total_cases", "total_cases_per_million")).alias("population"),
        F.max(nonzero(F.round("total_cases", 0))).alias("max_rounded_total"),
        *[
            year_sum(m, y).alias(f"{m}_{y}")
            for m in ("current_prices_gdp", "gdp_per_capita")
            for y in (earlier_year, later_year)
        ],
    )
    per_region = per_country.groupBy("region").agg(
        F.sum("max_total").cast("double").alias("max_total"),
        F.sum("max_total_pm").cast("double").alias("max_total_pm"),
        F.sum("population").alias("population"),
        F.sum("max_rounded_total").alias("max_rounded_total"),
        *[
            F.sum(f"{m}_{y}").alias(f"{m}_{y}")
            for m in ("current_prices_gdp", "gdp_per_capita")
            for y in (earlier_year, later_year)
        ],
    )

    def sum_of_means(metric: str) -> DataFrame:
        rounded = (
            country_panel.select("region", "date", "country", F.round(F.col(metric), 0).alias("v"))
            .distinct()
            .where(F.col("v").isNotNull() & (F.col("v") != 0))
        )
        means = rounded.groupBy("region", "country").agg(F.avg("v").alias("v"))
        return means.groupBy("region").agg(F.sum("v").alias("value"))

    def per_million(values: DataFrame) -> DataFrame:
        return values.join(per_region.select("region", "population"), "region", "left").select(
            "region", F.try_divide(F.col("value"), F.col("population")).alias("value")
        )

    def change(metric: str) -> DataFrame:
        s0, s1 = F.col(f"{metric}_{earlier_year}"), F.col(f"{metric}_{later_year}")
        return per_region.where(s0.isNotNull() & s1.isNotNull()).select(
            "region", (F.try_divide(s1 - s0, s1) * F.lit(100.0)).alias("value")
        )

    wide = per_region.join(sum_of_means("new_cases").withColumnRenamed("value", "avg_new"), "region", "left").join(
        sum_of_means("new_cases_per_million").withColumnRenamed("value", "avg_new_pm"), "region", "left"
    )
    population = F.col("population")

    def change(metric: str):
        s0, s1 = F.col(f"{metric}_{earlier_year}"), F.col(f"{metric}_{later_year}")
        return s0.isNotNull() & s1.isNotNull(), F.try_divide(s1 - s0, s1) * F.lit(100.0)

    has_avg = F.col("avg_new").isNotNull()
    rankings = [
        ("avg_new_cases", has_avg, F.col("avg_new"), True),
        ("avg_new_cases_per_million", F.col("avg_new_pm").isNotNull(), F.col("avg_new_pm"), True),
        ("new_cases_per_million", has_avg, F.try_divide(F.col("avg_new"), population), True),
        ("total_cases", F.lit(True), F.col("max_total"), True),
        ("total_cases_per_million", F.lit(True), F.col("max_total_pm"), True),
        (
            "total_cases_per_million_by_population",
            F.col("max_rounded_total").isNotNull(),
            F.try_divide(F.col("max_rounded_total"), population),
            True,
        ),
        ("gdp_change", *change("current_prices_gdp"), False),
        ("gdp_per_capita_change", *change("gdp_per_capita"), False),
    ]
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("output"),
                    keep.alias("keep"),
                    value.cast("double").alias("value"),
                    F.lit(ascending).alias("ascending"),
                )
                for name, keep, value, ascending in rankings
            ]
        )
    )
    long = wide.select("region", entries.alias("e")).select("e.output", "region", "e.keep", "e.value", "e.ascending")
    kept = long.where(F.col("keep"))
    ascending_value = F.when(F.col("ascending"), F.col("value"))
    descending_value = F.when(~F.col("ascending"), F.col("value"))
    order = Window.partitionBy("output").orderBy(
        ascending_value.asc_nulls_last(), descending_value.desc_nulls_last(), F.col("region").asc()
    )
    return kept.select("output", "region", "value", F.row_number().over(order).alias("rank"))


def border_report(rates: DataFrame, edges: DataFrame, lists: DataFrame, k: int = 5) -> DataFrame:
    """The six top-k lists about infection rates across land borders."""
    pairs = geo.rates_with_borders(rates, edges)
    deltas = geo.border_rate_deltas(pairs, rates)
    value_type = "decimal(6,3)"
    parts = [
        geo.top_border_discrepancies(deltas, k).select(
            F.lit("discrepancies").alias("list"), "rank", "country", "border_country",
            F.col("delta").cast(value_type).alias("value"),
        ),
        _rate_list("landlocked", geo.top_landlocked(rates, lists, k), value_type),
        _rate_list("waterlocked", geo.top_waterlocked(geo.waterlocked_countries(rates, edges), k), value_type),
    ]
    tiers = geo.top_by_development_tier(rates, lists, k)
    parts.append(
        tiers.select(
            F.col("tier").alias("list"), "rank", "country", F.lit(None).cast("string").alias("border_country"),
            F.col("rate").cast(value_type).alias("value"),
        )
    )
    return _stack(parts)


def _rate_list(name: str, top: DataFrame, value_type: str) -> DataFrame:
    return top.select(
        F.lit(name).alias("list"), "rank", "country", F.lit(None).cast("string").alias("border_country"),
        F.col("rate").cast(value_type).alias("value"),
    )


def discussion_trend_report(per_day: DataFrame, case_records: DataFrame) -> DataFrame:
    """Daily tweets, the four trend lines and daily young-age case counts."""
    daily = per_day.select(
        F.lit("tweets_per_day").alias("section"), F.date_format("date", "yyyy-MM-dd").alias("label"),
        F.col("tweets").alias("count"), F.lit(None).cast("string").alias("trend"),
    )
    trend = volume.discussion_trend(per_day).select(
        F.lit("trend").alias("section"), F.col("baseline").alias("label"),
        F.col("baseline_value").alias("count"), "trend",
    )
    cases = volume.cases_per_day(volume.filter_age_groups(case_records)).select(
        F.lit("cases_per_day").alias("section"), F.date_format("date", "yyyy-MM-dd").alias("label"),
        F.col("cases").alias("count"), F.lit(None).cast("string").alias("trend"),
    )
    return _stack([daily, trend, cases])


def peak_discussion_report(log: DataFrame) -> DataFrame:
    """Busiest months, busiest days and the hours of the busiest day, ranked within each section.

    Months are summed from the per-day counts the day section uses, so the
    log's grouped count is computed once for both.
    """
    per_day = volume.daily_counts(log)
    months = (
        per_day.groupBy(F.date_format("date", "MM").alias("label"))
        .agg(F.sum("tweets").alias("tweets"))
        .select(F.lit("month").alias("section"), "label", "tweets")
    )
    days = per_day.select(F.lit("day").alias("section"), F.date_format("date", "yyyy-MM-dd").alias("label"), "tweets")
    hours = volume.peak_day_by_hour(log, volume.peak_day(per_day)).select(
        F.lit("hour").alias("section"), F.col("hour").alias("label"), "tweets"
    )
    w = Window.partitionBy("section").orderBy(F.col("tweets").desc(), F.col("label").asc_nulls_last())
    return _stack([months, days, hours]).select(
        "section", "label", F.row_number().over(w).alias("rank"), "tweets"
    )


def rising_rates_report(changes: DataFrame, region_dict: DataFrame) -> DataFrame:
    """Rate change per region, the share of countries rising, and the six extremes."""
    none = F.lit(None).cast("string")
    per_region = snapshots.region_rate_change(changes, region_dict).select(
        F.lit("region_change").alias("section"), none.alias("label"), "region", none.alias("country"),
        F.col("change").alias("value"),
    )
    share = snapshots.rising_share(changes).select(
        F.lit("rising_share").alias("section"), none.alias("label"), none.alias("region"), none.alias("country"),
        F.col("share").alias("value"),
    )
    extremes = snapshots.rate_change_extremes(changes, region_dict).select(
        F.lit("extreme").alias("section"), F.concat_ws("_", "measure", "extreme").alias("label"),
        "region", "country", "value",
    )
    return _stack([per_region, share, extremes])


def first_peak_table(country_panel: DataFrame, year: int = 2020) -> DataFrame:
    """The distinct panel rows of ``year`` that the first-peak report materialises."""
    return (
        country_panel.where(F.col("year") == year)
        .select("region", "country", "date", "new_cases", "new_cases_per_million", "gdp_per_capita")
        .distinct()
    )


def first_peak_report(materialised: DataFrame, country_panel: DataFrame) -> DataFrame:
    """Per region, the GDP-to-peak correlation beside the mean days to the first major peak.

    ``materialised`` holds the distinct rows of the 2020 panel (as written by
    the bucketed table); the correlation reads it, and the days-to-peak side
    reads the whole panel.
    """
    with_gdp = (
        materialised.where(F.col("gdp_per_capita").isNotNull())
        .select("region", "country", "date", "new_cases_per_million", "gdp_per_capita")
        .distinct()
    )
    r = peaks.region_gdp_peak_correlation(peaks.peak_gdp_from_rows(with_gdp)).select("region", "r")
    days = peaks.region_days_to_peak(country_panel).select("region", "mean_days")
    return r.join(days, "region", "full_outer").select("region", "r", "mean_days")


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
