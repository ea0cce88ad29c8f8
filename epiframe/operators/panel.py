"""The country panel and the regional rankings built on it.

The panel pairs every cleaned daily row of a country with every yearly
economic row of the same country. Rankings then aggregate it per country and
per region. Every aggregate runs as a partial (map-side) aggregate followed
by a final one, so a country or region holding a large share of the rows
costs no more than a small one; only the per-region results, one row per
region, are ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import day_index
from epiframe.operators.regions import with_region

CASE_METRICS = ["total_cases", "new_cases", "total_cases_per_million", "new_cases_per_million"]
PANEL_COLUMNS = [
    "region",
    "country",
    "date",
    *CASE_METRICS,
    "year",
    "current_prices_gdp",
    "gdp_per_capita",
]


def ranked(df: DataFrame, value: str = "value", ascending: bool = True, key: str = "region") -> DataFrame:
    """Add ``rank`` from 1, ordering by ``value`` (nulls last), ties by ``key``.

    The input is one row per region, so the single ordered window it needs is
    a few rows wide.
    """
    order = F.col(value).asc_nulls_last() if ascending else F.col(value).desc_nulls_last()
    return df.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col(key).asc())))


def clean_cases(daily: DataFrame) -> DataFrame:
    """Date, country and the four case metrics; missing metrics become 0, dateless rows go."""
    return daily.where(F.col("date").isNotNull()).select(
        "country", "date", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in CASE_METRICS]
    )


def join_cases_regions(cases: DataFrame, region_dict: DataFrame) -> DataFrame:
    """Cleaned daily rows with their region; countries no region lists drop out."""
    return with_region(cases, region_dict).select("region", "country", "date", *CASE_METRICS)


def join_econ_regions(economics: DataFrame, region_dict: DataFrame) -> DataFrame:
    """Yearly economic rows with their region; names no region lists drop out."""
    econ = economics.select(
        "year",
        F.col("name").alias("country"),
        F.col("gdp_current_prices").alias("current_prices_gdp"),
        F.col("gdp_per_cap_current_prices").alias("gdp_per_capita"),
    )
    return with_region(econ, region_dict).select(
        "year", "region", "country", "current_prices_gdp", "gdp_per_capita"
    )


def join_cases_econ(cases_regions: DataFrame, econ_regions: DataFrame) -> DataFrame:
    """The panel: each regional daily row once per economic row of its country."""
    econ = econ_regions.select("country", "year", "current_prices_gdp", "gdp_per_capita")
    return cases_regions.join(econ, "country").select(*PANEL_COLUMNS)


def covered_cases(cases_regions: DataFrame, econ_regions: DataFrame) -> DataFrame:
    """The regional daily rows of countries with economic rows, each once.

    Maxima and distinct values are the same here as over the panel, which repeats every
    daily row for each economic year.
    """
    return cases_regions.join(econ_regions.select("country"), "country", "left_semi")


def region_population(panel: DataFrame) -> DataFrame:
    """Each region's population in millions, inferred from cases and cases per million.

    Per country the largest ``total_cases / total_cases_per_million`` over rows
    with a non-zero divisor; per region the sum, null when no country contributes.
    """
    per_country = panel.groupBy("region", "country").agg(
        F.max(F.try_divide("total_cases", "total_cases_per_million")).alias("population")
    )
    return per_country.groupBy("region").agg(F.sum("population").alias("population"))


_OPS = {"avg": F.avg, "max": F.max, "sum": F.sum}


def rank_by_metric(panel: DataFrame, metric: str = "new_cases", op: str = "avg") -> DataFrame:
    """One aggregate of ``metric`` per region over all panel rows, highest first."""
    if op not in _OPS:
        raise ValueError(f"op must be one of {sorted(_OPS)}, not {op!r}")
    agg = panel.groupBy("region").agg(_OPS[op](F.col(metric)).cast("double").alias("value"))
    return ranked(agg, ascending=False)


def rank_latest(cases_regions: DataFrame, metric: str = "total_cases") -> DataFrame:
    """The metric of every regional daily row on the latest date present."""
    latest = cases_regions.agg(F.max("date")).scalar()
    return cases_regions.where(F.col("date") == latest).select(
        "region", "country", F.col(metric).alias("value")
    )


def _rounded_distinct(panel: DataFrame, metric: str) -> DataFrame:
    """Distinct (region, date, country, whole-number metric), without nulls and zeros."""
    return (
        panel.select("region", "date", "country", F.round(F.col(metric), 0).alias("v"))
        .distinct()
        .where(F.col("v").isNotNull() & (F.col("v") != 0))
    )


def rank_sum_of_avg(panel: DataFrame, metric: str = "new_cases") -> DataFrame:
    """Per region, the sum of each country's mean rounded non-zero daily value; lowest first."""
    per_country = _rounded_distinct(panel, metric).groupBy("region", "country").agg(F.avg("v").alias("v"))
    return ranked(per_country.groupBy("region").agg(F.sum("v").alias("value")))


def rank_sum_of_max(panel: DataFrame, metric: str = "total_cases") -> DataFrame:
    """Per region, the sum of each country's numeric maximum of the metric; lowest first."""
    per_country = panel.groupBy("region", "country").agg(F.max(metric).alias("v"))
    return ranked(per_country.groupBy("region").agg(F.sum("v").cast("double").alias("value")))


def _per_population(values: DataFrame, panel: DataFrame) -> DataFrame:
    pop = region_population(panel)
    return values.join(pop, "region", "left").select(
        "region", F.try_divide(F.col("value"), F.col("population")).alias("value")
    )


def rank_avg_per_million(panel: DataFrame, metric: str = "new_cases") -> DataFrame:
    """``rank_sum_of_avg`` divided by the region's inferred population (millions)."""
    sums = rank_sum_of_avg(panel, metric).drop("rank")
    return ranked(_per_population(sums, panel))


def rank_max_per_million(panel: DataFrame, metric: str = "total_cases") -> DataFrame:
    """Per region, the sum of country maxima of the rounded metric over the inferred population."""
    per_country = _rounded_distinct(panel, metric).groupBy("region", "country").agg(F.max("v").alias("v"))
    sums = per_country.groupBy("region").agg(F.sum("v").alias("value"))
    return ranked(_per_population(sums, panel))


def gdp_change(
    panel: DataFrame,
    metric: str = "current_prices_gdp",
    base: str = "later",
    earlier_year: int = 2019,
    later_year: int = 2020,
) -> DataFrame:
    """Per region, the percentage change of the summed metric between two years.

    Sums run over the panel rows it is given, so a country weighs by its
    number of daily rows. ``base='later'`` divides by the later year's sum,
    ``'earlier'`` by the earlier one's. Both sums come from one pass.
    """
    if base not in ("later", "earlier"):
        raise ValueError("base must be 'later' or 'earlier'")
    m = F.col(metric)
    sums = (
        panel.where(m.isNotNull() & F.col("year").isin(earlier_year, later_year))
        .groupBy("region")
        .agg(
            F.sum(F.when(F.col("year") == earlier_year, m)).alias("s0"),
            F.sum(F.when(F.col("year") == later_year, m)).alias("s1"),
        )
        .where(F.col("s0").isNotNull() & F.col("s1").isNotNull())
    )
    divisor = F.col("s1") if base == "later" else F.col("s0")
    delta = sums.select(
        "region", (F.try_divide(F.col("s1") - F.col("s0"), divisor) * F.lit(100.0)).alias("delta_gdp")
    )
    return ranked(delta, value="delta_gdp", ascending=False)


def normalized_daily_metric(
    cases_regions: DataFrame, stats: DataFrame, metric: str = "new_cases", k: float = 1_000_000
) -> DataFrame:
    """Per region and date, the sum of ``metric / (population / k)``, rounded to 2 places.

    Rows whose country has no population, or population 0, contribute nothing.
    """
    pop = stats.select("country", "population")
    rows = cases_regions.join(pop, "country", "left")
    scaled = F.try_divide(F.col(metric), F.try_divide(F.col("population"), F.lit(float(k))))
    return rows.groupBy("region", "date").agg(F.round(F.sum(scaled), 2).alias("value"))


def region_series(
    cases_regions: DataFrame,
    panel: DataFrame | None = None,
    metric: str = "new_cases",
    cutoff: str = "2020-11-20",
    per_population: bool = False,
) -> DataFrame:
    """Chart data: per region and date before ``cutoff``, the summed metric and a day index.

    With ``per_population`` the sum is divided by the region's population
    inferred from ``panel``.
    """
    series = (
        cases_regions.where(F.col("date") < F.lit(cutoff).cast("date"))
        .groupBy("region", "date")
        .agg(F.sum(metric).alias("value"))
    )
    if per_population:
        if panel is None:
            raise ValueError("per_population needs the panel to infer populations")
        series = series.join(region_population(panel), "region", "left").withColumn(
            "value", F.try_divide(F.col("value"), F.col("population"))
        )
    return series.select("region", "date", day_index("date").alias("day_index"), "value")


def metric_histogram(cases: DataFrame, column: str = "new_cases_per_million", bins: int = 10) -> DataFrame:
    """Chart data: counts of a column's values in equal-width bins from minimum to maximum.

    The bounds come from one aggregate evaluated as a scalar subquery, the
    counts from one grouped pass, and the bin list is generated from the
    bounds, so empty bins appear with a count of 0.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = cases.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    n = F.when(lo == hi, F.lit(1)).otherwise(F.lit(bins))
    width = (hi - lo) / n
    bin_of = F.when(lo == hi, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("count"))
    n_here = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))
    edges = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), n_here)).alias("bin"),
        "lo",
        ((F.col("hi") - F.col("lo")) / n_here).alias("w"),
    )
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def region_histogram(
    cases_regions: DataFrame, column: str = "new_cases_per_million", bins: int = 10
) -> DataFrame:
    """Chart data per region: counts of a column's values in equal-width bins from the region's minimum to maximum.

    The same binning as :func:`metric_histogram`, with bounds per region. The
    bounds are one row per region, joined to the values; counts are a partial
    aggregate on (region, bin), so a region holding most rows is no hot spot.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = cases_regions.select("region", F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.groupBy("region").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    n = F.when(lo == hi, F.lit(1)).otherwise(F.lit(bins))
    width = (hi - lo) / n
    bin_of = F.when(lo == hi, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))
    )
    counts = values.join(bounds, "region").groupBy("region", bin_of.alias("bin")).agg(F.count("*").alias("count"))
    edges = bounds.select("region", F.explode(F.sequence(F.lit(1), n)).alias("bin"), "lo", width.alias("w"))
    return edges.join(counts, ["region", "bin"], "left").select(
        "region",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def with_day_index(cases: DataFrame) -> DataFrame:
    """Each cleaned daily row with the number of days since 1 January 2020."""
    return cases.select("country", "date", day_index("date").alias("day_index"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson's r over the rows of a group; null for a constant column or one row."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


PROFILE_INDICATORS = [
    "population_density",
    "median_age",
    "aged_65_older",
    "extreme_poverty",
    "gdp_per_capita",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
]


def region_profile(
    stats: DataFrame,
    daily: DataFrame,
    economics: DataFrame,
    current_snapshots: DataFrame,
    region_dict: DataFrame,
    year: int = 2020,
) -> DataFrame:
    """Roll countries up into one profile per region.

    Sums population, GDP (US dollars, billions, of ``year``), the largest
    cumulative cases and deaths of each country and the recoveries of its
    newest snapshot; averages the indicators; lists the members in order.
    ``real_gdp_per_capita`` is the summed GDP over the summed population.
    Every input is first reduced to one row per country, so the final
    grouping sees a few hundred rows however large the feeds are.
    """
    totals = daily.groupBy("country").agg(
        F.max("total_cases").alias("total_cases"), F.max("total_deaths").alias("deaths")
    )
    gdp = (
        economics.where(F.col("year") == year)
        .groupBy(F.col("name").alias("country"))
        .agg(F.avg("gdp_current_prices_usd").alias("gdp"))
    )
    # A country that two feeds deliver counts once, with its newest snapshot.
    recovered = current_snapshots.groupBy("country").agg(F.max(F.struct("updated", "recovered"))["recovered"].alias("recoveries"))
    countries = with_region(stats, region_dict)
    rows = (
        countries.join(totals, "country", "left")
        .join(gdp, "country", "left")
        .join(recovered, "country", "left")
    )
    profile = rows.groupBy("region").agg(
        F.sort_array(F.collect_list("country")).alias("countries"),
        F.sum("population").alias("population"),
        F.sum("gdp").alias("gdp"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("deaths").alias("deaths"),
        F.sum("recoveries").alias("recoveries"),
        *[F.avg(c).alias(f"avg_{c}") for c in PROFILE_INDICATORS],
    )
    return profile.withColumn(
        "real_gdp_per_capita", F.try_divide(F.col("gdp") * F.lit(1e9), F.col("population"))
    )
