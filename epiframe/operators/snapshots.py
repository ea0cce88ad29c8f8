"""Live country snapshots: current state, regional totals and day-over-day rate changes.

Snapshots are cumulative, so a country must count once, with its newest
row. "Newest" is a plain ``max`` of a struct led by ``updated`` (then
``cases``, then every other column, so the choice is deterministic). That is
an ordinary partial-plus-final aggregate: a country sending a third of all
rows is reduced map-side before anything is shuffled, and the result has
one row per country whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import percent, utc_date_of_millis
from epiframe.operators.regions import with_region

COUNTS = ["cases", "todayCases", "deaths", "todayDeaths", "recovered", "todayRecovered"]
TOTAL_COLUMNS = [
    "region",
    "total_cases",
    "today_cases",
    "cases_pct",
    "total_deaths",
    "today_deaths",
    "deaths_pct",
    "total_recovered",
    "today_recovered",
    "recovered_pct",
]
MEASURES = {
    "infection": ("todayCases", "casesPerOneMillion"),
    "fatality": ("todayDeaths", "deathsPerOneMillion"),
    "recovery": ("todayRecovered", "recoveredPerOneMillion"),
}


def newest_per(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per ``keys``: greatest ``updated``, then greatest ``cases``.

    Exact repeats collapse, and a stale row never wins over a newer one,
    whatever order rows arrive in.
    """
    rest = [c for c in snapshots.columns if c not in keys and c not in ("updated", "cases")]
    order = F.struct("updated", "cases", *rest)
    return snapshots.groupBy(*keys).agg(F.max(order).alias("s")).select(
        *keys, *[F.col(f"s.{c}").alias(c) for c in ["updated", "cases", *rest]]
    )


def union_region_feeds(snapshots: DataFrame) -> DataFrame:
    """The current table: the newest row of each (feed, country), labelled by its feed."""
    cols = ["feed", "country", "updated", *COUNTS]
    current = newest_per(snapshots.select(*cols), ["feed", "country"])
    return current.select(F.col("feed").alias("region"), "country", "updated", *COUNTS)


def region_totals(current: DataFrame) -> DataFrame:
    """Per region, totals and today's counts, with today's share of the total in percent."""
    agg = current.groupBy("region").agg(
        F.sum("cases").alias("total_cases"),
        F.sum("todayCases").alias("today_cases"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("todayDeaths").alias("today_deaths"),
        F.sum("recovered").alias("total_recovered"),
        F.sum("todayRecovered").alias("today_recovered"),
    )
    out = agg.select(
        "region",
        "total_cases",
        "today_cases",
        percent("today_cases", "total_cases").alias("cases_pct"),
        "total_deaths",
        "today_deaths",
        percent("today_deaths", "total_deaths").alias("deaths_pct"),
        "total_recovered",
        "today_recovered",
        percent("today_recovered", "total_recovered").alias("recovered_pct"),
    )
    return out.orderBy(F.col("cases_pct").desc_nulls_last(), "region")


def append_total_row(totals: DataFrame) -> DataFrame:
    """The regional rows plus a ``Total`` row.

    Counts are summed; each percentage is the unweighted mean of the regional
    (rounded) percentages, averaged in decimal and rounded half to even.
    """
    def mean_pct(c: str):
        return F.bround(F.avg(F.col(c).cast("decimal(20,2)")), 2).cast("double").alias(c)

    total = totals.agg(
        F.lit("Total").alias("region"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("today_cases").alias("today_cases"),
        mean_pct("cases_pct"),
        F.sum("total_deaths").alias("total_deaths"),
        F.sum("today_deaths").alias("today_deaths"),
        mean_pct("deaths_pct"),
        F.sum("total_recovered").alias("total_recovered"),
        F.sum("today_recovered").alias("today_recovered"),
        mean_pct("recovered_pct"),
    )
    return totals.select(*TOTAL_COLUMNS).unionByName(total)


def live_totals_report(snapshots: DataFrame) -> DataFrame:
    """One refresh of the live table: regional totals, a Total row and the time of the data."""
    current = union_region_feeds(snapshots)
    as_of = F.timestamp_millis(current.agg(F.max("updated")).scalar())
    return append_total_row(region_totals(current)).withColumn("as_of", as_of)


def snapshot_rate_change(snapshots: DataFrame, today: str | None = None) -> DataFrame:
    """Per country, the change in daily infection, fatality and recovery rates since yesterday.

    ``today`` defaults to the UTC date of the newest ``updated``. A country's
    row for a day is its newest snapshot within that UTC date; countries need
    both days. ``change = (t.new / t.population * 1e6 - y.new / y.population * 1e6)
    / y.per_million * 100``, null on a zero or null divisor; ``*_rounded`` is it
    rounded half to even at 2 places.
    """
    day = utc_date_of_millis("updated")
    if today is None:
        today_col = utc_date_of_millis(snapshots.agg(F.max("updated")).scalar())
    else:
        today_col = F.lit(today).cast("date")
    needed = ["country", "updated", "cases", "population"] + [c for pair in MEASURES.values() for c in pair]
    # The two days as a range of ``updated``: with a given ``today`` it folds to
    # constants that the Parquet scan uses to skip older snapshots.
    start_ms = F.unix_date(F.date_sub(today_col, 1)).cast("long") * F.lit(86_400_000)
    end_ms = (F.unix_date(today_col).cast("long") + F.lit(1)) * F.lit(86_400_000)
    rows = (
        snapshots.where((F.col("updated") >= start_ms) & (F.col("updated") < end_ms))
        .select(*needed, day.alias("day"))
    )
    fields = F.struct("updated", "cases", *[c for c in needed if c not in ("country", "updated", "cases")])
    pairs = rows.groupBy("country").agg(
        F.max(F.when(F.col("day") == today_col, fields)).alias("t"),
        F.max(F.when(F.col("day") != today_col, fields)).alias("y"),
    ).where(F.col("t").isNotNull() & F.col("y").isNotNull())

    def rate(side: str, new: str):
        return F.try_divide(F.col(f"{side}.{new}"), F.col(f"{side}.population")) * F.lit(1e6)

    out = [F.col("country")]
    for name, (new, per_million) in MEASURES.items():
        change = F.try_divide(rate("t", new) - rate("y", new), F.col(f"y.{per_million}")) * F.lit(100.0)
        out.append(change.alias(name))
    changes = pairs.select(*out)
    return changes.select(
        "country", *MEASURES, *[F.bround(F.col(m), 2).alias(f"{m}_rounded") for m in MEASURES]
    )


def region_rate_change(changes: DataFrame, region_dict: DataFrame) -> DataFrame:
    """Per region, the mean unrounded infection change of its countries, rounded half to even."""
    labelled = with_region(changes, region_dict)
    return (
        labelled.groupBy("region")
        .agg(F.bround(F.avg("infection"), 2).alias("change"))
        .orderBy(F.col("change").desc_nulls_last(), "region")
    )


def rising_share(changes: DataFrame, divisor: int | None = None) -> DataFrame:
    """The percentage of countries whose rounded infection change is above zero.

    The divisor defaults to the number of rows, countries with a null change included.
    """
    countries = F.count("*") if divisor is None else F.lit(divisor).cast("long")
    agg = changes.agg(
        F.count_if(F.col("infection_rounded") > 0).alias("rising"), countries.alias("countries")
    )
    return agg.select("rising", "countries", percent("rising", "countries").alias("share"))


def rate_change_extremes(changes: DataFrame, region_dict: DataFrame) -> DataFrame:
    """For each measure, the country with the largest and the smallest rounded change.

    Nulls sort last in both directions and ties go to the first country by name.
    """
    labelled = with_region(changes, region_dict, how="left")
    long = labelled.select(
        "country",
        "region",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(f"{m}_rounded").alias("value"))
                    for m in MEASURES
                ]
            )
        ).alias("m"),
    ).select("m.measure", "country", "region", "m.value")
    picks = []
    orders = (("largest", F.col("value").desc_nulls_last()), ("smallest", F.col("value").asc_nulls_last()))
    for extreme, order in orders:
        w = Window.partitionBy("measure").orderBy(order, F.col("country").asc())
        picks.append(
            long.withColumn("r", F.row_number().over(w))
            .where(F.col("r") == 1)
            .select("measure", F.lit(extreme).alias("extreme"), "country", "region", "value")
        )
    return picks[0].unionByName(picks[1])
