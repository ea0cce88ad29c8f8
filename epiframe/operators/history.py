"""Live snapshots over time and beside the daily feed.

A country's snapshots are cumulative and stay valid until a newer one arrives. They are
reduced to one standing per country and day first, so everything after that grows with
countries and days, not with the number of fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import utc_date_of_millis
from epiframe.operators.regions import with_region

REGION_TOTALS_HISTORY_SQL = """
WITH days AS (
  SELECT UNNEST(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DATE '1970-01-01' + CAST(floor(updated / 86400000) AS INTEGER) AS day FROM snapshots)),
standings AS (
  SELECT s.feed, s.country, d.day, arg_max(s.cases, (s.updated, s.cases, s.deaths)) AS cases,
         arg_max(s.deaths, (s.updated, s.cases, s.deaths)) AS deaths
  FROM snapshots s JOIN days d ON DATE '1970-01-01' + CAST(floor(s.updated / 86400000) AS INTEGER) <= d.day
  GROUP BY s.feed, s.country, d.day),
changes AS (
  SELECT s.feed, s.day, count(*) AS countries, sum(s.cases) AS total_cases, sum(s.cases - p.cases) AS new_cases,
         sum(s.deaths) AS total_deaths, sum(s.deaths - p.deaths) AS new_deaths
  FROM standings s LEFT JOIN standings p ON p.feed = s.feed AND p.country = s.country AND p.day = s.day - 1
  GROUP BY s.feed, s.day)
SELECT f.feed AS region, d.day, coalesce(c.countries, 0)::BIGINT AS countries, c.total_cases::BIGINT AS total_cases,
       c.new_cases::BIGINT AS new_cases, c.total_deaths::BIGINT AS total_deaths, c.new_deaths::BIGINT AS new_deaths
FROM (SELECT DISTINCT feed FROM snapshots) f CROSS JOIN days d LEFT JOIN changes c ON c.feed = f.feed AND c.day = d.day
"""

RECONCILE_LIVE_WITH_FEED_SQL = """
WITH spellings AS (
  SELECT country AS spelling, arg_max(countryInfo.iso2, (updated, cases, deaths)) FILTER (countryInfo.iso2 IS NOT NULL) AS iso2
  FROM snapshots GROUP BY country),
codes AS (
  SELECT alpha2, min(country) AS country FROM country_codes GROUP BY alpha2 HAVING count(DISTINCT country) = 1),
names AS (
  SELECT s.spelling, coalesce(f.location, c.location, s.spelling) AS country
  FROM spellings s LEFT JOIN country_feed f ON f.location = s.spelling
  LEFT JOIN (SELECT alpha2, location FROM codes JOIN country_feed ON location = codes.country) c ON c.alpha2 = s.iso2),
live AS (
  SELECT n.country, arg_max(cases, (updated, cases, deaths)) AS live_cases, arg_max(deaths, (updated, cases, deaths)) AS live_deaths
  FROM snapshots s JOIN names n ON n.spelling = s.country GROUP BY n.country),
feed AS (
  SELECT location AS country, list_max(list_transform(data, lambda d: d.total_cases)) AS feed_cases,
         list_max(list_transform(data, lambda d: d.total_deaths)) AS feed_deaths FROM country_feed),
regions AS (
  SELECT country, min(name) AS region FROM (SELECT name, UNNEST(countries) AS country FROM region_dict) GROUP BY country)
SELECT coalesce(l.country, f.country) AS country, r.region,
       CASE WHEN l.country IS NULL THEN 'feed only' WHEN f.country IS NULL THEN 'live only' ELSE 'both' END AS source,
       live_cases, feed_cases, live_cases - feed_cases AS case_gap, live_deaths, feed_deaths
FROM live l FULL JOIN feed f ON l.country = f.country LEFT JOIN regions r ON r.country = coalesce(l.country, f.country)
"""


def region_totals_history(snapshots: DataFrame) -> DataFrame:
    """Per region and UTC day, closing totals of its countries and their growth since the day before.

    A country stands at its newest snapshot up to the end of the day, so its figures carry
    over days without one and stale or repeated rows change nothing. Totals are running
    sums of the changes between standings: no row is repeated for the days it stays valid.
    ``total_*`` is null before a region's first country, ``new_*`` on its first day too.
    """
    daily = snapshots.select("feed", "country", utc_date_of_millis("updated").alias("day"), "updated", "cases", "deaths")
    standings = daily.groupBy("feed", "country", "day").agg(F.max(F.struct("updated", "cases", "deaths")).alias("s"))
    by_country = Window.partitionBy("feed", "country").orderBy("day")
    moves = standings.select("feed", "day", "s", F.lag("s").over(by_country).alias("p"))
    first = F.col("p").isNull()

    def change(measure: str):
        return F.sum(F.when(~first, F.col(f"s.{measure}") - F.col(f"p.{measure}"))).alias(f"change_{measure}")

    def start(measure: str):
        return F.sum(F.when(first, F.col(f"s.{measure}"))).alias(f"first_{measure}")

    per_day = moves.groupBy("feed", "day").agg(
        F.count_if(first).alias("joined"), *[f(m) for m in ("cases", "deaths") for f in (start, change)]
    )
    # One row per region and day from here on.
    span = F.sequence(F.min("day").over(Window.partitionBy()), F.max("day").over(Window.partitionBy()))
    calendar = per_day.select("feed", span.alias("days")).distinct().select("feed", F.explode("days").alias("day"))
    rows = calendar.join(per_day, ["feed", "day"], "left")
    so_far = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("feed").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)

    def total(measure: str):
        moved = F.coalesce(f"first_{measure}", F.lit(0)) + F.coalesce(f"change_{measure}", F.lit(0))
        return F.when(F.sum("joined").over(so_far) > 0, F.sum(moved).over(so_far))

    def new(measure: str):
        return F.when(F.sum("joined").over(earlier) > 0, F.coalesce(f"change_{measure}", F.lit(0)))

    return rows.select(
        F.col("feed").alias("region"), "day", F.coalesce(F.sum("joined").over(so_far), F.lit(0)).alias("countries"),
        total("cases").alias("total_cases"), new("cases").alias("new_cases"),
        total("deaths").alias("total_deaths"), new("deaths").alias("new_deaths"),
    )


def match_spellings(snapshots: DataFrame, country_codes: DataFrame, locations: DataFrame) -> DataFrame:
    """The ``country`` that each ``spelling`` of the snapshots stands for.

    A spelling equal to a location (column ``country`` of ``locations``) is that location;
    else the location that its newest two-letter code names, unless several countries share
    the code; else the spelling stands for itself.
    """
    code = F.col("countryInfo.iso2")
    newest = F.max(F.when(code.isNotNull(), F.struct("updated", "cases", "deaths", code.alias("iso2"))))["iso2"]
    spellings = snapshots.groupBy(F.col("country").alias("spelling")).agg(newest.alias("iso2"))
    exact = locations.select(F.col("country").alias("spelling"), F.col("country").alias("exact")).distinct()
    codes = country_codes.groupBy(F.col("alpha2").alias("iso2")).agg(
        F.min("country").alias("country"), F.max("country").alias("last")
    )
    coded = codes.where("country = last").join(locations.select("country").distinct(), "country", "left_semi")
    return spellings.join(exact, "spelling", "left").join(coded, "iso2", "left").select(
        "spelling", F.coalesce("exact", "country", "spelling").alias("country")
    )


def reconcile_live_with_feed(
    snapshots: DataFrame, country_codes: DataFrame, daily: DataFrame, locations: DataFrame, region_dict: DataFrame
) -> DataFrame:
    """Cumulative cases and deaths of each country in the live snapshots beside those of the daily feed.

    Snapshots are matched to the feed's ``locations`` by ``match_spellings``. Live figures
    are those of the newest snapshot over all spellings of a country, feed figures the
    greatest cumulative ones; either is null where the country is in one source only.
    """
    newest = F.max(F.struct("updated", "cases", "deaths"))
    per_spelling = snapshots.groupBy(F.col("country").alias("spelling")).agg(newest.alias("s"))
    names = match_spellings(snapshots, country_codes, locations)
    live = per_spelling.join(names, "spelling").groupBy("country").agg(F.max("s").alias("live"))
    totals = daily.groupBy("country").agg(
        F.max("total_cases").alias("feed_cases"), F.max("total_deaths").alias("feed_deaths")
    )
    feed = locations.select("country", F.lit(True).alias("in_feed")).distinct().join(totals, "country", "left")
    source = F.when(F.col("live").isNull(), "feed only").when(F.col("in_feed").isNull(), "live only").otherwise("both")
    return with_region(live.join(feed, "country", "full"), region_dict, how="left").select(
        "country", "region", source.alias("source"), F.col("live.cases").alias("live_cases"), "feed_cases",
        (F.col("live.cases") - F.col("feed_cases")).alias("case_gap"), F.col("live.deaths").alias("live_deaths"), "feed_deaths",
    )
