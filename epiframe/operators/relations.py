"""How the epidemic relates to discussion and to the economy.

Each measure is first reduced to one value per day, country or region, so the
correlations run over small tables whatever the size of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.statistics import pearson, student_p_value
from epiframe.operators.regions import with_region

YOUNG = ["0 - 9 Years", "10 - 19 Years", "20 - 29 Years"]

DISCUSSION_AFTER_CASES_SQL = """
WITH cal AS (
  SELECT UNNEST(generate_series(greatest(a, c), least(b, d), INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT min(cdc_report_dt) AS a, max(cdc_report_dt) AS b FROM case_records),
       (SELECT min(date) AS c, max(date) AS d FROM tweet_log)),
per_day AS (
  SELECT day, coalesce(n, 0) AS cases, coalesce(t, 0) AS tweets FROM cal
  LEFT JOIN (SELECT cdc_report_dt AS day, count(*) AS n FROM case_records
             WHERE age_group IN ('0 - 9 Years', '10 - 19 Years', '20 - 29 Years') GROUP BY 1) USING (day)
  LEFT JOIN (SELECT date AS day, count(*) AS t FROM tweet_log GROUP BY 1) USING (day)),
both_ways AS (
  SELECT *, cases - lag(cases) OVER (ORDER BY day) AS case_move, tweets - lag(tweets) OVER (ORDER BY day) AS tweet_move FROM per_day)
SELECT l.lag::INTEGER AS lag, count(b.day) AS days, corr(a.cases, b.tweets) AS r, corr(a.case_move, b.tweet_move) AS r_change
FROM (SELECT UNNEST(range(15)) AS lag) l LEFT JOIN both_ways a ON true LEFT JOIN both_ways b ON b.day = a.day + l.lag::INTEGER
GROUP BY l.lag
"""

GDP_INFECTION_POINTS_CTE = """points AS (
  SELECT r.region, f.population, list_max(list_transform(f.data, lambda d: d.total_cases)) AS infections, e.gdp
  FROM country_feed f
  JOIN (SELECT country, min(name) AS region FROM (SELECT name, UNNEST(countries) AS country FROM region_dict) GROUP BY country) r
    ON r.country = f.location
  JOIN (SELECT name, avg(DISTINCT gdp_current_prices_usd) AS gdp FROM economics WHERE year = 2020 GROUP BY name) e ON e.name = f.location
  WHERE f.population > 0 AND e.gdp IS NOT NULL AND list_max(list_transform(f.data, lambda d: d.total_cases)) IS NOT NULL)"""

BEST_HANDLED_REGIONS_SQL = """
WITH members AS (
  SELECT country, min(name) AS region FROM (SELECT name, UNNEST(countries) AS country FROM region_dict) GROUP BY country),
infected AS (
  SELECT m.region, sum(cases) * 1e6 / sum(population) AS infections_per_million
  FROM (SELECT location, population,
               list_max(list_transform(list_filter(data, lambda d: d.date <= DATE '2020-10-31'), lambda d: d.total_cases)) AS cases
        FROM country_feed) f JOIN members m ON m.country = f.location
  WHERE population > 0 AND cases IS NOT NULL GROUP BY m.region),
growth AS (
  SELECT m.region, avg((g2020 - g2019) / g2020 * 100) AS gdp_change
  FROM (SELECT name, avg(DISTINCT gdp_current_prices) FILTER (year = 2019) AS g2019,
               avg(DISTINCT gdp_current_prices) FILTER (year = 2020) AS g2020 FROM economics GROUP BY name) e
  JOIN members m ON m.country = e.name WHERE g2020 <> 0 AND g2019 IS NOT NULL GROUP BY m.region),
judged AS (
  SELECT d.name AS region, i.infections_per_million, g.gdp_change FROM (SELECT DISTINCT name FROM region_dict) d
  LEFT JOIN infected i ON i.region = d.name LEFT JOIN growth g ON g.region = d.name)
SELECT j.*, CASE WHEN infections_per_million IS NOT NULL AND gdp_change IS NOT NULL THEN
  (SELECT count(*) FROM judged o WHERE o.infections_per_million < j.infections_per_million AND o.gdp_change > j.gdp_change) END
  AS better_regions
FROM judged j
"""


def discussion_after_cases(case_records: DataFrame, tweet_log: DataFrame, max_lag: int = 14) -> DataFrame:
    """Correlation of daily young cases with the tweets of the same and each of the following days.

    Both counts cover the days that both tables span, days without rows counting 0. ``r``
    correlates the counts themselves, ``r_change`` their changes from the day before, which
    a common trend does not inflate. Null where fewer than two days or a constant side remain.
    """
    cases = case_records.where("cdc_report_dt is not null").groupBy(F.col("cdc_report_dt").alias("day")).agg(
        F.count_if(F.col("age_group").isin(YOUNG)).alias("cases")
    )
    tweets = tweet_log.where("date is not null").groupBy(F.col("date").alias("day")).agg(F.count("*").alias("tweets"))
    ends = [c.agg(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar() for c in (cases, tweets)]
    # Plain comparisons, unlike greatest() and least(), stay null where a table has no dates.
    first = F.when(ends[0]["first"] > ends[1]["first"], ends[0]["first"]).when(ends[0]["first"] <= ends[1]["first"], ends[1]["first"])
    last = F.when(ends[0]["last"] < ends[1]["last"], ends[0]["last"]).when(ends[0]["last"] >= ends[1]["last"], ends[1]["last"])
    span = case_records.sparkSession.range(1).select(first.alias("first"), last.alias("last"))
    calendar = span.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("day"))
    counted = calendar.join(cases, "day", "left").join(tweets, "day", "left").fillna(0, ["cases", "tweets"])
    by_day = Window.orderBy("day")
    daily = counted.select(
        "day", "cases", "tweets", (F.col("cases") - F.lag("cases").over(by_day)).alias("case_move"),
        (F.col("tweets") - F.lag("tweets").over(by_day)).alias("tweet_move"),
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    earlier = daily.select("cases", "case_move", "day", lags).withColumn("day", F.date_add("day", F.col("lag")))
    pairs = earlier.join(daily.select("day", "tweets", "tweet_move"), "day")
    found = pairs.groupBy("lag").agg(
        F.count("*").alias("days"), pearson("cases", "tweets").alias("r"), pearson("case_move", "tweet_move").alias("r_change")
    )
    every = case_records.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    return every.join(found, "lag", "left").fillna(0, ["days"])


def yearly_value(economics: DataFrame, column: str, year: int) -> DataFrame:
    """Mean of each country's distinct values of ``column`` in ``year``, so repeated rows count once."""
    rows = economics.where((F.col("year") == year) & F.col(column).isNotNull()).select(F.col("name").alias("country"), column)
    return rows.distinct().groupBy("country").agg(F.avg(column).alias("value"))


def gdp_infection_relationship(stats: DataFrame, daily: DataFrame, economics: DataFrame, region_dict: DataFrame) -> DataFrame:
    """Correlation between GDP and infections per head across countries and across regions, with its significance.

    ``p_value`` is the two-sided probability of ``t`` under Student's distribution with
    ``points`` - 2 degrees of freedom, ``significant`` whether it is under 0.05.
    """
    totals = daily.groupBy("country").agg(F.max("total_cases").alias("cases")).where("cases is not null")
    gdp = yearly_value(economics, "gdp_current_prices_usd", 2020).withColumnRenamed("value", "gdp")
    countries = with_region(stats.where("population > 0").select("country", "population"), region_dict)
    countries = countries.join(totals, "country").join(gdp, "country").select("region", "population", "cases", "gdp")
    regions = countries.groupBy("region").agg(*[F.sum(c).alias(c) for c in ("population", "cases", "gdp")])
    levels = countries.withColumn("level", F.lit("country")).unionByName(regions.withColumn("level", F.lit("region")))
    points = levels.select("level", F.col("gdp").alias("x"), (F.col("cases") / F.col("population")).alias("y"))
    found = points.groupBy("level").agg(F.count("*").alias("points"), pearson("x", "y").alias("r"))
    every = stats.sparkSession.sql("VALUES ('country'), ('region') AS levels(level)")
    rows = every.join(found, "level", "left").fillna(0, ["points"])
    free = F.col("points") - 2
    t = F.when(free > 0, F.col("r") * F.sqrt(F.try_divide(free, 1 - F.col("r") * F.col("r"))))
    rows = rows.withColumn("t", t).withColumn("p_value", student_p_value(F.col("t"), F.col("points") - 2))
    return rows.select("level", "points", "r", "t", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def best_handled_regions(
    stats: DataFrame, daily: DataFrame, economics: DataFrame, region_dict: DataFrame, until: str = "2020-10-31"
) -> DataFrame:
    """Infections per million up to ``until`` and mean GDP change from 2019 to 2020 of each region.

    ``better_regions`` counts the regions that did better in both; the best ones have 0.
    """
    totals = daily.where(F.col("date") <= F.lit(until).cast("date")).groupBy("country").agg(F.max("total_cases").alias("cases"))
    counted = stats.where("population > 0").select("country", "population").join(totals.where("cases is not null"), "country")
    infected = with_region(counted, region_dict).groupBy("region").agg(
        (F.sum("cases") * 1e6 / F.sum("population")).alias("infections_per_million")
    )
    before, after = (yearly_value(economics, "gdp_current_prices", y) for y in (2019, 2020))
    growth = before.withColumnRenamed("value", "old").join(after.where("value <> 0"), "country")
    growth = with_region(growth, region_dict).groupBy("region").agg(
        F.avg((F.col("value") - F.col("old")) / F.col("value") * 100).alias("gdp_change")
    )
    judged = region_dict.select(F.col("name").alias("region")).distinct().join(infected, "region", "left").join(growth, "region", "left")
    # One entry per region.
    judged = judged.withColumn("others", F.collect_list(F.struct("infections_per_million", "gdp_change")).over(Window.partitionBy()))
    better = F.size(
        F.filter(
            "others",
            lambda o: (o["infections_per_million"] < F.col("infections_per_million")) & (o["gdp_change"] > F.col("gdp_change")),
        )
    ).cast("bigint")
    known = F.col("infections_per_million").isNotNull() & F.col("gdp_change").isNotNull()
    return judged.select(
        "region", "infections_per_million", "gdp_change", F.when(known, better).alias("better_regions")
    )
