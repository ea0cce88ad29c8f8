"""Oracle SQL for the feed, panel and ranking jobs (see ``common_sql``)."""

from __future__ import annotations

from epiframe.operators.common_sql import (
    CASES_CTE,
    DAILY_CTE,
    PANEL_CTES,
    REGIONS_CTE,
    half_up,
)
from epiframe.sources.schemas import STATIC_ATTRIBUTES

FLATTEN_COUNTRY_STATS_SQL = (
    "SELECT location AS country, continent, " + ", ".join(STATIC_ATTRIBUTES) + " FROM country_feed"
)

FLATTEN_DAILY_STATS_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"

CLEAN_CASES_SQL = f"WITH {CASES_CTE} SELECT * FROM cases"

WITH_DAY_INDEX_SQL = f"WITH {CASES_CTE} SELECT country, date, (date - DATE '2020-01-01')::INTEGER AS day_index FROM cases"

JOIN_CASES_REGIONS_SQL = f"WITH {PANEL_CTES} SELECT * FROM cr"

JOIN_ECON_REGIONS_SQL = f"WITH {PANEL_CTES} SELECT * FROM er"

JOIN_CASES_ECON_SQL = f"WITH {PANEL_CTES} SELECT * FROM panel"

_POPULATION = """pop AS (
  SELECT region, sum(p) AS population FROM (
    SELECT region, country,
           max(CASE WHEN total_cases_per_million <> 0 THEN total_cases / total_cases_per_million END) AS p
    FROM panel GROUP BY region, country) GROUP BY region)"""

REGION_POPULATION_SQL = f"WITH {PANEL_CTES}, {_POPULATION} SELECT region, population FROM pop"

RANK_BY_METRIC_SQL = f"""WITH {PANEL_CTES},
agg AS (SELECT region, avg(new_cases) AS value FROM panel GROUP BY region)
SELECT region, value, row_number() OVER (ORDER BY value DESC NULLS LAST, region) AS rank FROM agg"""

RANK_LATEST_SQL = f"""WITH {PANEL_CTES}
SELECT region, country, total_cases AS value FROM cr WHERE date = (SELECT max(date) FROM cr)"""


def _rounded(metric: str) -> str:
    return f"""rounded AS (
  SELECT * FROM (SELECT DISTINCT region, date, country, {half_up(metric, 0)} AS v FROM panel)
  WHERE v IS NOT NULL AND v <> 0)"""


def _rank_asc(source: str) -> str:
    return f"SELECT region, value, row_number() OVER (ORDER BY value ASC NULLS LAST, region) AS rank FROM {source}"


def rank_sum_of_avg_sql(metric: str = "new_cases") -> str:
    return f"""WITH {PANEL_CTES}, {_rounded(metric)},
per_country AS (SELECT region, country, avg(v) AS v FROM rounded GROUP BY region, country),
sums AS (SELECT region, sum(v) AS value FROM per_country GROUP BY region)
{_rank_asc("sums")}"""


def rank_sum_of_max_sql(metric: str = "total_cases") -> str:
    return f"""WITH {PANEL_CTES},
per_country AS (SELECT region, country, max({metric}) AS v FROM panel GROUP BY region, country),
sums AS (SELECT region, sum(v)::DOUBLE AS value FROM per_country GROUP BY region)
{_rank_asc("sums")}"""


def rank_avg_per_million_sql(metric: str = "new_cases") -> str:
    return f"""WITH {PANEL_CTES}, {_POPULATION}, {_rounded(metric)},
per_country AS (SELECT region, country, avg(v) AS v FROM rounded GROUP BY region, country),
sums AS (SELECT region, sum(v) AS value FROM per_country GROUP BY region),
scaled AS (SELECT s.region, CASE WHEN p.population <> 0 THEN s.value / p.population END AS value
           FROM sums s LEFT JOIN pop p ON s.region = p.region)
{_rank_asc("scaled")}"""


def rank_max_per_million_sql(metric: str = "total_cases") -> str:
    return f"""WITH {PANEL_CTES}, {_POPULATION}, {_rounded(metric)},
per_country AS (SELECT region, country, max(v) AS v FROM rounded GROUP BY region, country),
sums AS (SELECT region, sum(v) AS value FROM per_country GROUP BY region),
scaled AS (SELECT s.region, CASE WHEN p.population <> 0 THEN s.value / p.population END AS value
           FROM sums s LEFT JOIN pop p ON s.region = p.region)
{_rank_asc("scaled")}"""


def gdp_change_sql(metric: str = "current_prices_gdp") -> str:
    return f"""WITH {PANEL_CTES},
sums AS (SELECT region, sum(CASE WHEN year = 2019 THEN {metric} END) AS s0,
                sum(CASE WHEN year = 2020 THEN {metric} END) AS s1
         FROM panel WHERE {metric} IS NOT NULL AND year IN (2019, 2020) GROUP BY region),
delta AS (SELECT region, CASE WHEN s1 <> 0 THEN (s1 - s0) / s1 * 100.0 END AS delta_gdp
          FROM sums WHERE s0 IS NOT NULL AND s1 IS NOT NULL)
SELECT region, delta_gdp, row_number() OVER (ORDER BY delta_gdp DESC NULLS LAST, region) AS rank FROM delta"""


RANK_SUM_OF_AVG_SQL = rank_sum_of_avg_sql()
RANK_SUM_OF_MAX_SQL = rank_sum_of_max_sql()
RANK_AVG_PER_MILLION_SQL = rank_avg_per_million_sql()
RANK_MAX_PER_MILLION_SQL = rank_max_per_million_sql()
GDP_CHANGE_SQL = gdp_change_sql()

NORMALIZED_DAILY_METRIC_SQL = f"""WITH {PANEL_CTES}
SELECT cr.region, cr.date,
       {half_up("sum(CASE WHEN f.population <> 0 THEN cr.new_cases / (f.population / 1000000.0) END)", 2)} AS value
FROM cr LEFT JOIN country_feed f ON f.location = cr.country
GROUP BY cr.region, cr.date"""

REGION_SERIES_SQL = f"""WITH {PANEL_CTES}
SELECT region, date, (date - DATE '2020-01-01')::INTEGER AS day_index, sum(new_cases) AS value
FROM cr WHERE date < DATE '2020-11-20' GROUP BY region, date"""

METRIC_HISTOGRAM_SQL = f"""WITH {CASES_CTE},
vals AS (SELECT new_cases_per_million AS v FROM cases WHERE new_cases_per_million IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 10 END AS n FROM vals),
binned AS (
  SELECT CASE WHEN b.lo = b.hi THEN 1
              ELSE least(CAST(floor((v - b.lo) / ((b.hi - b.lo) / b.n)) AS INTEGER) + 1, 10) END AS bin
  FROM vals, b),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin),
bins AS (SELECT UNNEST(range(1, b.n + 1)) AS bin, b.lo, (b.hi - b.lo) / b.n AS w FROM b WHERE b.lo IS NOT NULL)
SELECT bins.bin::INTEGER AS bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       coalesce(c, 0)::BIGINT AS count
FROM bins LEFT JOIN counts ON bins.bin = counts.bin"""

REGION_MEMBERS_SQL = f"WITH {REGIONS_CTE} SELECT region, country FROM members"

ASSIGN_REGION_SQL = f"""WITH {REGIONS_CTE}
SELECT t.id, t.place.country AS country, coalesce(r.region, 'Country Not Found') AS region
FROM tweets t LEFT JOIN regions r ON r.country = t.place.country
WHERE t.place IS NOT NULL"""

FILTER_REGION_SQL = f"""WITH {REGIONS_CTE}
SELECT location AS country, continent, population FROM country_feed
WHERE location IN (SELECT country FROM members WHERE region = 'Amber Coast')"""

WRITE_BY_COUNTRY_SQL = f"""WITH {DAILY_CTE},
per AS (SELECT country, replace(country, ' ', '_') AS folder, count(*) AS rows FROM daily GROUP BY country)
SELECT country, folder, f.format, rows FROM per, (VALUES ('tsv'), ('json')) AS f(format)"""


REGION_SERIES_PER_MILLION_SQL = f"""WITH {PANEL_CTES}, {_POPULATION}
SELECT s.region, s.date, (s.date - DATE '2020-01-01')::INTEGER AS day_index,
       CASE WHEN p.population <> 0 THEN s.value / p.population END AS value
FROM (SELECT region, date, sum(new_cases) AS value FROM cr WHERE date < DATE '2020-11-20' GROUP BY region, date) s
LEFT JOIN pop p ON p.region = s.region"""

GDP_CHANGE_UNWEIGHTED_SQL = f"""WITH {PANEL_CTES},
sums AS (SELECT region, sum(CASE WHEN year = 2019 THEN current_prices_gdp END) AS s0,
                sum(CASE WHEN year = 2020 THEN current_prices_gdp END) AS s1
         FROM er WHERE current_prices_gdp IS NOT NULL AND year IN (2019, 2020) GROUP BY region),
delta AS (SELECT region, CASE WHEN s1 <> 0 THEN (s1 - s0) / s1 * 100.0 END AS delta_gdp
          FROM sums WHERE s0 IS NOT NULL AND s1 IS NOT NULL)
SELECT region, delta_gdp, row_number() OVER (ORDER BY delta_gdp DESC NULLS LAST, region) AS rank FROM delta"""

_PROFILE_INDICATORS = [
    "population_density",
    "median_age",
    "aged_65_older",
    "extreme_poverty",
    "gdp_per_capita",
    "hospital_beds_per_thousand",
    "life_expectancy",
    "human_development_index",
]

REGION_PROFILE_SQL = f"""WITH {REGIONS_CTE},
totals AS (SELECT location AS country, max(d.total_cases) AS total_cases, max(d.total_deaths) AS deaths
           FROM country_feed, UNNEST(data) AS u(d) GROUP BY location),
gdp AS (SELECT name AS country, avg(gdp_current_prices_usd) AS gdp FROM economics WHERE year = 2020 GROUP BY name),
current AS (
  SELECT country, updated, recovered FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feed, country
      ORDER BY updated DESC NULLS LAST, cases DESC NULLS LAST, todayCases DESC NULLS LAST, deaths DESC NULLS LAST,
               todayDeaths DESC NULLS LAST, recovered DESC NULLS LAST, todayRecovered DESC NULLS LAST) AS rn
    FROM snapshots) WHERE rn = 1),
recovered AS (
  SELECT country, recovered AS recoveries FROM current
  QUALIFY row_number() OVER (PARTITION BY country ORDER BY updated DESC NULLS LAST, recovered DESC NULLS LAST) = 1
),
profile AS (
  SELECT r.region, list_sort(list(f.location)) AS countries, sum(f.population) AS population, sum(g.gdp) AS gdp,
         sum(t.total_cases) AS total_cases, sum(t.deaths) AS deaths, sum(rc.recoveries)::BIGINT AS recoveries,
         {", ".join(f"avg(f.{c}) AS avg_{c}" for c in _PROFILE_INDICATORS)}
  FROM country_feed f JOIN regions r ON r.country = f.location
  LEFT JOIN totals t ON t.country = f.location
  LEFT JOIN gdp g ON g.country = f.location
  LEFT JOIN recovered rc ON rc.country = f.location
  GROUP BY r.region)
SELECT *, CASE WHEN population <> 0 THEN gdp * 1e9 / population END AS real_gdp_per_capita FROM profile"""

_TYPED_DOUBLES = [a for a in STATIC_ATTRIBUTES if a != "population"]

COUNTRY_RECORDS_SQL = f"""WITH totals AS (
  SELECT location AS country, max(d.total_cases) AS total_cases, max(d.total_deaths) AS deaths
  FROM country_feed, UNNEST(data) AS u(d) GROUP BY location)
SELECT f.location AS name, f.continent, TRY_CAST(trunc(f.population) AS BIGINT) AS population,
       TRY_CAST(trunc(t.total_cases) AS BIGINT) AS total_cases, TRY_CAST(trunc(t.deaths) AS BIGINT) AS deaths,
       {", ".join(f"f.{a}" for a in _TYPED_DOUBLES)}
FROM country_feed f LEFT JOIN totals t ON t.country = f.location"""

REGION_HISTOGRAM_SQL = f"""WITH {PANEL_CTES},
vals AS (SELECT region, new_cases_per_million AS v FROM cr WHERE new_cases_per_million IS NOT NULL),
b AS (SELECT region, min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 10 END AS n
      FROM vals GROUP BY region),
binned AS (
  SELECT vals.region,
         CASE WHEN b.lo = b.hi THEN 1
              ELSE least(CAST(floor((v - b.lo) / ((b.hi - b.lo) / b.n)) AS INTEGER) + 1, 10) END AS bin
  FROM vals JOIN b ON b.region = vals.region),
counts AS (SELECT region, bin, count(*) AS c FROM binned GROUP BY region, bin),
bins AS (SELECT region, UNNEST(range(1, n + 1)) AS bin, lo, (hi - lo) / n AS w FROM b)
SELECT bins.region, bins.bin::INTEGER AS bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       coalesce(c, 0)::BIGINT AS count
FROM bins LEFT JOIN counts ON bins.region = counts.region AND bins.bin = counts.bin"""
