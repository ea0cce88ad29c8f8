"""Shared pieces of the oracle SQL (DuckDB dialect) that states what the jobs return.

The SQL runs over the input tables registered as views under their own
names. It is a second, independent statement of each result, used by the
tests; the jobs themselves never run it.
"""

from __future__ import annotations

from epiframe.sources.schemas import FLAT_DAILY_METRICS


def half_up(expr: str, places: int) -> str:
    """Round a double half away from zero on its shortest decimal text, as Spark's ``round`` does."""
    return f"round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38,18)), {places})::DOUBLE"


def half_even(expr: str, places: int) -> str:
    """Round a double half to even on its shortest decimal text, as Spark's ``bround`` does."""
    return f"round_even(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38,18)), {places})::DOUBLE"


DAILY_CTE = "daily AS (SELECT location AS country, d.date AS date, d.tests_units AS tests_units, " + ", ".join(
    f"d.{m} AS {m}" for m in FLAT_DAILY_METRICS
) + " FROM country_feed, UNNEST(data) AS u(d))"

CASES_CTE = """cases AS (
  SELECT location AS country, d.date AS date,
         coalesce(d.total_cases, 0) AS total_cases, coalesce(d.new_cases, 0) AS new_cases,
         coalesce(d.total_cases_per_million, 0) AS total_cases_per_million,
         coalesce(d.new_cases_per_million, 0) AS new_cases_per_million
  FROM country_feed, UNNEST(data) AS u(d) WHERE d.date IS NOT NULL)"""

REGIONS_CTE = """members AS (
  SELECT DISTINCT name AS region, c AS country FROM (SELECT name, UNNEST(countries) AS c FROM region_dict)
  WHERE c IS NOT NULL),
regions AS (SELECT country, min(region) AS region FROM members GROUP BY country)"""

STATS_CTE = """stats AS (SELECT location AS country, continent, population, gdp_per_capita,
  human_development_index FROM country_feed)"""

PANEL_CTES = f"""{REGIONS_CTE},
{CASES_CTE},
cr AS (SELECT r.region, c.country, c.date, c.total_cases, c.new_cases, c.total_cases_per_million,
              c.new_cases_per_million FROM cases c JOIN regions r ON c.country = r.country),
er AS (SELECT e.year, r.region, e.name AS country, e.gdp_current_prices AS current_prices_gdp,
              e.gdp_per_cap_current_prices AS gdp_per_capita
       FROM economics e JOIN regions r ON e.name = r.country),
panel AS (SELECT cr.region, cr.country, cr.date, cr.total_cases, cr.new_cases, cr.total_cases_per_million,
                 cr.new_cases_per_million, er.year, er.current_prices_gdp, er.gdp_per_capita
          FROM cr JOIN er ON cr.country = er.country)"""

RATES_CTES = f"""{DAILY_CTE},
maxcases AS (SELECT country, max(total_cases) AS m FROM daily GROUP BY country),
rates AS (
  SELECT m.country,
         CASE WHEN f.population = 0 OR m.m IS NULL THEN NULL
              WHEN {half_up("m.m * 100.0 / f.population", 3)} >= 100 THEN NULL
              ELSE {half_up("m.m * 100.0 / f.population", 3)}::DECIMAL(5,3) END AS rate
  FROM maxcases m JOIN country_feed f ON f.location = m.country WHERE f.population IS NOT NULL),
edges AS (
  SELECT DISTINCT b.country, b.border_country, c1.alpha2 AS country_code, c2.alpha2 AS border_code
  FROM (SELECT country, UNNEST(borders) AS border_country FROM borders) b
  JOIN country_codes c1 ON c1.country = b.country
  JOIN country_codes c2 ON c2.country = b.border_country
  WHERE b.border_country IS NOT NULL)"""

SNAPSHOT_DAY = "(DATE '1970-01-01' + CAST(floor(updated / 86400000) AS INTEGER))"
