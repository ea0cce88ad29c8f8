"""Oracle SQL for the first-peak and correlation jobs (see ``common_sql``)."""

from __future__ import annotations

from epiframe.operators.common_sql import CASES_CTE, PANEL_CTES, REGIONS_CTE


def peak_ctes(source: str, column: str, prefix: str = "p", n: int = 7, percent: int = 10, floor: int = 5) -> str:
    """CTEs ``{prefix}_series``, ``{prefix}_flags`` and ``{prefix}_peaks`` over ``source``.

    ``{prefix}_peaks`` has one row per country: peak_date, day_index, peak_value.
    """
    return f"""{prefix}_series AS (
  SELECT country, date, max({column}) AS y FROM {source} WHERE date IS NOT NULL GROUP BY country, date),
{prefix}_flags AS (
  SELECT country, date, y,
         max(y) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max,
         max(y) OVER (PARTITION BY country) AS series_max,
         sum(y) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING) AS next_sum,
         count(y) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 1 FOLLOWING AND {n} FOLLOWING) AS next_count
  FROM {prefix}_series),
{prefix}_found AS (
  SELECT country, min(date) FILTER (WHERE running_max > {floor / 100.0} * series_max AND next_count = {n}
                                     AND y - next_sum / {float(n)} > {percent / 100.0} * y) AS peak_date,
         arg_min(y, date) AS first_y
  FROM {prefix}_flags GROUP BY country),
{prefix}_peaks AS (
  SELECT f.country, f.peak_date, (f.peak_date - DATE '2020-01-01')::INTEGER AS day_index,
         coalesce(s.y, f.first_y) AS peak_value
  FROM {prefix}_found f LEFT JOIN {prefix}_series s ON s.country = f.country AND s.date = f.peak_date)"""


FIRST_MAJOR_PEAK_SQL = f"""WITH {CASES_CTE}, {peak_ctes("cases", "new_cases_per_million")}
SELECT country, peak_date, day_index, peak_value FROM p_peaks"""

_PEAK_GDP = f"""rows20 AS (
  SELECT DISTINCT region, country, date, new_cases_per_million, gdp_per_capita FROM panel
  WHERE year = 2020 AND gdp_per_capita IS NOT NULL),
{peak_ctes("rows20", "new_cases_per_million", "g")},
gdp AS (SELECT region, country, avg(gdp_per_capita) AS gdp FROM rows20 GROUP BY region, country),
peak_gdp AS (SELECT gdp.region, gdp.country, g_peaks.peak_value AS peak, gdp.gdp
             FROM gdp JOIN g_peaks ON g_peaks.country = gdp.country),
corr AS (
  SELECT region,
         CASE WHEN stddev_pop(gdp) FILTER (WHERE gdp IS NOT NULL AND peak IS NOT NULL)
                 * stddev_pop(peak) FILTER (WHERE gdp IS NOT NULL AND peak IS NOT NULL) <> 0
              THEN covar_pop(gdp, peak) / (stddev_pop(gdp) FILTER (WHERE gdp IS NOT NULL AND peak IS NOT NULL)
                 * stddev_pop(peak) FILTER (WHERE gdp IS NOT NULL AND peak IS NOT NULL)) END AS r,
         count(*) FILTER (WHERE gdp IS NOT NULL AND peak IS NOT NULL) AS countries
  FROM peak_gdp GROUP BY region)"""

_DAYS = f"""rows_nc AS (SELECT DISTINCT region, country, date, new_cases FROM panel),
{peak_ctes("rows_nc", "new_cases", "d")},
days AS (
  SELECT r.region, avg(d_peaks.day_index) AS mean_days, count(*) AS countries
  FROM d_peaks JOIN (SELECT DISTINCT country, region FROM rows_nc) r ON r.country = d_peaks.country
  WHERE d_peaks.peak_date IS NOT NULL GROUP BY r.region)"""

COUNTRY_PEAK_GDP_SQL = f"WITH {PANEL_CTES}, {_PEAK_GDP} SELECT region, country, peak, gdp FROM peak_gdp"

REGION_GDP_PEAK_CORRELATION_SQL = f"WITH {PANEL_CTES}, {_PEAK_GDP} SELECT region, r, countries FROM corr"

REGION_DAYS_TO_PEAK_SQL = f"WITH {PANEL_CTES}, {_DAYS} SELECT region, mean_days, countries FROM days"

FIRST_PEAK_REPORT_SQL = f"""WITH {PANEL_CTES}, {_PEAK_GDP}, {_DAYS}
SELECT coalesce(c.region, d.region) AS region, c.r, d.mean_days
FROM corr c FULL OUTER JOIN days d ON c.region = d.region"""

WRITE_BUCKETED_SQL = f"""WITH {PANEL_CTES}
SELECT DISTINCT region, country, date, new_cases, new_cases_per_million, gdp_per_capita FROM panel WHERE year = 2020"""

GROUPED_CORRELATION_SQL = f"""WITH {REGIONS_CTE},
labelled AS (SELECT r.region, f.gdp_per_capita AS x, f.human_development_index AS y
             FROM country_feed f JOIN regions r ON r.country = f.location),
pairs AS (SELECT region, CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN x END AS x,
                 CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN y END AS y FROM labelled)
SELECT region,
       CASE WHEN stddev_pop(x) * stddev_pop(y) <> 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r,
       count(x) AS pairs
FROM pairs GROUP BY region"""
