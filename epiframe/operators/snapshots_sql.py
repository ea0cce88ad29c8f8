"""Oracle SQL for the snapshot jobs (see ``common_sql``)."""

from __future__ import annotations

from epiframe.operators.common_sql import REGIONS_CTE, SNAPSHOT_DAY, half_even


def exact_mean_half_even(col: str) -> str:
    """Mean of a two-decimal column, computed exactly in integer hundredths and rounded half to even."""
    s = f"sum(round({col} * 100)::BIGINT)"
    n = f"count({col})"
    q = f"(({s} - ((({s} % {n}) + {n}) % {n})) // {n})"
    r = f"({s} - {q} * {n})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE (({q} + CASE WHEN 2 * {r} > {n} THEN 1 "
        f"WHEN 2 * {r} = {n} AND {q} % 2 <> 0 THEN 1 ELSE 0 END)::DOUBLE / 100) END"
    )


_CURRENT = """current AS (
  SELECT feed AS region, country, updated, cases, todayCases, deaths, todayDeaths, recovered, todayRecovered
  FROM (SELECT *, row_number() OVER (
          PARTITION BY feed, country
          ORDER BY updated DESC NULLS LAST, cases DESC NULLS LAST, todayCases DESC NULLS LAST, deaths DESC NULLS LAST,
                   todayDeaths DESC NULLS LAST, recovered DESC NULLS LAST, todayRecovered DESC NULLS LAST) AS rn
        FROM snapshots) WHERE rn = 1)"""


def _pct(today: str, total: str) -> str:
    return f"CASE WHEN {total} <> 0 THEN {half_even(f'{today}::DOUBLE / {total} * 100', 2)} END"


_TOTALS = f"""{_CURRENT},
sums AS (
  SELECT region, sum(cases)::BIGINT AS total_cases, sum(todayCases)::BIGINT AS today_cases,
         sum(deaths)::BIGINT AS total_deaths, sum(todayDeaths)::BIGINT AS today_deaths,
         sum(recovered)::BIGINT AS total_recovered, sum(todayRecovered)::BIGINT AS today_recovered
  FROM current GROUP BY region),
totals AS (
  SELECT region, total_cases, today_cases, {_pct("today_cases", "total_cases")} AS cases_pct,
         total_deaths, today_deaths, {_pct("today_deaths", "total_deaths")} AS deaths_pct,
         total_recovered, today_recovered, {_pct("today_recovered", "total_recovered")} AS recovered_pct
  FROM sums),
with_total AS (
  SELECT * FROM totals
  UNION ALL
  SELECT 'Total', sum(total_cases)::BIGINT, sum(today_cases)::BIGINT, {exact_mean_half_even("cases_pct")},
         sum(total_deaths)::BIGINT, sum(today_deaths)::BIGINT, {exact_mean_half_even("deaths_pct")},
         sum(total_recovered)::BIGINT, sum(today_recovered)::BIGINT, {exact_mean_half_even("recovered_pct")}
  FROM totals)"""

UNION_REGION_FEEDS_SQL = f"WITH {_CURRENT} SELECT * FROM current"

REGION_TOTALS_SQL = f"WITH {_TOTALS} SELECT * FROM totals"

APPEND_TOTAL_ROW_SQL = f"WITH {_TOTALS} SELECT * FROM with_total"

LIVE_TOTALS_REPORT_SQL = f"""WITH {_TOTALS}
SELECT *, (SELECT epoch_ms(max(updated)) FROM current) AS as_of FROM with_total"""

_NEEDED_ORDER = (
    "updated DESC NULLS LAST, cases DESC NULLS LAST, population DESC NULLS LAST, todayCases DESC NULLS LAST, "
    "casesPerOneMillion DESC NULLS LAST, todayDeaths DESC NULLS LAST, deathsPerOneMillion DESC NULLS LAST, "
    "todayRecovered DESC NULLS LAST, recoveredPerOneMillion DESC NULLS LAST"
)


def _change(new: str, per_million: str) -> str:
    return (
        f"CASE WHEN t.population <> 0 AND y.population <> 0 AND y.{per_million} <> 0 THEN "
        f"(t.{new} / t.population * 1e6 - y.{new} / y.population * 1e6) / y.{per_million} * 100 END"
    )


_CHANGES = f"""s AS (SELECT *, {SNAPSHOT_DAY} AS day FROM snapshots),
today AS (SELECT max(day) AS d FROM s),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY country, day ORDER BY {_NEEDED_ORDER}) AS rn
  FROM s WHERE day = (SELECT d FROM today) OR day = (SELECT d FROM today) - 1),
t AS (SELECT * FROM ranked WHERE rn = 1 AND day = (SELECT d FROM today)),
y AS (SELECT * FROM ranked WHERE rn = 1 AND day = (SELECT d FROM today) - 1),
raw AS (
  SELECT t.country, {_change("todayCases", "casesPerOneMillion")} AS infection,
         {_change("todayDeaths", "deathsPerOneMillion")} AS fatality,
         {_change("todayRecovered", "recoveredPerOneMillion")} AS recovery
  FROM t JOIN y ON t.country = y.country),
changes AS (
  SELECT *, {half_even("infection", 2)} AS infection_rounded, {half_even("fatality", 2)} AS fatality_rounded,
         {half_even("recovery", 2)} AS recovery_rounded FROM raw)"""

SNAPSHOT_RATE_CHANGE_SQL = f"WITH {_CHANGES} SELECT * FROM changes"

_DERIVED = f"""{REGIONS_CTE}, {_CHANGES},
region_change AS (
  SELECT r.region, {half_even("avg(c.infection)", 2)} AS change
  FROM changes c JOIN regions r ON r.country = c.country GROUP BY r.region),
share AS (
  SELECT count_if(infection_rounded > 0) AS rising, count(*) AS countries,
         CASE WHEN count(*) <> 0 THEN {half_even("count_if(infection_rounded > 0)::DOUBLE / count(*) * 100", 2)} END
           AS share
  FROM changes),
long AS (
  SELECT m.measure, c.country, r.region,
         CASE m.measure WHEN 'infection' THEN c.infection_rounded WHEN 'fatality' THEN c.fatality_rounded
              ELSE c.recovery_rounded END AS value
  FROM changes c LEFT JOIN regions r ON r.country = c.country,
       (VALUES ('infection'), ('fatality'), ('recovery')) AS m(measure)),
extremes AS (
  SELECT measure, 'largest' AS extreme, country, region, value FROM (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value DESC NULLS LAST, country) AS rn FROM long)
  WHERE rn = 1
  UNION ALL
  SELECT measure, 'smallest', country, region, value FROM (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value ASC NULLS LAST, country) AS rn FROM long)
  WHERE rn = 1)"""

REGION_RATE_CHANGE_SQL = f"WITH {_DERIVED} SELECT * FROM region_change"

RISING_SHARE_SQL = f"WITH {_DERIVED} SELECT * FROM share"

RATE_CHANGE_EXTREMES_SQL = f"WITH {_DERIVED} SELECT * FROM extremes"

RISING_RATES_REPORT_SQL = f"""WITH {_DERIVED}
SELECT 'region_change' AS section, NULL AS label, region, NULL AS country, change AS value FROM region_change
UNION ALL SELECT 'rising_share', NULL, NULL, NULL, share FROM share
UNION ALL SELECT 'extreme', measure || '_' || extreme, region, country, value FROM extremes"""

UPSERT_LATEST_SNAPSHOTS_SQL = """SELECT country, feed, updated, cases, todayCases, deaths, todayDeaths, recovered,
       todayRecovered, population, casesPerOneMillion
FROM (SELECT *, row_number() OVER (
        PARTITION BY country
        ORDER BY updated DESC NULLS LAST, cases DESC NULLS LAST, feed DESC NULLS LAST, todayCases DESC NULLS LAST,
                 deaths DESC NULLS LAST, todayDeaths DESC NULLS LAST, recovered DESC NULLS LAST,
                 todayRecovered DESC NULLS LAST, population DESC NULLS LAST, casesPerOneMillion DESC NULLS LAST) AS rn
      FROM snapshots) WHERE rn = 1"""
