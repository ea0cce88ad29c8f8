"""Oracle SQL for the border, rate and lookup jobs (see ``common_sql``)."""

from __future__ import annotations

from epiframe.operators.common_sql import RATES_CTES

BORDER_EDGES_SQL = f"WITH {RATES_CTES} SELECT country, border_country, country_code, border_code FROM edges"

INFECTION_RATE_SQL = f"WITH {RATES_CTES} SELECT country, rate FROM rates"

_PAIRS = """pairs AS (SELECT r.country, r.rate, e.border_country FROM rates r LEFT JOIN edges e ON e.country = r.country),
deltas AS (
  SELECT p.country, p.border_country, p.rate, n.rate AS border_rate, (p.rate - n.rate)::DECIMAL(6,3) AS delta
  FROM pairs p JOIN rates n ON n.country = p.border_country WHERE p.border_country IS NOT NULL),
water AS (SELECT country, rate FROM rates WHERE country NOT IN (SELECT country FROM edges))"""

RATES_WITH_BORDERS_SQL = f"WITH {RATES_CTES}, {_PAIRS} SELECT country, rate, border_country FROM pairs"

BORDER_RATE_DELTAS_SQL = f"WITH {RATES_CTES}, {_PAIRS} SELECT * FROM deltas"

WATERLOCKED_COUNTRIES_SQL = f"WITH {RATES_CTES}, {_PAIRS} SELECT * FROM water"

_TOPS = """top_delta AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY delta DESC, country, border_country) AS rank,
                        country, border_country, delta FROM deltas WHERE delta > 0) WHERE rank <= 5),
listed AS (SELECT DISTINCT list_name, c AS country FROM (SELECT list_name, UNNEST(countries) AS c FROM country_lists)
           WHERE c IS NOT NULL),
top_land AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY rate DESC, country) AS rank, country, rate FROM rates
                 WHERE rate IS NOT NULL AND country IN (SELECT country FROM listed WHERE list_name = 'landlocked'))
  WHERE rank <= 5),
top_water AS (
  SELECT * FROM (SELECT row_number() OVER (ORDER BY rate DESC, country) AS rank, country, rate FROM water
                 WHERE rate IS NOT NULL) WHERE rank <= 5),
top_tier AS (
  SELECT * FROM (SELECT l.list_name AS tier, row_number() OVER (PARTITION BY l.list_name ORDER BY r.rate DESC, r.country) AS rank,
                        r.country, r.rate
                 FROM listed l JOIN rates r ON r.country = l.country
                 WHERE r.rate IS NOT NULL
                   AND l.list_name IN ('development_first', 'development_second', 'development_third'))
  WHERE rank <= 5)"""

TOP_BORDER_DISCREPANCIES_SQL = f"WITH {RATES_CTES}, {_PAIRS}, {_TOPS} SELECT * FROM top_delta"

TOP_LANDLOCKED_SQL = f"WITH {RATES_CTES}, {_PAIRS}, {_TOPS} SELECT * FROM top_land"

TOP_WATERLOCKED_SQL = f"WITH {RATES_CTES}, {_PAIRS}, {_TOPS} SELECT * FROM top_water"

TOP_BY_DEVELOPMENT_TIER_SQL = f"WITH {RATES_CTES}, {_PAIRS}, {_TOPS} SELECT tier, rank, country, rate FROM top_tier"

BORDER_REPORT_SQL = f"""WITH {RATES_CTES}, {_PAIRS}, {_TOPS}
SELECT 'discrepancies' AS list, rank, country, border_country, delta::DECIMAL(6,3) AS value FROM top_delta
UNION ALL SELECT 'landlocked', rank, country, NULL, rate::DECIMAL(6,3) FROM top_land
UNION ALL SELECT 'waterlocked', rank, country, NULL, rate::DECIMAL(6,3) FROM top_water
UNION ALL SELECT tier, rank, country, NULL, rate::DECIMAL(6,3) FROM top_tier"""

WITH_COUNTRY_CODES_SQL = """SELECT f.location AS country, c.alpha2, c.alpha3, c.numeric
FROM country_feed f LEFT JOIN country_codes c ON c.country = f.location"""

WITH_COUNTRY_NAME_SQL = """WITH codes AS (
  SELECT DISTINCT code FROM (
    SELECT countryInfo.iso2 AS code FROM snapshots
    UNION ALL SELECT countryInfo.iso3 FROM snapshots
    UNION ALL SELECT CAST(countryInfo._id AS VARCHAR) FROM snapshots) WHERE code IS NOT NULL),
typed AS (
  SELECT code,
         CASE WHEN length(code) = 2 THEN 'alpha2'
              WHEN regexp_full_match(code, '[A-Za-z]{3}') THEN 'alpha3'
              WHEN regexp_full_match(code, '[0-9]+') THEN 'numeric' END AS kind
  FROM codes),
keyed AS (
  SELECT 'alpha2' AS kind, alpha2 AS lookup, country FROM country_codes WHERE alpha2 IS NOT NULL
  UNION ALL SELECT 'alpha3', alpha3, country FROM country_codes WHERE alpha3 IS NOT NULL
  UNION ALL SELECT 'numeric', CAST(numeric AS VARCHAR), country FROM country_codes WHERE numeric IS NOT NULL),
names AS (SELECT kind, lookup, min(country) AS name FROM keyed GROUP BY kind, lookup)
SELECT t.code, n.name FROM typed t LEFT JOIN names n
  ON n.kind = t.kind
 AND n.lookup = CASE WHEN t.kind = 'numeric' THEN CAST(TRY_CAST(t.code AS DECIMAL(38,0)) AS VARCHAR) ELSE t.code END"""

WITH_NEIGHBOURS_SQL = """SELECT f.location AS country,
       CASE WHEN b.country IS NULL THEN NULL
            ELSE list_sort(list_distinct(list_filter(b.borders, lambda x: x IS NOT NULL))) END AS neighbours
FROM country_feed f LEFT JOIN borders b ON b.country = f.location"""

WITH_LANDLOCKED_FLAGS_SQL = """WITH listed AS (
  SELECT list_name, UNNEST(countries) AS country FROM country_lists
  WHERE list_name IN ('landlocked', 'doubly_landlocked'))
SELECT f.location AS country,
       f.location IN (SELECT country FROM listed WHERE list_name = 'landlocked' AND country IS NOT NULL) AS landlocked,
       f.location IN (SELECT country FROM listed WHERE list_name = 'doubly_landlocked' AND country IS NOT NULL)
         AS doubly_landlocked
FROM country_feed f"""
