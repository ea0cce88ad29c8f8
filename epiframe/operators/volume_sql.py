"""Oracle SQL for the tweet-volume and case-record jobs (see ``common_sql``)."""

from __future__ import annotations

from epiframe.operators.common_sql import half_up

_PER_DAY = """pd AS (SELECT date, count(*) AS tweets FROM tweet_log WHERE date IS NOT NULL GROUP BY date),
rk AS (SELECT row_number() OVER (ORDER BY date DESC) AS rank, date, tweets FROM pd),
busiest AS (SELECT row_number() OVER (ORDER BY tweets DESC, date) AS rank, date, tweets FROM pd),
peak AS (SELECT date, tweets FROM busiest WHERE rank = 1),
by_hour AS (
  SELECT date, substring(time, 1, 2) AS hour, count(*) AS tweets FROM tweet_log
  WHERE date = (SELECT date FROM peak) GROUP BY date, substring(time, 1, 2)),
months AS (SELECT strftime(date, '%m') AS months, count(*) AS tweets FROM tweet_log WHERE date IS NOT NULL
           GROUP BY strftime(date, '%m'))"""

_TREND = f"""{_PER_DAY},
b AS (
  SELECT max(CASE WHEN rank = 2 THEN tweets END) AS current,
         max(CASE WHEN rank = 3 THEN tweets END) AS yesterday,
         CASE WHEN count(*) >= 2 THEN coalesce(sum(CASE WHEN rank BETWEEN 3 AND 9 THEN tweets END), 0) // 7 END AS week,
         CASE WHEN count(*) >= 2 THEN coalesce(sum(CASE WHEN rank BETWEEN 3 AND 32 THEN tweets END), 0) // 30 END
           AS month,
         (SELECT max(tweets) FROM pd) AS peak
  FROM rk WHERE rank <= 32),
lines AS (
  SELECT 'peak' AS baseline, current, peak::BIGINT AS baseline_value FROM b
  UNION ALL SELECT 'month', current, month::BIGINT FROM b
  UNION ALL SELECT 'week', current, week::BIGINT FROM b
  UNION ALL SELECT 'yesterday', current, yesterday::BIGINT FROM b),
trend AS (
  SELECT baseline, current, baseline_value,
         CASE WHEN baseline_value <> 0 AND current IS NOT NULL
              THEN {half_up("abs(baseline_value - current)::DOUBLE / baseline_value * 100", 0)}::BIGINT END AS percent
  FROM lines),
trend_text AS (
  SELECT *, CASE WHEN percent IS NOT NULL
                 THEN (CASE WHEN baseline_value > current THEN 'down ' ELSE 'up ' END) || percent || '%' END AS trend
  FROM trend)"""

TWEETS_PER_DAY_SQL = f"WITH {_PER_DAY} SELECT date, tweets FROM pd"

BUSIEST_DAYS_SQL = f"WITH {_PER_DAY} SELECT rank, date, tweets FROM busiest"

PEAK_DAY_SQL = f"WITH {_PER_DAY} SELECT date, tweets FROM peak"

PEAK_DAY_BY_HOUR_SQL = f"WITH {_PER_DAY} SELECT date, hour, tweets FROM by_hour"

TWEETS_PER_MONTH_SQL = f"WITH {_PER_DAY} SELECT months, tweets FROM months"

WRITE_SINGLE_CSV_SQL = TWEETS_PER_MONTH_SQL

CURRENT_DAY_COUNT_SQL = f"WITH {_PER_DAY} SELECT date, tweets FROM rk WHERE rank = 2"

PREVIOUS_DAY_COUNT_SQL = f"WITH {_PER_DAY} SELECT date, tweets FROM rk WHERE rank = 3"

WEEK_AVERAGE_COUNT_SQL = f"WITH {_TREND} SELECT week::BIGINT AS average FROM b"

MONTH_AVERAGE_COUNT_SQL = f"WITH {_TREND} SELECT month::BIGINT AS average FROM b"

DISCUSSION_TREND_SQL = f"WITH {_TREND} SELECT baseline, current, baseline_value, percent, trend FROM trend_text"

_YOUNG = "('0 - 9 Years', '10 - 19 Years', '20 - 29 Years')"

FILTER_AGE_GROUPS_SQL = f"SELECT cdc_report_dt, age_group FROM case_records WHERE age_group IN {_YOUNG}"

CASES_PER_DAY_SQL = f"""SELECT cdc_report_dt AS date, count(*) AS cases FROM case_records
WHERE age_group IN {_YOUNG} AND cdc_report_dt IS NOT NULL GROUP BY cdc_report_dt"""

DISCUSSION_TREND_REPORT_SQL = f"""WITH {_TREND}
SELECT 'tweets_per_day' AS section, strftime(date, '%Y-%m-%d') AS label, tweets AS count, NULL AS trend FROM pd
UNION ALL SELECT 'trend', baseline, baseline_value, trend FROM trend_text
UNION ALL SELECT 'cases_per_day', strftime(cdc_report_dt, '%Y-%m-%d'), count(*), NULL FROM case_records
  WHERE age_group IN {_YOUNG} AND cdc_report_dt IS NOT NULL GROUP BY cdc_report_dt"""

PEAK_DISCUSSION_REPORT_SQL = f"""WITH {_PER_DAY},
stacked AS (
  SELECT 'month' AS section, months AS label, tweets FROM months
  UNION ALL SELECT 'day', strftime(date, '%Y-%m-%d'), tweets FROM pd
  UNION ALL SELECT 'hour', hour, tweets FROM by_hour)
SELECT section, label, row_number() OVER (PARTITION BY section ORDER BY tweets DESC, label ASC NULLS LAST) AS rank,
       tweets FROM stacked"""

_STRING_COLUMNS = [
    "current_status",
    "sex",
    "age_group",
    "race_ethnicity_combined",
    "hosp_yn",
    "icu_yn",
    "death_yn",
    "medcond_yn",
]

NORMALIZE_NULLS_SQL = (
    "SELECT * FROM (SELECT cdc_report_dt, pos_spec_dt, onset_dt, "
    + ", ".join(f"CASE WHEN {c} IN ('', 'NULL', 'null') THEN NULL ELSE {c} END AS {c}" for c in _STRING_COLUMNS)
    + " FROM case_records) WHERE age_group IS NOT NULL"
)

WRITE_BY_DATE_SQL = "SELECT tweet_id, date, time FROM tweet_log"

CASES_BY_BAND_SQL = """SELECT band, row_number() OVER (PARTITION BY band ORDER BY cases DESC, date DESC) AS rank, date, cases
FROM (SELECT age_group AS band, cdc_report_dt AS date, count(*) AS cases FROM case_records
      WHERE age_group IN ('0 - 9 Years', '10 - 19 Years', '20 - 29 Years', '30 - 39 Years') AND cdc_report_dt IS NOT NULL
      GROUP BY age_group, cdc_report_dt)"""
