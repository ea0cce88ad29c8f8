"""Oracle SQL for the hashtag jobs (see ``common_sql``)."""

from __future__ import annotations

from epiframe.operators.common_sql import REGIONS_CTE

EXTRACT_HASHTAGS_SQL = r"SELECT id, regexp_extract_all(text, '(#[^ \t\n\r\f\v]+)', 1) AS hashtags FROM tweets"

_TAGS = "CASE WHEN entities.hashtags IS NULL THEN []::VARCHAR[] ELSE list_transform(entities.hashtags, lambda h: lower(h.text)) END"

TWEET_HASHTAGS_SQL = f"SELECT id, {_TAGS} AS hashtags, place.country AS country FROM tweets WHERE place IS NOT NULL"

_TOPIC = f"""terms AS (SELECT DISTINCT lower(term) AS term FROM topic_terms WHERE term IS NOT NULL),
tagged AS (SELECT row_number() OVER () AS rid, id, {_TAGS} AS tags FROM tweets),
hit AS (SELECT DISTINCT tagged.rid FROM tagged, UNNEST(tagged.tags) AS u(tag), terms WHERE contains(tag, terms.term)),
kept AS (SELECT rid, id, tags FROM tagged WHERE len(tags) >= 2 AND rid IN (SELECT rid FROM hit)),
excluded AS (
  SELECT k.id, u.tag AS hashtag FROM kept k, UNNEST(k.tags) AS u(tag)
  WHERE u.tag IS NOT NULL AND NOT EXISTS (SELECT 1 FROM terms WHERE contains(u.tag, terms.term))),
cooc AS (SELECT hashtag, count(*) AS n FROM excluded GROUP BY hashtag),
cooc_top AS (SELECT * FROM (SELECT row_number() OVER (ORDER BY n DESC, hashtag) AS rank, hashtag, n FROM cooc)
             WHERE rank <= 100)"""

FILTER_TOPIC_TWEETS_SQL = f"WITH {_TOPIC} SELECT id, tags FROM kept"

EXCLUDE_TOPIC_TAGS_SQL = f"WITH {_TOPIC} SELECT id, hashtag FROM excluded"

COOCCURRING_HASHTAGS_SQL = f"WITH {_TOPIC} SELECT hashtag, n FROM cooc"

WRITE_TOP_CSV_SQL = f"WITH {_TOPIC} SELECT rank, hashtag, n FROM cooc_top"

_BY_REGION = f"""{REGIONS_CTE},
geo AS (SELECT {_TAGS} AS tags, place.country AS country FROM tweets WHERE place IS NOT NULL),
occ AS (SELECT coalesce(r.region, 'Country Not Found') AS region, u.hashtag
        FROM geo g LEFT JOIN regions r ON r.country = g.country, UNNEST(g.tags) AS u(hashtag)),
by_region AS (SELECT region, hashtag, count(*) AS n FROM occ GROUP BY region, hashtag),
scoped AS (
  SELECT 'all' AS scope, hashtag, sum(n) AS n FROM by_region GROUP BY hashtag
  UNION ALL
  SELECT region, hashtag, n FROM by_region WHERE region IN (SELECT name FROM region_dict)),
top_scoped AS (
  SELECT * FROM (SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY n DESC, hashtag) AS rank, hashtag, n
                 FROM scoped) WHERE rank <= 100)"""

HASHTAGS_BY_REGION_SQL = f"WITH {_BY_REGION} SELECT region, hashtag, n FROM by_region"

LIVE_HASHTAG_COUNTS_SQL = HASHTAGS_BY_REGION_SQL

TOP_HASHTAGS_PER_REGION_SQL = f"WITH {_BY_REGION} SELECT scope, rank, hashtag, n::BIGINT AS n FROM top_scoped"

HASHTAG_REPORT_SQL = f"""WITH {_BY_REGION}, {_TOPIC}
SELECT 'by_region' AS section, scope, rank, hashtag, n::BIGINT AS n FROM top_scoped
UNION ALL SELECT 'with_topic', 'all', rank, hashtag, n FROM cooc_top"""
