"""What is new in the discussion, which hashtags go together, and where it takes place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import lower_hashtags
from epiframe.operators.regions import NOT_FOUND, with_region

EMERGING_HASHTAGS_SQL = """
WITH regions AS (
  SELECT country, min(name) AS region FROM (SELECT name, UNNEST(countries) AS country FROM region_dict) GROUP BY country),
uses AS (
  SELECT coalesce(r.region, 'Country Not Found') AS region, date_trunc('week', t.created_at AT TIME ZONE 'UTC')::DATE AS week,
         lower(h.text) AS hashtag
  FROM (SELECT created_at::TIMESTAMPTZ AS created_at, place, UNNEST(entities.hashtags) AS h FROM tweets WHERE place IS NOT NULL) t
  LEFT JOIN regions r ON r.country = t.place.country WHERE h.text IS NOT NULL),
weekly AS (SELECT region, week, hashtag, count(*) AS a FROM uses GROUP BY ALL),
totals AS (SELECT region, week, sum(a) AS n FROM weekly GROUP BY ALL),
sides AS (
  SELECT w.*, t.n,
         coalesce((SELECT sum(a) FROM weekly p WHERE p.region = w.region AND p.hashtag = w.hashtag
                   AND p.week BETWEEN w.week - 28 AND w.week - 7), 0) AS b,
         (SELECT sum(n) FROM totals p WHERE p.region = w.region AND p.week BETWEEN w.week - 28 AND w.week - 7) AS m
  FROM weekly w JOIN totals t USING (region, week)),
scored AS (
  SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * (a + b) / (n + m))) END) AS score
  FROM sides WHERE m > 0 AND a / n > b / m)
SELECT region, week, rank::INTEGER AS rank, hashtag, a::BIGINT AS uses, b::BIGINT AS uses_before, score
FROM (SELECT *, row_number() OVER (PARTITION BY region, week ORDER BY round(score, 9) DESC, hashtag) AS rank FROM scored) WHERE rank <= 10
"""

HASHTAG_PAIRS_SQL = """
WITH tagged AS (
  SELECT DISTINCT id, lower(h.text) AS tag FROM (SELECT id, UNNEST(entities.hashtags) AS h FROM tweets) WHERE h.text <> ''),
per_tag AS (SELECT tag, count(*) AS n FROM tagged GROUP BY tag)
SELECT a.tag AS hashtag_a, b.tag AS hashtag_b, count(*) AS together, any_value(x.n) AS tweets_a, any_value(y.n) AS tweets_b,
       count(*) * (SELECT count(DISTINCT id) FROM tagged) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag JOIN per_tag x ON x.tag = a.tag JOIN per_tag y ON y.tag = b.tag
GROUP BY a.tag, b.tag
"""

LOCATE_TWEETS_SQL = """
WITH once AS (SELECT id, any_value(u.id) AS author, any_value(place.country) AS country FROM (SELECT *, "user" AS u FROM tweets) GROUP BY id),
usual AS (
  SELECT author, country FROM (
    SELECT author, country, row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, country) AS r
    FROM once WHERE country IS NOT NULL AND author IS NOT NULL GROUP BY author, country) WHERE r = 1),
regions AS (
  SELECT country, min(name) AS region FROM (SELECT name, UNNEST(countries) AS country FROM region_dict) GROUP BY country)
SELECT o.id, coalesce(o.country, u.country) AS country, coalesce(r.region, 'Country Not Found') AS region,
       CASE WHEN o.country IS NOT NULL THEN 'place' WHEN u.country IS NOT NULL THEN 'author' END AS source
FROM once o LEFT JOIN usual u ON u.author = o.author LEFT JOIN regions r ON r.country = coalesce(o.country, u.country)
"""


def emerging_hashtags(tweets: DataFrame, region_dict: DataFrame, k: int = 10, weeks: int = 4) -> DataFrame:
    """Per region and week, the ``k`` hashtags whose share of use rose most clearly against the ``weeks`` before.

    The score is the log-likelihood ratio of the two shares, which grows with the rise and
    with the number of uses behind it, so rare tags don't win by chance. The weeks before
    are calendar weeks, from Monday in UTC; those without tweets count as such.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    tags = tweets.where("place is not null").select(
        F.col("place.country").alias("country"), F.trunc(day, "week").alias("week"), F.explode(lower_hashtags()).alias("hashtag")
    )
    # Counted per country first, so that the regions are joined to counts.
    counted = tags.where("hashtag is not null").groupBy("country", "week", "hashtag").agg(F.count("*").alias("uses"))
    labelled = with_region(counted, region_dict, how="left").withColumn("region", F.coalesce("region", F.lit(NOT_FOUND)))
    weekly = labelled.groupBy("region", "week", "hashtag").agg(F.sum("uses").alias("a"))
    totals = weekly.groupBy("region", "week").agg(F.sum("a").alias("n"))

    number = F.floor(F.unix_date("week") / 7)

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(number).rangeBetween(-weeks, -1)

    totals = totals.withColumn("m", F.sum("n").over(before("region")))
    sides = weekly.withColumn("b", F.coalesce(F.sum("a").over(before("region", "hashtag")), F.lit(0)))
    sides = sides.join(totals.where("m > 0"), ["region", "week"]).where("a / n > b / m")
    both = (F.col("a") + F.col("b")) / (F.col("n") + F.col("m"))
    past = F.when(F.col("b") > 0, F.col("b") * F.ln(F.col("b") / (F.col("m") * both))).otherwise(0.0)
    scored = sides.withColumn("score", 2 * (F.col("a") * F.ln(F.col("a") / (F.col("n") * both)) + past))
    ranks = Window.partitionBy("region", "week").orderBy(F.col("score").desc(), "hashtag")
    return scored.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k).select(
        "region", "week", "rank", "hashtag", F.col("a").alias("uses"), F.col("b").alias("uses_before"), "score"
    )


def hashtag_pairs(tweets: DataFrame) -> DataFrame:
    """For every two hashtags used in the same tweet, how much more often they meet than by chance.

    ``lift`` is above 1 for tags that belong together. Repeated rows of a tweet count once.
    A tweet's pairs are made from its own short list of tags and counted before the shuffle.
    """
    tags = F.array_sort(F.array_distinct(F.filter(lower_hashtags(), lambda t: t != "")))
    tagged = tweets.select("id", tags.alias("tags")).dropDuplicates(["id"]).where(F.size("tags") > 0)
    per_tag = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    rows = tagged.select("tags", F.posexplode("tags").alias("at", "hashtag_a"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = rows.select("hashtag_a", F.explode(later).alias("hashtag_b")).groupBy("hashtag_a", "hashtag_b").agg(
        F.count("*").alias("together")
    )
    for side in "ab":
        pairs = pairs.join(per_tag.select(F.col("tag").alias(f"hashtag_{side}"), F.col("n").alias(f"tweets_{side}")), f"hashtag_{side}")
    chance = F.col("tweets_a").cast("double") * F.col("tweets_b")
    tweets_with_tags = tagged.agg(F.count("*")).scalar()
    return pairs.select(
        "hashtag_a", "hashtag_b", "together", "tweets_a", "tweets_b", (F.col("together") * tweets_with_tags / chance).alias("lift")
    )


def locate_tweets(tweets: DataFrame, region_dict: DataFrame) -> DataFrame:
    """Country and region of every tweet: its own place, or else the country its author tweets from most.

    Repeated rows of a tweet count once. ``source`` says where the country comes from.
    Equally frequent countries of an author go by name. Tweets that can't be located keep
    a null country and the region ``Country Not Found``.
    """
    once = tweets.select("id", F.col("user.id").alias("author"), F.col("place.country").alias("country")).dropDuplicates(["id"])
    placed = once.where("country is not null and author is not null").groupBy("author", "country").agg(F.count("*").alias("n"))
    usual = placed.groupBy("author").agg(F.min(F.struct((-F.col("n")).alias("n"), "country")).alias("u")).select(
        "author", F.col("u.country").alias("usual")
    )
    source = F.when(F.col("country").isNotNull(), "place").when(F.col("usual").isNotNull(), "author")
    # Only tweets without a place need their author, so those with one stay where they are.
    open_ones = once.where("country is null").join(usual, "author", "left")
    located = once.where("country is not null").withColumn("usual", F.lit(None).cast("string")).unionByName(open_ones)
    located = located.select("id", F.coalesce("country", "usual").alias("country"), source.alias("source"))
    return with_region(located, region_dict, how="left").select(
        "id", "country", F.coalesce("region", F.lit(NOT_FOUND)).alias("region"), "source"
    )
