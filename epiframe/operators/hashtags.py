"""Hashtag counts by region and beside topic hashtags.

Tags are exploded and counted with grouped aggregates, which Spark combines
map-side, so a country holding a tenth of the tweets is no hot spot. Topic
matching needs "does this tag contain any term": distinct tags are cut into
pieces as long as the terms, and these are joined to the term table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import hashtags_in_text, lower_hashtags
from epiframe.operators.regions import NOT_FOUND, with_region


def extract_hashtags(tweets: DataFrame) -> DataFrame:
    """Every hashtag typed in each tweet's text, in order, as written."""
    return tweets.select("id", hashtags_in_text("text").alias("hashtags"))


def tweet_hashtags(tweets: DataFrame) -> DataFrame:
    """For each geotagged tweet, its lower-cased hashtag entities and its place country."""
    return tweets.where(F.col("place").isNotNull()).select(
        "id", lower_hashtags("entities").alias("hashtags"), F.col("place.country").alias("country")
    )


def topic_tags(tags: DataFrame, terms: DataFrame) -> DataFrame:
    """The distinct ``hashtag`` values that contain any of the terms, both lower-cased.

    Each distinct tag is cut into its pieces of the lengths that terms have, and the
    pieces are joined to the terms, so any number of terms takes the same path. Terms
    are not trimmed; null terms are skipped and an empty list matches nothing.
    """
    lowered = terms.where(F.col("term").isNotNull()).select(F.lower("term").alias("piece")).distinct()
    sizes = lowered.agg(F.collect_set(F.length("piece"))).scalar()
    spots = tags.select("hashtag").where(F.col("hashtag").isNotNull()).distinct().withColumn("sizes", sizes)
    spots = spots.select("hashtag", F.explode("sizes").alias("size")).where(F.col("size") <= F.length("hashtag"))
    starts = F.sequence(F.lit(1), F.length("hashtag") - F.col("size") + 1)
    pieces = spots.select("hashtag", "size", F.explode(starts).alias("start")).select(
        "hashtag", F.substring("hashtag", F.col("start"), F.col("size")).alias("piece")
    )
    return pieces.join(lowered, "piece", "left_semi").select("hashtag").distinct()


def used_tags(tweets: DataFrame) -> DataFrame:
    """Every hashtag of tweets that have two or more, one row per occurrence."""
    return tweets.select(lower_hashtags("entities").alias("tags")).where(F.size("tags") >= 2).select(
        F.explode("tags").alias("hashtag")
    )


def filter_topic_tweets(tweets: DataFrame, terms: DataFrame, topic: DataFrame | None = None) -> DataFrame:
    """Tweets with two or more hashtags of which at least one contains a topic term.

    ``topic`` can give the tweets' topic tags where they are already known; else they are
    found by ``topic_tags``, which reads the tweets once more.
    """
    topic = topic_tags(used_tags(tweets), terms) if topic is None else topic
    tagged = tweets.select(F.monotonically_increasing_id().alias("row"), "id", lower_hashtags("entities").alias("tags"))
    hits = tagged.where(F.size("tags") >= 2).select("*", F.explode("tags").alias("hashtag")).join(topic, "hashtag", "left_semi")
    return hits.dropDuplicates(["row"]).select("id", "tags")


def exclude_topic_tags(kept: DataFrame, terms: DataFrame, topic: DataFrame | None = None) -> DataFrame:
    """The individual tags of kept topic tweets that contain no topic term."""
    tags = kept.select("id", F.explode("tags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    topic = topic_tags(tags, terms) if topic is None else topic
    return tags.join(topic, "hashtag", "left_anti").select("id", "hashtag")


def counts_beside_topic(kept: DataFrame, topic: DataFrame) -> DataFrame:
    """Occurrences of each non-topic hashtag in kept topic tweets, unordered.

    Tags are counted before topic tags are taken out, so a very common one is a single row by then.
    """
    tags = kept.select(F.explode("tags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    return cooccurring_counts(tags).join(topic, "hashtag", "left_anti")


def cooccurring_counts(excluded: DataFrame) -> DataFrame:
    """Occurrences of each non-topic hashtag in topic tweets, unordered."""
    return excluded.groupBy("hashtag").agg(F.count("*").alias("n"))


def cooccurring_hashtags(excluded: DataFrame) -> DataFrame:
    """Occurrences of each non-topic hashtag in topic tweets, largest first."""
    return largest_first(cooccurring_counts(excluded))


def largest_first(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("n").desc(), F.col("hashtag").asc())


def regional_tags(tweets: DataFrame, region_dict: DataFrame, default: str = NOT_FOUND) -> DataFrame:
    """One row per hashtag occurrence of a geotagged tweet, with the tweet's region."""
    tagged = tweet_hashtags(tweets)
    labelled = with_region(tagged, region_dict, how="left")
    return labelled.select(
        F.coalesce("region", F.lit(default)).alias("region"), F.explode("hashtags").alias("hashtag")
    )


def region_hashtag_counts(tweets: DataFrame, region_dict: DataFrame, region: str | None = None) -> DataFrame:
    """Occurrences of each lower-cased hashtag per region, unordered (input of the top-k jobs)."""
    tags = regional_tags(tweets, region_dict)
    if region is not None:
        tags = tags.where(F.col("region") == F.lit(region))
    return tags.groupBy("region", "hashtag").agg(F.count("*").alias("n"))


def hashtags_by_region(tweets: DataFrame, region_dict: DataFrame, region: str | None = None) -> DataFrame:
    """Occurrences of each lower-cased hashtag per region of the tweet's place, largest first."""
    return region_hashtag_counts(tweets, region_dict, region).orderBy(F.col("n").desc(), "region", "hashtag")


def top_hashtags_per_region(by_region: DataFrame, region_dict: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent hashtags overall (scope 'all') and within each named region.

    The per-scope ``row_number`` window is planned with a group limit, so each
    partition sends at most ``k`` rows per scope to the final ranking.
    """
    overall = by_region.groupBy("hashtag").agg(F.sum("n").alias("n")).select(
        F.lit("all").alias("scope"), "hashtag", "n"
    )
    names = region_dict.select(F.col("name").alias("region")).distinct()
    regional = by_region.join(names, "region", "left_semi").select(
        F.col("region").alias("scope"), "hashtag", "n"
    )
    w = Window.partitionBy("scope").orderBy(F.col("n").desc(), F.col("hashtag").asc())
    return (
        overall.unionByName(regional)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("scope", "rank", "hashtag", "n")
    )


def approx_top_hashtags(
    tweets: DataFrame, region_dict: DataFrame, least_share: float = 0.001, tracked: int = 10000
) -> DataFrame:
    """Approximate per-region hashtag counts of the heavy hitters, in one pass and bounded memory.

    Each region keeps a frequent-items sketch of at most ``tracked`` entries;
    sketches of different partitions are merged, never the raw tags. Counts
    are upper estimates: with 10,000 tracked entries the overcount stays
    under about 0.03% of the region's total occurrences, so every hashtag
    above 1% of its region is found. ``share`` is a count over that total.
    Hashtags up to ``least_share`` of their region's total are left out.
    """
    tags = regional_tags(tweets, region_dict).where(F.col("hashtag").isNotNull())
    sketched = tags.groupBy("region").agg(
        F.expr(f"approx_top_k(hashtag, {int(tracked)}, {int(tracked)})").alias("top"),
        F.count("*").alias("total"),
    )
    return sketched.select("region", "total", F.explode("top").alias("t")).select(
        "region",
        F.col("t.item").alias("hashtag"),
        F.col("t.count").cast("long").alias("n"),
        (F.col("t.count") / F.col("total")).alias("share"),
    ).where(F.col("share") > least_share)
