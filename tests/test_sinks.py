import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from epiframe.operators import hashtags
from epiframe.plans import jobs


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_approximate_counts_stay_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = jobs.hashtags_by_region(spark, folder)
    totals = {r["region"]: r["t"] for r in exact.groupBy("region").agg(F.sum("n").alias("t")).collect()}
    counts = {(r["region"], r["hashtag"]): r["n"] for r in exact.collect()}
    approx = {(r["region"], r["hashtag"]): r for r in jobs.approx_top_hashtags(spark, folder).collect()}
    for key, c in counts.items():
        if key[1] is not None and c > 0.01 * totals[key[0]]:
            assert key in approx, key
    for key, r in approx.items():
        c = counts.get(key, 0)
        assert c > 0 and c <= r["n"] <= c + 0.001 * totals[key[0]], (key, c, r["n"])
        assert abs(r["share"] - r["n"] / totals[key[0]]) < 1e-12


def test_regional_tags_keep_repeats(spark):
    region_dict = spark.createDataFrame([("North", ["X"]), ("Alpha", ["X"])], "name string, countries array<string>")
    tw = spark.createDataFrame(
        [(1, ["a", "a"], "X"), (1, ["a", "a"], "X"), (2, ["b"], None)], "id bigint, hashtags array<string>, country string"
    ).select("id", F.struct(F.transform("hashtags", lambda t: F.struct(t.alias("text"))).alias("hashtags")).alias("entities"),
             F.struct(F.col("country").alias("country")).alias("place"))
    got = sorted(tuple(r) for r in hashtags.hashtags_by_region(tw, region_dict).collect())
    assert got == [("Alpha", "a", 4), ("Country Not Found", "b", 1)]


def test_approximate_counts_hold_their_bounds_beyond_the_sketch_size(spark):
    """Made-up tag stream with far more distinct tags than the sketch tracks."""
    n = 300_000
    ids = spark.range(n)
    # A skewed stream: about a third of occurrences on one tag, a long tail of ~30,000 rare ones.
    tag = (
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 1, F.concat(F.lit("warm"), (F.col("id") % 20).cast("string")))
        .otherwise(F.concat(F.lit("tail"), (F.col("id") % 30011).cast("string")))
    )
    tweets = ids.select(
        "id",
        F.struct(F.array(F.struct(tag.alias("text"))).alias("hashtags")).alias("entities"),
        F.struct(F.lit("X").alias("country")).alias("place"),
    )
    region_dict = spark.createDataFrame([("North", ["X"])], "name string, countries array<string>")
    exact = {r["hashtag"]: r["n"] for r in hashtags.hashtags_by_region(tweets, region_dict).collect()}
    approx = {r["hashtag"]: r for r in hashtags.approx_top_hashtags(tweets, region_dict).collect()}
    assert len(exact) > 10_000
    for tag_name, c in exact.items():
        if c > 0.01 * n:
            assert tag_name in approx, tag_name
    for tag_name, r in approx.items():
        c = exact.get(tag_name, 0)
        assert c > 0 and c <= r["n"] <= c + 0.001 * n, (tag_name, c, r["n"])
