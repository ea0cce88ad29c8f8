"""Who shapes the discussion: accounts scored by who mentions them."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.session import new_output_dir, stored

MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"


def mentions(tweets: DataFrame) -> DataFrame:
    """``author``, ``mentioned`` and ``weight``, the number of the author's tweets with that mention.

    Names are in lower case. Copies of a tweet count once, tweets without an author not at
    all. An author who mentions nobody has one row in which ``mentioned`` is null.
    """
    named = tweets.where("user.screen_name is not null").select(
        "id", F.lower("user.screen_name").alias("author"),
        F.explode_outer(F.regexp_extract_all("text", F.lit(MENTION), F.lit(1))).alias("mentioned"),
    )
    return (
        named.select("id", "author", F.lower("mentioned").alias("mentioned")).distinct()
        .groupBy("author", "mentioned").agg(F.count("*").alias("weight"))
    )


def influential_accounts(tweets: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Every account with its number of ``mentions`` by others and its ``score``; the scores add up to 1.

    An account passes the share ``damping`` of its score on to those it mentions, in
    proportion to how often it does, and the rest to all accounts alike. Accounts that
    mention nobody pass everything on to all alike.

    What goes to all alike only scales the scores. So every account starts with 1, each
    step passes on just what the step before brought, and the sums are scaled at the end.
    The steps shrink by ``damping`` at least, and much faster where mentions rarely lead
    back; they end when one brings less than ``tolerance`` of all scores. Each step is
    stored, so a lost executor costs no more than the step under way.
    """
    spark = tweets.sparkSession
    counted = stored(mentions(tweets), "mentions")
    between = counted.where("author <> mentioned")
    totals = between.groupBy("author").agg(F.sum("weight").alias("total"))
    shares = stored(
        between.join(totals, "author").select("author", "mentioned", (damping * F.col("weight") / F.col("total")).alias("share")),
        "mention_shares",
    )
    names = counted.select("author").union(counted.select("mentioned").where("mentioned is not null")).toDF("account")
    steps, schema = new_output_dir(spark, "influence"), "account string, score double"
    step, brought = names.distinct().withColumn("score", F.lit(1.0)), None
    folders: list[str] = []
    while True:
        folders.append(posixpath.join(steps, f"step{len(folders):03d}"))
        step.write.parquet(folders[-1])
        step = spark.read.schema(schema).parquet(folders[-1])
        now = step.agg(F.sum("score")).first()[0] or 0.0
        brought = now if brought is None else brought
        if now <= tolerance * brought:
            break
        passed = step.join(shares, step["account"] == shares["author"])
        step = passed.groupBy(F.col("mentioned").alias("account")).agg(F.sum(F.col("score") * F.col("share")).alias("score"))
    scores = stored(spark.read.schema(schema).parquet(*folders).groupBy("account").agg(F.sum("score").alias("score")), "scores")
    received = between.groupBy(F.col("mentioned").alias("account")).agg(F.sum("weight").alias("mentions"))
    whole = scores.agg(F.sum("score")).scalar()
    return scores.join(received, "account", "left").select(
        "account", F.coalesce("mentions", F.lit(0).cast("bigint")).alias("mentions"), (F.col("score") / whole).alias("score")
    )
