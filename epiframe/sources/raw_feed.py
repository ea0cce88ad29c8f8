"""Loading the feed as its publisher delivers it: one JSON object with a key for every country."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.sources import feed
from epiframe.sources.schemas import TABLES


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed's documents at ``path`` as one row per key, with the columns of the feed table.

    A document is read whole, since its line breaks mean nothing, and split into one piece
    of JSON text per country. The pieces are dealt out before their fields are parsed, so a
    task holds the daily figures of its own countries only. ``location`` is the key;
    fields that a country lacks are null, unknown ones are left out.
    """
    documents = spark.read.text(path, wholetext=True)
    countries = documents.select(F.explode(F.from_json("value", "map<string,string>")).alias("country", "json"))
    fields = T.StructType([f for f in TABLES["country_feed"] if f.name != "location"])
    parsed = countries.repartition("country").select("country", F.from_json("json", fields).alias("f"))
    return parsed.select(F.col("country").alias("location"), "f.*")


def ingest_raw_feed(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write the raw feed as a table of static attributes and a table of daily figures; return a summary of both.

    ``out_dir`` gets the Parquet folders ``countries`` (one row per key) and ``daily`` (one
    row per reported day, repeated days and missing dates included). The summary has one
    row per country: its number of days, their first and last date, and how many values
    they hold.
    """
    static, daily = posixpath.join(out_dir, "countries"), posixpath.join(out_dir, "daily")
    raw = read_raw_feed(spark, path)
    raw.drop("data").withColumnRenamed("location", "country").write.parquet(static)
    feed.flatten_daily_stats(raw).write.parquet(daily)

    rows = spark.read.parquet(daily)
    filled = sum((F.col(c).isNotNull().cast("bigint") for c in rows.columns if c != "country"), F.lit(0).cast("bigint"))
    days = rows.groupBy("country").agg(
        F.count("*").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum(filled).alias("filled")
    )
    countries = spark.read.parquet(static).select("country", "iso_code", "continent", "population")
    return countries.join(days, "country", "left").fillna(0, ["days", "filled"])
