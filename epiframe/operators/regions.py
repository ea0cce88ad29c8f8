"""Region membership: which countries make up each region.

The region dictionary is a handful of rows, each with a list of member
names. Exploding it gives a small relation that the jobs join to their
facts. Those joins carry no broadcast hint: Spark's own size check
(``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
execution) broadcasts the relation while it is small and falls back to a
shuffle join when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_FOUND = "Country Not Found"


def region_members(region_dict: DataFrame) -> DataFrame:
    """One row per distinct (region, country) pair named in the dictionary."""
    return (
        region_dict.select(F.col("name").alias("region"), F.explode("countries").alias("country"))
        .where(F.col("country").isNotNull())
        .distinct()
    )


def country_regions(region_dict: DataFrame) -> DataFrame:
    """One region per country: the first by name when several regions list it."""
    return region_members(region_dict).groupBy("country").agg(F.min("region").alias("region"))


def with_region(df: DataFrame, region_dict: DataFrame, on: str = "country", how: str = "inner"):
    """Add ``region`` to ``df`` by exact match of column ``on`` with a member name."""
    regions = country_regions(region_dict).withColumnRenamed("country", on)
    return df.join(regions, on, how)


def assign_region(tweets: DataFrame, region_dict: DataFrame, default: str = NOT_FOUND) -> DataFrame:
    """Label each geotagged tweet with the region of its place's country.

    Tweets without a place are dropped; a country that no region lists, or a
    null country, gets ``default``. Repeated tweets stay repeated.
    """
    geotagged = tweets.where(F.col("place").isNotNull()).select(
        "id", F.col("place.country").alias("country")
    )
    return with_region(geotagged, region_dict, how="left").select(
        "id", "country", F.coalesce("region", F.lit(default)).alias("region")
    )


def filter_region(stats: DataFrame, region_dict: DataFrame, region: str = "Amber Coast") -> DataFrame:
    """The reported locations that the named region lists, whatever other regions say."""
    members = region_members(region_dict).where(F.col("region") == F.lit(region)).select("country")
    return stats.join(members, "country", "left_semi").select("country", "continent", "population")
