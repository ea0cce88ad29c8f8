"""Flattening the nested per-country epidemic feed.

The feed delivers one document per reported location: static attributes at
the top level and a ``data`` list with one element per reported day. These
two functions turn it into the two flat relations every other job starts
from. Both are narrow transformations (no shuffle), so they scale with the
number of files and run inside one scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.sources.schemas import FLAT_DAILY_METRICS, STATIC_ATTRIBUTES


def flatten_country_stats(feed: DataFrame) -> DataFrame:
    """One row of static attributes per reported location.

    ``country`` is the location exactly as delivered; the daily list is left
    out, and locations with an empty list are kept like any other.
    """
    return feed.select(
        F.col("location").alias("country"),
        "continent",
        *STATIC_ATTRIBUTES,
    )


def flatten_daily_stats(feed: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per element of each location's daily list, exactly as reported.

    Elements are not de-duplicated and an element without a date is kept, so
    the row count equals the number of elements. Every metric keeps its own
    column, including both per-million death columns. With ``metrics`` only these
    are returned beside country and date, and the scan reads no other daily fields.
    """
    if metrics is not None:
        fields = ["date", *metrics]
        arrays = F.arrays_zip(*[F.col(f"data.{f}") for f in fields])
        return feed.select(F.col("location").alias("country"), F.inline(arrays).alias(*fields))
    element = F.col("d")
    return feed.select(F.col("location").alias("country"), F.explode("data").alias("d")).select(
        "country",
        element["date"].alias("date"),
        element["tests_units"].alias("tests_units"),
        *[element[m].alias(m) for m in FLAT_DAILY_METRICS],
    )
