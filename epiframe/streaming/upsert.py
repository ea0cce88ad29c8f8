"""A current-state table of snapshots, merged batch by batch.

The table is a folder holding one folder of Parquet per merge and a
``_commits`` log naming, for each version, the folder that holds it. A merge reads the newest committed version,
combines it with the batch, keeps the newest row per country, writes the
result as the next version and then commits it; earlier versions stay as
history. Because "newest" is a deterministic maximum, the result does
not depend on how rows are split into batches or on their order, and
merging the same batch twice changes nothing. State is one row per
country, so each merge costs the batch plus a bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.operators.snapshots import newest_per
from epiframe.streaming.commits import committed, publish

CURRENT_COLUMNS = [
    "country",
    "feed",
    "updated",
    "cases",
    "todayCases",
    "deaths",
    "todayDeaths",
    "recovered",
    "todayRecovered",
    "population",
    "casesPerOneMillion",
]


def _committed(spark: SparkSession, table_dir: str):
    """The newest (version, folder) of the commit log, or None before the first merge."""
    return (committed(spark, table_dir) or [None])[-1]


def committed_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest version whose write finished; None before the first merge."""
    head = _committed(spark, table_dir)
    return None if head is None else head[0]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of the table, or None before the first merge."""
    head = _committed(spark, table_dir)
    if head is None:
        return None
    return spark.read.parquet(head[1]).select(*CURRENT_COLUMNS)


def upsert_latest_snapshots(spark: SparkSession, table_dir: str, batch: DataFrame) -> int:
    """Merge ``batch`` into the table; a stale row never replaces a newer one.

    The merged table is written to a new folder of its own and only then
    recorded in the commit log, so a merge that dies half-way leaves the
    previous version current; its unfinished folder is never read and never
    removed. If another merge took the version meanwhile, this one fails and can be
    repeated. Returns the version written.
    """
    head = _committed(spark, table_dir)
    rows = batch.select(*CURRENT_COLUMNS)
    if head is not None:
        rows = rows.unionByName(spark.read.parquet(head[1]).select(*CURRENT_COLUMNS))
    version = 1 if head is None else head[0] + 1
    publish(newest_per(rows, ["country"]).select(*CURRENT_COLUMNS), table_dir, version)
    return version
