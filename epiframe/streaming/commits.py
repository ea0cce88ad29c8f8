"""A small commit log for tables published folder by folder.

A writer puts its rows into a new folder and records that folder under a version
only once it is complete. Readers follow the log, so they never see half-written
folders, and nothing written earlier is removed.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _entries(spark: SparkSession, table_dir: str) -> list:
    """Log entries, oldest version first; of several entries for a version, the earliest counts."""
    try:
        log = spark.read.schema("version bigint, at bigint, folder string").json(posixpath.join(table_dir, "_commits"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    first: dict = {}
    for row in log.orderBy("version", "at", "folder").collect():
        first.setdefault(row["version"], row)
    return list(first.values())


def committed(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """``(version, folder path)`` of every complete version, oldest first."""
    return [(e["version"], posixpath.join(table_dir, e["folder"])) for e in _entries(spark, table_dir)]


def publish(rows: DataFrame, table_dir: str, version: int, replay: bool = False) -> str:
    """Write ``rows`` as ``version`` and commit it; returns the folder that holds the version.

    A version that is already taken is an error, or with ``replay`` left as it is:
    the rows of a repeated batch are the same.
    """
    spark = rows.sparkSession
    folder = f"v{version:08d}-{uuid.uuid4().hex}"
    rows.write.parquet(posixpath.join(table_dir, folder))
    if version not in dict(committed(spark, table_dir)):
        entry = spark.createDataFrame([(version, time.time_ns(), folder)], "version bigint, at bigint, folder string")
        entry.coalesce(1).write.mode("append").json(posixpath.join(table_dir, "_commits"))
    kept = dict(committed(spark, table_dir))[version]
    if kept != posixpath.join(table_dir, folder) and not replay:
        raise RuntimeError(f"version {version} of {table_dir} was written by someone else; merge again")
    return kept
