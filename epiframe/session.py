"""Session helpers: shared scratch folders and a local session for trying things out."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Every job that materialises intermediate results, keeps streaming state or
    writes files of its own puts them below this folder, because it is the one
    location all executors and the driver can reach. A local session without the
    setting gets a temporary folder; a cluster has to name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[[^,]*(,[^,]*)?\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="epiframe-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark).rstrip("/"), f"{label}-{uuid.uuid4().hex}")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back: computed once, and safe when executors are lost."""
    folder = new_output_dir(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("epiframe")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
