"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from epiframe.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    table_folder: bool = False,
) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files that arrive for it in ``folder``.

    A delivery is a file or a folder of part files named like the table
    (``name.parquet``, later ``name*.parquet``); other tables are left alone. With
    ``table_folder`` every file landing in ``name.parquet/`` is a delivery, even if the
    folder is still empty when the stream starts.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if table_folder:
        return reader.parquet(table_path(folder, name))
    return reader.parquet(posixpath.join(folder, f"{name}*.parquet"))
