"""Generic readers: tab-separated and JSON files with fixed schemas, and small in-memory dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TSV_OPTIONS = {"sep": "\t", "header": "true", "nullValue": "NULL"}


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read tab-separated files with a header, every missing spelling (``NULL``) as null."""
    reader = spark.read.schema(schema).options(**TSV_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines (or one array per file) with a fixed schema."""
    return spark.read.schema(schema).json(path)


def dimension_table(spark: SparkSession, data, key: str = "key", value: str = "value") -> DataFrame:
    """Turn a caller's small collection into a relation.

    A list gives one ``key`` column; a mapping gives ``key`` and ``value``; a
    mapping of lists gives one row per (key, element). Only for dictionaries
    that fit on the driver — region lists, border lists, term lists.
    """
    if isinstance(data, dict):
        values = list(data.values())
        if values and all(isinstance(v, (list, tuple, set)) for v in values):
            rows = [(k, list(v)) for k, v in data.items()]
            nested = spark.createDataFrame(rows, f"`{key}` string, `{value}` array<string>")
            return nested.select(key, F.explode(value).alias(value))
        return spark.createDataFrame(
            [(k, None if v is None else str(v)) for k, v in data.items()], f"`{key}` string, `{value}` string"
        )
    return spark.createDataFrame([(None if v is None else str(v),) for v in data], f"`{key}` string")
