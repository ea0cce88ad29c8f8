"""Fixed record types for countries, case records and tweets.

``to_typed`` converts whatever columns a file delivers (often all text) to a
declared record type, field by field, with ``try_cast`` so that a bad value
becomes null instead of failing the job. Whole numbers written as ``13.0``
are read through a decimal first, since casting such text straight to an
integer type gives null and a double would round 64-bit ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import null_if_missing
from epiframe.sources import escaped, readers
from epiframe.sources.schemas import STATIC_ATTRIBUTES, TABLES

COUNTRY_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("total_cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
    ]
    + [T.StructField(a, T.DoubleType()) for a in STATIC_ATTRIBUTES if a != "population"]
)

CASE_RECORD = T.StructType(
    [
        T.StructField("cdc_report_dt", T.DateType()),
        T.StructField("pos_spec_dt", T.DateType()),
        T.StructField("onset_dt", T.DateType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age_from", T.IntegerType()),
        T.StructField("age_to", T.IntegerType()),
        T.StructField("race_ethnicity_combined", T.StringType()),
        T.StructField("hospitalised", T.BooleanType()),
        T.StructField("intensive_care", T.BooleanType()),
        T.StructField("died", T.BooleanType()),
        T.StructField("had_condition", T.BooleanType()),
    ]
)

TWEET_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# The yes/no columns of case files and the fields they fill.
ANSWERS = {"hospitalised": "hosp_yn", "intensive_care": "icu_yn", "died": "death_yn", "had_condition": "medcond_yn"}
AGE_BAND = r"^(\d+) - (\d+) Years$"
OPEN_AGE_BAND = r"^(\d+)\+ Years$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def typed_field(df: DataFrame, field: T.StructField) -> F.Column:
    source = df.schema[field.name].dataType
    c = F.col(field.name)
    if isinstance(field.dataType, _INTEGRAL) and isinstance(source, T.StringType):
        c = c.try_cast("decimal(38,6)")
    return c.try_cast(field.dataType).alias(field.name)


def to_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the fields of ``schema`` from ``df``, each converted to its declared type."""
    return df.select(*[typed_field(df, f) for f in schema.fields])


def country_records(stats: DataFrame, daily: DataFrame) -> DataFrame:
    """Country records: static attributes with the largest cumulative cases and deaths."""
    totals = daily.groupBy("country").agg(
        F.max("total_cases").alias("total_cases"), F.max("total_deaths").alias("deaths")
    )
    rows = stats.join(totals, "country", "left").withColumnRenamed("country", "name")
    return to_typed(rows, COUNTRY_RECORD)


def case_records(records: DataFrame) -> DataFrame:
    """Typed case records from rows of text as a case file has them.

    ``''``, ``NULL`` and ``null`` are missing in every field. ``20 - 29 Years`` fills
    ``age_from`` and ``age_to``, ``80+ Years`` only the first; other age groups, and answers
    other than ``Yes`` and ``No``, are null.
    """
    rows = records.select(*[null_if_missing(F.col(c).cast("string")).alias(c) for c in records.columns])
    age = F.regexp_extract("age_group", AGE_BAND, 1)
    age_from = F.when(age != "", age).otherwise(F.regexp_extract("age_group", OPEN_AGE_BAND, 1))
    rows = rows.withColumn("age_from", age_from).withColumn("age_to", F.regexp_extract("age_group", AGE_BAND, 2))
    for field, column in ANSWERS.items():
        rows = rows.withColumn(field, F.when(F.col(column) == "Yes", "true").when(F.col(column) == "No", "false"))
    return to_typed(rows, CASE_RECORD)


def tweet_records(tweets: DataFrame) -> DataFrame:
    """Typed tweets from rows with ``created_at``, ``id`` and ``text``, the text unchanged.

    Times without an offset are taken as UTC.
    """
    at = F.col("created_at").cast("string")
    zoned = F.when(at.rlike(r"(Z|[+-]\d\d:?\d\d)$"), at).otherwise(F.concat(at, F.lit("Z")))
    return to_typed(tweets.select(zoned.alias("timestamp"), "id", "text"), TWEET_RECORD)


def read_case_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed case records of tab-separated files with a header."""
    columns = T.StructType([T.StructField(c.name, T.StringType()) for c in TABLES["case_records"]])
    return case_records(readers.read_tsv(spark, path, columns))


def read_tweet_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed tweets of files written by ``escaped.write_escaped``, with the columns time, id and text."""
    return tweet_records(escaped.read_escaped(spark, path, ["created_at", "id", "text"]))


def stack_records(**records: DataFrame) -> DataFrame:
    """Records of several types in one table: their ``kind``, and the fields of all types, null where a type lacks one."""
    labelled = [rows.select(F.lit(kind).alias("kind"), "*") for kind, rows in records.items()]
    out = labelled[0]
    for rows in labelled[1:]:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out
