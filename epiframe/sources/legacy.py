"""Reader for the earlier per-country daily TSV layout.

Per-country daily files carry no country column (the name is in the file
name), quote their dates, spell missing values as ``NULL`` or leave them
empty, and repeat the ``NEW_DEATHS_PER_MILLION`` header where the smoothed
per-million column belongs. The reader maps columns by position, takes the
country from each row's file name, and returns the same daily schema as
:func:`epiframe.sources.feed.flatten_daily_stats`; columns the files lack
come back null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import null_if_missing
from epiframe.sources.schemas import FLAT_DAILY_METRICS

# Columns of a per-country daily file, in file order, under the daily schema's names.
# The thirteenth header repeats NEW_DEATHS_PER_MILLION; its values are a copy of the twelfth.
DAILY_FILE_COLUMNS = [
    "date",
    "total_cases",
    "new_cases",
    "new_cases_smoothed",
    "total_deaths",
    "new_deaths",
    "new_deaths_smoothed",
    "total_cases_per_million",
    "new_cases_per_million",
    "new_cases_smoothed_per_million",
    "total_deaths_per_million",
    "new_deaths_per_million",
    "repeated_new_deaths_per_million",
    "reproduction_rate",
    "icu_patients",
    "icu_patients_per_million",
    "hosp_patients",
    "hosp_patients_per_million",
    "weekly_icu_admissions",
    "weekly_icu_admissions_per_million",
    "weekly_hosp_admissions",
    "weekly_hosp_admissions_per_million",
    "total_tests",
    "new_tests",
    "new_tests_smoothed",
    "total_tests_per_thousand",
    "new_tests_smoothed_per_thousand",
    "tests_per_case",
    "positive_rate",
    "tests_units",
    "stringency_index",
]

DAILY_FILE_SUFFIX = "_daily_stats.tsv"


def read_daily_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read per-country daily TSV files into the flat daily schema.

    Every field is read as text and converted once: missing spellings become
    null, counts written as ``13.0`` parse as doubles, a bad value becomes
    null instead of failing the job. The file name gives the country, with
    underscores read as spaces.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in DAILY_FILE_COLUMNS])
    raw = (
        spark.read.schema(text)
        .option("sep", "\t")
        .option("header", "true")
        .option("enforceSchema", "true")
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("_file"))
    )
    name = F.regexp_replace(F.regexp_replace("_file", r"(\.gz)?$", ""), f"{DAILY_FILE_SUFFIX}$", "")
    present = set(DAILY_FILE_COLUMNS)
    metrics = [
        (null_if_missing(m).try_cast("double") if m in present else F.lit(None).cast("double")).alias(m)
        for m in FLAT_DAILY_METRICS
    ]
    return raw.select(
        F.regexp_replace(name, "_", " ").alias("country"),
        F.try_to_date(null_if_missing("date")).alias("date"),
        null_if_missing("tests_units").alias("tests_units"),
        *metrics,
    )
