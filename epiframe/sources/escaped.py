"""Tab-separated text that loses nothing: special characters are written with a backslash.

A tab, line break, carriage return or backslash within a value becomes ``\\t``, ``\\n``,
``\\r`` or ``\\\\``, and a null is ``\\N``. So every line is one row and every tab ends a field,
which lets large files be split, and quotes, edge spaces and empty texts need no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = r"\N"
_ESCAPES = [("\\", r"\\"), ("\t", r"\t"), ("\n", r"\n"), ("\r", r"\r")]


def _escape(value: Column) -> Column:
    out = value.cast("string")
    for character, written in _ESCAPES:
        out = F.replace(out, F.lit(character), F.lit(written))
    return F.coalesce(out, F.lit(NULL))


def _unescape(field: Column) -> Column:
    # No field holds a raw tab, so it can stand for a backslash until the other pairs are read.
    out = F.replace(field, F.lit(r"\\"), F.lit("\t"))
    out = F.replace(out, F.lit(r"\n"), F.lit("\n"))
    out = F.replace(out, F.lit(r"\r"), F.lit("\r"))
    # What is left of backslashes begins a written tab; the two then change places.
    out = F.translate(F.replace(out, F.lit(r"\t"), F.lit("\\")), "\t\\", "\\\t")
    return F.when(field != NULL, out)


def write_escaped(df: DataFrame, path: str) -> None:
    """Write ``df`` as text files, each with a line of column names first."""
    line = F.concat_ws("\t", *[_escape(F.col(c)) for c in df.columns])
    df.select(line.alias("\t".join(df.columns))).write.options(
        header="true", sep="\n", quote="", escapeQuotes="false", emptyValue="",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)


def read_escaped(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All fields of the files at ``path`` as text, under the names ``columns``; missing fields are null."""
    lines = spark.read.text(path, lineSep="\n").where(F.col("value") != "\t".join(columns))
    fields = F.split("value", "\t", -1)
    return lines.select(*[_unescape(F.get(fields, F.lit(i))).alias(c) for i, c in enumerate(columns)])
