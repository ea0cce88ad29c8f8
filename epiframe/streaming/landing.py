"""Landing of live snapshot messages: typed rows for readable ones, a quarantine for the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TYPES = {"country": "string", "updated": "bigint", "cases": "bigint"}
LANDED = "partition int, offset bigint, country string, updated bigint, cases bigint, key binary, value binary, status string"


def read_messages(records: DataFrame) -> DataFrame:
    """Every record with its ``status``, the fields of an accepted one and the raw key and value of a rejected one.

    A message is accepted if it is one JSON object in valid UTF-8 with a text that isn't
    empty as ``country`` and whole numbers of 64 bits as ``updated`` and ``cases``. Values
    of another type are not converted, and an object with a repeated field is not accepted.
    """
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    # The parser stops after the first value. Put into a list before a mark that no message
    # can hold, the message is followed by that mark only if nothing else stands after it.
    mark = F.sha2("value", 256)
    parsed = records.withColumn("parsed", F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))))
    accepted = F.try_variant_get("parsed", "$[1]", "string") == mark
    fields = {}
    for name, kind in TYPES.items():
        found = F.try_variant_get("parsed", f"$[0].{name}", "variant")
        accepted &= F.schema_of_variant(found) == kind.upper()
        fields[name] = F.try_variant_get("parsed", f"$[0].{name}", kind)
    accepted = F.coalesce(accepted & (fields["country"] != ""), F.lit(False))
    return parsed.withColumn("accepted", accepted).select(
        "partition", "offset", *[F.when(F.col("accepted"), value).alias(name) for name, value in fields.items()],
        *[F.when(~F.col("accepted"), F.col(c)).alias(c) for c in ("key", "value")],
        F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("status"),
    )


def land_live_snapshots(
    records: DataFrame, out_dir: str, checkpoint: str, topic: str = "covid-snapshots", trigger: dict | None = None
) -> StreamingQuery:
    """Land the messages of ``topic`` while they arrive, each exactly once.

    One pass over the records fills both tables, which are the partitions ``accepted`` and
    ``rejected`` of ``out_dir``. The checkpoint keeps the progress, and the sink's log names
    the files of finished batches, so a restart neither loses nor repeats a message.
    """
    return (
        read_messages(records.where(F.col("topic") == topic))
        .writeStream.format("parquet").partitionBy("status")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"})).start()
    )


def _landed(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    return spark.read.schema(LANDED).parquet(out_dir).where(F.col("status") == status)


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table: position in the topic and fields of every accepted message."""
    return _landed(spark, out_dir, "accepted").select("partition", "offset", *TYPES)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table: position in the topic, raw key and raw value of every rejected message."""
    return _landed(spark, out_dir, "rejected").select("partition", "offset", "key", "value")
