"""Message-broker jobs: relay a topic, tail a stream and publish text lines.

Records carry the broker's columns (topic, partition, offset, key, value).
Source and sink formats are parameters: ``kafka`` on a cluster with the
Kafka connector, or any file format, which is how they run where no broker
is reachable. Streaming sinks are checkpointed, and the file sink's commit
log makes each record land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe.functions.columns import decode_utf8
from epiframe.sources.tables import read_table_stream

BROKER_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def broker_stream(
    spark: SparkSession, source_format: str = "kafka", options: dict | None = None, folder: str | None = None
) -> DataFrame:
    """Open a stream of broker records in the given source format.

    ``kafka`` reads from the brokers named in ``options`` (``kafka.bootstrap.servers``,
    ``subscribe`` ...); ``parquet`` watches ``folder`` for ``broker_records*.parquet``
    files carrying the same columns. Either way the stream has the broker's columns.
    """
    if source_format == "parquet":
        if folder is None:
            raise ValueError("a parquet broker stream needs a folder")
        return read_table_stream(spark, folder, "broker_records").select(*BROKER_COLUMNS)
    reader = spark.readStream.format(source_format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*BROKER_COLUMNS)


DEFAULT_RELAY_TRIGGER = {"processingTime": "1 second"}


def as_text(records: DataFrame) -> DataFrame:
    """Topic, partition and offset as given; key and value decoded as UTF-8 text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )


def _start(
    df: DataFrame, sink_format: str, checkpoint: str, trigger: dict | None, options: dict | None
) -> StreamingQuery:
    writer = df.writeStream.format(sink_format).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(**(trigger or DEFAULT_RELAY_TRIGGER)).start()


def relay_stream(
    records: DataFrame,
    checkpoint: str,
    source_topic: str = "covid-snapshots",
    target_topic: str = "covid-snapshots-relay",
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Copy every record of ``source_topic`` to ``target_topic`` with key and value as text.

    The relay is a filter and a projection, so with Kafka on both ends it can
    also run with ``trigger={"continuous": "1 second"}``; the default is a
    micro-batch every second, which works with any source and sink.
    """
    relayed = (
        as_text(records.where(F.col("topic") == F.lit(source_topic)))
        .withColumn("topic", F.lit(target_topic))
        .select("partition", "offset", "topic", "key", "value")
    )
    if sink_format == "kafka":
        # A Kafka sink would take the source's partition number as the target's.
        relayed = relayed.drop("partition", "offset")
    return _start(relayed, sink_format, checkpoint, trigger, sink_options)


def tail_stream(
    records: DataFrame,
    checkpoint: str,
    sink_format: str = "console",
    sink_options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit topic, partition, offset, key and value of every record."""
    return _start(as_text(records), sink_format, checkpoint, trigger, sink_options)


def lines_of(records: DataFrame, source_topic: str = "tweets-raw", target_topic: str = "lines") -> DataFrame:
    """Each non-empty line of the topic's values as a keyless record for ``target_topic``.

    Values are split at newline characters; lines of only spaces are kept and
    null values give nothing.
    """
    text = records.where(F.col("topic") == F.lit(source_topic)).select(decode_utf8("value").alias("v"))
    lines = text.select(F.explode(F.split("v", "\n")).alias("value")).where(F.col("value") != "")
    return lines.select(
        F.lit(target_topic).alias("topic"), F.lit(None).cast("string").alias("key"), "value"
    )


def publish_lines(
    records: DataFrame,
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    path: str | None = None,
    source_topic: str = "tweets-raw",
    target_topic: str = "lines",
) -> DataFrame:
    """Publish each non-empty line of raw tweet text to ``target_topic``; returns what was sent."""
    lines = lines_of(records, source_topic, target_topic)
    writer = lines.write.format(sink_format)
    for k, v in (sink_options or {}).items():
        writer = writer.option(k, v)
    if path is None:
        writer.save()
    else:
        writer.save(path)
    return lines


def live_publish_lines(
    records: DataFrame,
    checkpoint: str,
    source_topic: str = "tweets-raw",
    target_topic: str = "lines",
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep publishing the non-empty lines of raw tweet text while records arrive.

    The checkpoint remembers which records are done. With a file sink, whose log names the
    files of every finished batch, no line is lost or doubled after a restart; a Kafka sink
    can repeat those of the batch that was under way.
    """
    return _start(lines_of(records, source_topic, target_topic), sink_format, checkpoint, trigger, sink_options)
