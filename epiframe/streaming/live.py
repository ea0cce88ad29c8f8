"""Live jobs: regional totals and hashtag counts kept current while input keeps arriving.

Both are Structured Streaming queries with their state and progress in a
checkpoint folder, so a stopped query restarts where it left off without
counting anything twice. Each micro-batch is published with ``foreachBatch``
into a new folder and then entered in a commit log under the batch's number; a
batch re-run after a failure leaves a finished entry as it is, and readers see
only finished ones. Readers take the newest batch (totals) or the newest value
per key (counts), the latter starting from a periodically compacted copy.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epiframe.operators import snapshots as snap
from epiframe.operators.hashtags import regional_tags
from epiframe.streaming.commits import committed
from epiframe.streaming.commits import publish as publish_rows

DEFAULT_REFRESH = {"processingTime": "10 minutes"}


def _newest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of the newest finished batch."""
    return spark.read.parquet(committed(spark, table_dir)[-1][1])


def totals_from_current(current: DataFrame) -> DataFrame:
    """The live report from the current table (one newest row per feed and country)."""
    labelled = current.select(F.col("feed").alias("region"), "country", "updated", *snap.COUNTS)
    as_of = F.timestamp_millis(labelled.agg(F.max("updated")).scalar())
    return snap.append_total_row(snap.region_totals(labelled)).withColumn("as_of", as_of)


def live_region_totals(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the regional live totals current from a stream of snapshot rows.

    The state is the newest snapshot per (feed, country) — bounded by the
    number of countries, so no watermark is needed — and each trigger
    (every 10 minutes by default) republishes the whole regional table.
    """
    cols = ["feed", "country", "updated", *snap.COUNTS]
    current = snap.newest_per(stream.select(*cols), ["feed", "country"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_rows(totals_from_current(batch), out_dir, batch_id, replay=True)

    return (
        current.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_REFRESH))
        .start()
    )


def read_live_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published regional table."""
    return _newest(spark, out_dir)


def live_hashtag_counts(
    stream: DataFrame,
    region_dict: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep per-region hashtag counts current from a stream of tweets.

    Tweets are joined to the fixed region table as they arrive and counted
    per (region, hashtag) in update mode; each batch publishes only the keys
    whose counts changed, under ``changes/``. Every ``compact_every`` batches
    the full current table is also written under ``compacted/``, so a reader
    needs the newest compacted table and at most that many batches of changes.
    """
    counts = regional_tags(stream, region_dict).groupBy("region", "hashtag").agg(F.count("*").alias("n"))
    changes_dir = posixpath.join(out_dir, "changes")
    compacted_dir = posixpath.join(out_dir, "compacted")

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_rows(batch, changes_dir, batch_id, replay=True)
        if compact_every and batch_id % compact_every == compact_every - 1:
            spark = batch.sparkSession
            current = _fold_counts(spark, out_dir, upto=batch_id).drop("batch_id")
            publish_rows(current, compacted_dir, batch_id, replay=True)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def _fold_counts(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The newest count per key: the newest compacted table plus the changes published after it."""
    def finished(name: str) -> list[tuple[int, str]]:
        found = committed(spark, posixpath.join(out_dir, name))
        return [(batch, path) for batch, path in found if upto is None or batch <= upto]

    base = finished("compacted")[-1:]
    since = base[0][0] if base else -1
    parts = [*base, *((batch, path) for batch, path in finished("changes") if batch > since)]
    rows = None
    for batch, path in parts:
        part = spark.read.parquet(path).select("region", "hashtag", "n", F.lit(batch).alias("batch_id"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("region", "hashtag").agg(F.max_by("n", "batch_id").alias("n"), F.max("batch_id").alias("batch_id"))


def read_live_hashtag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count of every (region, hashtag)."""
    return _fold_counts(spark, out_dir).select("region", "hashtag", "n")


RATE_COLUMNS = [
    "country", "updated", "cases", "population", "todayCases", "casesPerOneMillion",
    "todayDeaths", "deathsPerOneMillion", "todayRecovered", "recoveredPerOneMillion",
]


def live_rate_change(
    stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, lateness: str = "2 days"
) -> StreamingQuery:
    """Keep the day-over-day rate changes current from a stream of snapshot rows.

    The streaming state is the newest snapshot per country and UTC day, grouped
    on a one-day event-time window so the watermark (``lateness``) evicts old
    days: state stays at a few days of countries. Each batch merges its
    changed rows into a two-day current table (a new folder per attempt) and
    republishes the rate changes computed from it.
    """
    rows = stream.select(*RATE_COLUMNS).withColumn("event_time", F.timestamp_millis("updated"))
    fields = F.struct(*[c for c in RATE_COLUMNS if c != "country"])
    daily = (
        rows.withWatermark("event_time", lateness)
        .groupBy("country", F.window("event_time", "1 day").alias("day"))
        .agg(F.max(fields).alias("s"))
        .select("country", *[F.col(f"s.{c}").alias(c) for c in RATE_COLUMNS if c != "country"])
    )
    state_dir = posixpath.join(out_dir, "current")
    changes_dir = posixpath.join(out_dir, "changes")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Every batch writes its state, so the previous state is batch_id - 1's.
        previous = dict(committed(spark, state_dir)).get(batch_id - 1)
        merged = batch.select(*RATE_COLUMNS)
        if previous is not None:
            merged = merged.unionByName(spark.read.parquet(previous).select(*RATE_COLUMNS))
        day = F.floor(F.col("updated") / F.lit(86_400_000))
        current = snap.newest_per(merged.withColumn("day", day), ["country", "day"])
        last_day = current.agg(F.max("day")).first()[0]
        current = current.where(F.col("day") >= F.lit(last_day) - 1).select(*RATE_COLUMNS)
        written = spark.read.parquet(publish_rows(current, state_dir, batch_id, replay=True))
        publish_rows(snap.snapshot_rate_change(written), changes_dir, batch_id, replay=True)

    return (
        daily.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_REFRESH))
        .start()
    )


def read_live_rate_change(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published rate changes."""
    return _newest(spark, posixpath.join(out_dir, "changes"))
