import glob
import os
import shutil

import pytest

from epiframe.operators import hashtags, snapshots
from epiframe.plans import jobs
from epiframe.sources.schemas import BROKER_RECORDS, SNAPSHOTS, TWEETS
from epiframe.sources.tables import read_table_stream
from epiframe.streaming import broker, commits, live, upsert


def drop_file(spark, rows, schema, folder, name):
    """Land ``rows`` as one Parquet file called ``name`` in ``folder``, as a delivery would."""
    staging = folder + "-staging-" + name
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staging)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, name))


def snap(feed, country, updated, cases):
    return {
        "feed": feed, "country": country, "updated": updated, "cases": cases, "todayCases": 1, "deaths": 0,
        "todayDeaths": 0, "recovered": None, "todayRecovered": 0, "population": 100,
    }


def test_live_totals_count_each_country_once_across_restarts(spark, scratch):
    source = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    drop_file(spark, [snap("F", "A", 1, 10), snap("F", "B", 1, 5)], SNAPSHOTS, source, "snapshots_1.parquet")
    once = {"availableNow": True}
    live.live_region_totals(read_table_stream(spark, source, "snapshots"), out, ckpt, once).awaitTermination()
    first = {r["region"]: r["total_cases"] for r in live.read_live_totals(spark, out).collect()}
    assert first == {"F": 15, "Total": 15}
    drop_file(spark, [snap("F", "A", 2, 12), snap("F", "A", 0, 3)], SNAPSHOTS, source, "snapshots_2.parquet")
    live.live_region_totals(read_table_stream(spark, source, "snapshots"), out, ckpt, once).awaitTermination()
    streamed = live.read_live_totals(spark, out)
    assert {r["region"]: r["total_cases"] for r in streamed.collect()} == {"F": 17, "Total": 17}
    batch = snapshots.live_totals_report(spark.read.schema(SNAPSHOTS).parquet(os.path.join(source, "*.parquet")))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def tweet(i, tags, country):
    return {"id": i, "text": "", "lang": "en", "entities": {"hashtags": [{"text": t} for t in tags]},
            "place": {"country": country}}


def test_live_hashtag_counts_restart_matches_batch(spark, scratch):
    region_dict = spark.createDataFrame([("North", ["X"])], "name string, countries array<string>")
    source = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    once = {"availableNow": True}
    drop_file(spark, [tweet(1, ["A", "b"], "X"), tweet(2, ["a"], "Q")], TWEETS, source, "tweets_1.parquet")
    live.live_hashtag_counts(read_table_stream(spark, source, "tweets"), region_dict, out, ckpt, once).awaitTermination()
    drop_file(spark, [tweet(1, ["A", "b"], "X"), tweet(3, ["a", "a"], "X")], TWEETS, source, "tweets_2.parquet")
    live.live_hashtag_counts(read_table_stream(spark, source, "tweets"), region_dict, out, ckpt, once).awaitTermination()
    got = sorted(map(tuple, live.read_live_hashtag_counts(spark, out).collect()))
    all_tweets = spark.read.schema(TWEETS).parquet(os.path.join(source, "*.parquet"))
    expected = sorted(map(tuple, hashtags.hashtags_by_region(all_tweets, region_dict).collect()))
    assert got == expected
    assert ("North", "a", 4) in got


def test_compacted_counts_equal_uncompacted(spark, scratch):
    region_dict = spark.createDataFrame([("North", ["X"])], "name string, countries array<string>")
    source = os.path.join(scratch, "in")
    once = {"availableNow": True}
    results = []
    for every in (1, 0):
        out, ckpt = os.path.join(scratch, f"out{every}"), os.path.join(scratch, f"ckpt{every}")
        for i in range(3):
            name = f"tweets_{i}.parquet"
            if not os.path.exists(os.path.join(source, name)):
                drop_file(spark, [tweet(i, ["a", f"t{i}"], "X"), tweet(10 + i, ["a"], "Y")], TWEETS, source, name)
            stream = read_table_stream(spark, source, "tweets", max_files_per_trigger=1)
            live.live_hashtag_counts(stream, region_dict, out, ckpt, once, compact_every=every).awaitTermination()
        results.append(sorted(map(tuple, live.read_live_hashtag_counts(spark, out).collect())))
    assert os.path.isdir(os.path.join(scratch, "out1", "compacted"))
    assert results[0] == results[1]
    assert ("North", "a", 3) in results[0] and ("Country Not Found", "a", 3) in results[0]


def record(topic, partition, offset, key, value):
    return {"topic": topic, "partition": partition, "offset": offset, "key": key, "value": value}


def test_relay_survives_restart_without_duplicates(spark, scratch):
    source = os.path.join(scratch, "in")
    sink, ckpt = os.path.join(scratch, "relay"), os.path.join(scratch, "ckpt")
    # Made-up broker records, including bytes that are not valid UTF-8.
    first = [record("covid-snapshots", 0, 1, b"k", b"{}"), record("alerts", 0, 2, None, b"x")]
    second = [record("covid-snapshots", 1, 1, None, b"\xffok"), record("covid-snapshots", 0, 3, b"", None)]
    opts = {"path": sink}
    once = {"availableNow": True}
    drop_file(spark, first, BROKER_RECORDS, source, "broker_records_1.parquet")
    broker.relay_stream(read_table_stream(spark, source, "broker_records"), ckpt, sink_format="parquet",
                        sink_options=opts, trigger=once).awaitTermination()
    drop_file(spark, second, BROKER_RECORDS, source, "broker_records_2.parquet")
    broker.relay_stream(read_table_stream(spark, source, "broker_records"), ckpt, sink_format="parquet",
                        sink_options=opts, trigger=once).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("partition", "offset", "topic", "key", "value").collect())
    assert got == [
        (0, 1, "covid-snapshots-relay", "k", "{}"),
        (0, 3, "covid-snapshots-relay", "", None),
        (1, 1, "covid-snapshots-relay", None, "�ok"),
    ]


def test_published_lines_survive_restart_without_duplicates(spark, scratch):
    source, sink, ckpt = (os.path.join(scratch, d) for d in ("in", "lines", "ckpt"))
    # Made-up raw tweet text; the second delivery arrives after a stop, the last start finds nothing new.
    deliveries = [[record("tweets-raw", 0, 1, b"k", b"a\n\n  \na"), record("alerts", 0, 2, None, b"x")],
                  [record("tweets-raw", 0, 3, None, b"b\xff\n"), record("tweets-raw", 0, 4, None, None)], []]
    for i, rows in enumerate(deliveries):
        if rows:
            drop_file(spark, rows, BROKER_RECORDS, source, f"broker_records_{i}.parquet")
        broker.live_publish_lines(read_table_stream(spark, source, "broker_records"), ckpt, sink_format="parquet",
                                  sink_options={"path": sink}, trigger={"availableNow": True}).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).select("topic", "key", "value").collect())
    assert got == [("lines", None, v) for v in ("  ", "a", "a", "b\ufffd")]


def test_lines_of_raw_text(spark):
    # Made-up raw tweet text split across lines.
    df = spark.createDataFrame(
        [record("tweets-raw", 0, 1, None, b"a\n\n  \nb\n"), record("tweets-raw", 0, 2, None, None),
         record("alerts", 0, 3, None, b"c")],
        BROKER_RECORDS,
    )
    assert [r["value"] for r in broker.lines_of(df).collect()] == ["a", "  ", "b"]


SNAP_COLUMNS = upsert.CURRENT_COLUMNS


def current_row(country, updated, cases, feed="F"):
    return (country, feed, updated, cases, 0, 0, 0, None, 0, 10, 1.0)


def test_upsert_is_order_free_and_idempotent(spark, scratch):
    schema = ("country string, feed string, updated bigint, cases bigint, todayCases bigint, deaths bigint, "
              "todayDeaths bigint, recovered bigint, todayRecovered bigint, population bigint, casesPerOneMillion double")
    rows = [current_row("A", 1, 10), current_row("A", 3, 30), current_row("A", 3, 31), current_row("B", 2, 5),
            current_row("B", 2, 5)]
    one = os.path.join(scratch, "one")
    upsert.upsert_latest_snapshots(spark, one, spark.createDataFrame(rows, schema))
    split = os.path.join(scratch, "split")
    for batch in ([rows[1], rows[3]], [rows[0]], [rows[2], rows[4]], [rows[0]]):
        upsert.upsert_latest_snapshots(spark, split, spark.createDataFrame(batch, schema))
    a = sorted(map(tuple, upsert.read_current(spark, one).collect()))
    b = sorted(map(tuple, upsert.read_current(spark, split).collect()))
    assert a == b and [r[3] for r in a] == [31, 5]
    upsert.upsert_latest_snapshots(spark, one, spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, upsert.read_current(spark, one).collect())) == a


def test_table_folder_deliveries_are_picked_up(spark, scratch):
    table = os.path.join(scratch, "in", "snapshots.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    once = {"availableNow": True}
    spark.createDataFrame([snap("F", "A", 1, 10)], SNAPSHOTS).write.mode("append").parquet(table)
    stream = read_table_stream(spark, os.path.join(scratch, "in"), "snapshots", table_folder=True)
    live.live_region_totals(stream, out, ckpt, once).awaitTermination()
    spark.createDataFrame([snap("F", "A", 2, 12), snap("F", "B", 2, 5)], SNAPSHOTS).write.mode("append").parquet(table)
    stream = read_table_stream(spark, os.path.join(scratch, "in"), "snapshots", table_folder=True)
    live.live_region_totals(stream, out, ckpt, once).awaitTermination()
    assert {r["region"]: r["total_cases"] for r in live.read_live_totals(spark, out).collect()} == {"F": 17, "Total": 17}


def test_an_unfinished_merge_is_ignored(spark, scratch):
    schema = ("country string, feed string, updated bigint, cases bigint, todayCases bigint, deaths bigint, "
              "todayDeaths bigint, recovered bigint, todayRecovered bigint, population bigint, casesPerOneMillion double")
    table = os.path.join(scratch, "current")
    upsert.upsert_latest_snapshots(spark, table, spark.createDataFrame([current_row("A", 1, 10)], schema))
    # A made-up leftover of a merge that died before committing: a folder for version 2 with stale rows.
    leftover = os.path.join(table, "v00000002-unfinished")
    spark.createDataFrame([current_row("A", 0, 99)], schema).write.parquet(leftover)
    assert [r["cases"] for r in upsert.read_current(spark, table).collect()] == [10]
    assert upsert.upsert_latest_snapshots(spark, table, spark.createDataFrame([current_row("B", 1, 5)], schema)) == 2
    assert sorted((r["country"], r["cases"]) for r in upsert.read_current(spark, table).collect()) == [("A", 10), ("B", 5)]
    assert os.path.isdir(leftover)


def test_a_replayed_batch_is_read_once(spark, scratch):
    source = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    drop_file(spark, [snap("F", "A", 1, 10), snap("F", "B", 1, 5)], SNAPSHOTS, source, "snapshots_1.parquet")
    live.live_region_totals(read_table_stream(spark, source, "snapshots"), out, ckpt, {"availableNow": True}).awaitTermination()
    before = sorted(map(tuple, live.read_live_totals(spark, out).collect()))
    # A made-up leftover of an attempt that died half-way: a folder with one of the rows, never committed.
    half = spark.createDataFrame(live.read_live_totals(spark, out).limit(1).collect(), live.read_live_totals(spark, out).schema)
    half.write.parquet(os.path.join(out, "v00000001-zzzz"))
    assert sorted(map(tuple, live.read_live_totals(spark, out).collect())) == before
    # The same batch once more, as after a failure past the commit.
    commits.publish(half, out, 0, replay=True)
    assert sorted(map(tuple, live.read_live_totals(spark, out).collect())) == before
    with pytest.raises(RuntimeError):
        commits.publish(half, out, 0)


@pytest.mark.parametrize("name", ["live_region_totals", "live_rate_change", "live_hashtag_counts", "relay_stream", "tail_stream"])
def test_streaming_jobs_read_tables_stored_as_folders(spark, data_root, scratch, name):
    single = os.path.join(data_root, "sf0.001")
    for table in ("snapshots", "tweets", "broker_records"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    shutil.copy(f"{single}/region_dict.parquet", scratch)
    job = getattr(jobs, name)
    expected = sorted(map(repr, job(spark, single).collect()))
    assert expected and sorted(map(repr, job(spark, scratch).collect())) == expected


def rate_snap(country, updated, today_cases, per_million=2000.0):
    return {"feed": "F", "country": country, "updated": updated, "cases": 1000, "todayCases": today_cases,
            "deaths": 0, "todayDeaths": 0, "recovered": 0, "todayRecovered": 0, "population": 1_000_000,
            "casesPerOneMillion": per_million, "deathsPerOneMillion": 1.0, "recoveredPerOneMillion": 1.0}


def test_live_rate_change_matches_batch_across_restarts_and_late_rows(spark, scratch):
    day = 86_400_000
    t0 = 18_000 * day
    source = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    once = {"availableNow": True}
    deliveries = [
        [rate_snap("A", t0 + 10, 100), rate_snap("B", t0 + 10, 50)],
        [rate_snap("A", t0 + day + 10, 150), rate_snap("B", t0 + day + 20, 60)],
        # A stale row for the first day arriving late, and a newer row for the second day.
        [rate_snap("A", t0 + 5, 999), rate_snap("B", t0 + day + 30, 80)],
    ]
    for i, rows in enumerate(deliveries):
        drop_file(spark, rows, SNAPSHOTS, source, f"snapshots_{i}.parquet")
        live.live_rate_change(read_table_stream(spark, source, "snapshots"), out, ckpt, once).awaitTermination()
    got = sorted(map(tuple, live.read_live_rate_change(spark, out).collect()))
    batch = snapshots.snapshot_rate_change(spark.read.schema(SNAPSHOTS).parquet(os.path.join(source, "*.parquet")))
    assert got == sorted(map(tuple, batch.collect()))
    assert {r[0]: r[1] for r in got} == {"A": 2.5, "B": 1.5}
