"""Broker jobs over the real tables, checked against a plain Python decoding of the same records."""

import os

import pyarrow.parquet as pq
import pytest

from epiframe.plans import jobs


def decoded(b):
    return None if b is None else b.decode("utf-8", "replace")


def raw_records(folder):
    return pq.read_table(os.path.join(folder, "broker_records.parquet")).to_pylist()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_tail_decodes_like_python(spark, data_root, size, scratch):
    folder = os.path.join(data_root, size)
    expected = sorted(
        (r["topic"], r["partition"], r["offset"], decoded(r["key"]), decoded(r["value"])) for r in raw_records(folder)
    )
    got = sorted(tuple(r) for r in jobs.tail_stream(spark, folder, scratch).collect())
    assert got == expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_relay_copies_one_topic_once(spark, data_root, size, scratch):
    folder = os.path.join(data_root, size)
    expected = sorted(
        (r["partition"], r["offset"], "covid-snapshots-relay", decoded(r["key"]), decoded(r["value"]))
        for r in raw_records(folder)
        if r["topic"] == "covid-snapshots"
    )
    got = sorted(tuple(r) for r in jobs.relay_stream(spark, folder, scratch).collect())
    assert got == expected


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_published_lines_match_python_split(spark, data_root, size, scratch):
    folder = os.path.join(data_root, size)
    expected = sorted(
        line
        for r in raw_records(folder)
        if r["topic"] == "tweets-raw" and r["value"] is not None
        for line in decoded(r["value"]).split("\n")
        if line != ""
    )
    rows = jobs.publish_lines(spark, folder, os.path.join(scratch, "lines")).collect()
    assert all(r["topic"] == "lines" and r["key"] is None for r in rows)
    assert sorted(r["value"] for r in rows) == expected
