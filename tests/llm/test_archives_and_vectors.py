"""Archive round trips, the perfect hash and nearest neighbours."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import archives, neighbours, perfect_hash


@pytest.mark.parametrize("version", [1, 2])
def test_converted_archives_give_back_every_payload(spark, scratch, version):
    same = b"<p>" + b"x" * 1200
    bodies = [b"", None, same, same, b"short", b"short", "WARC/1.0\r\n\r\né".encode(), bytes(range(256))]
    head = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n"
    rows = [(f"http://a b/{i}\n", None if i else "1.2.3.4", "19990203040506", "text/html", None if b is None else head % i + b) for i, b in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "url string, ip string, date string, content_type string, body binary")
    archives.write_arc(frame, f"{scratch}/arc", version)
    rank = archives.http_header(F.col("http_head"), "X-Page-Id").cast("int")
    archives.write_warc(archives.mark_revisits(archives.convert_arc(spark, f"{scratch}/arc"), rank), f"{scratch}/warc")
    got = sorted(archives.read_warc(spark, f"{scratch}/warc").collect(), key=lambda r: r["url"])
    assert [r["payload_digest"] for r in got] == [hashlib.sha1(b or b"").hexdigest() for b in bodies]
    assert [r["warc_type"] for r in got] == ["response", "resource", "revisit", *["response"] * 5]
    assert got[2]["refers_to"] == got[3]["record_id"] and got[2]["payload"] is None
    assert bytes(got[7]["payload"]) == bodies[7] and got[0]["warc_date"] == "1999-02-03T04:05:06Z"


def test_payloads_are_measured_and_revisits_told_by_their_headers(spark):
    # The first payload is damaged on purpose: its headers speak of ten bytes and another digest.
    head = b"HTTP/1.1 200 OK\r\nContent-Length: 10\r\n\r\n"
    frame = spark.createDataFrame([(head, b"cut", "ab"), (head, None, "ab")], "http_head binary, payload binary, payload_digest string")
    got = [(r["payload_bytes"], r["payload_digest"]) for r in archives.measure_payloads(frame).collect()]
    assert got == [(3, hashlib.sha1(b"cut").hexdigest()), (10, "ab")]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    levels = perfect_hash.build(keys)
    assert sorted(perfect_hash.lookup(levels, keys)) == list(range(len(keys)))
    assert sum(map(len, levels)) * 8 < 6 * len(keys)
    with pytest.raises(ValueError):
        perfect_hash.build(np.array([5, 5], np.uint64))


def test_neighbours_reach_brute_force(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(1500, 16))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (20, x[20].tolist())]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), every=20, k=10)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for q, near in found.items():
        order = np.lexsort((np.arange(1500), -(x @ x[q]).round(9)))
        best = [i for i in order if i != q][:10]
        hits += len(set(best) & set(near))
    assert hits >= 0.95 * 10 * len(found)
    few = spark.createDataFrame(rows[:3], "vec_id int, embedding array<double>")
    assert neighbours.nearest(few, every=20).count() == 2
    assert neighbours.nearest(few.where("vec_id < 0"), every=20).count() == 0
