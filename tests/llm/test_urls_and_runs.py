"""URL rules against a plain search over all rules, and periodic runs against a search over all periods."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import mismatch, norm
from epiframe.llm import jobs, periodic, urlrules

RULES = [
    ("org", "/", "allow"), ("example.org", "", "block"), ("example.org", "/a", "allow"), ("example.org", "/a/b", "block"),
    ("www.example.org", "/a/", "allow"), ("com", "/a", "block"), ("com", "/a", "allow"), ("b.com", "/", "allow"), ("xorg", "/", "block"),
]


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def made_up_urls(n):
    draw = random.Random(3)
    hosts = ["org", "example.org", "www.EXAMPLE.org", "a.www.example.org", "com", "b.com", "a.b.com", "xorg", "my.xorg", "net", "example.org.", ""]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/b/c", "/ab?x=/a/b", "/A", "#/a", "/a/b#c"]
    odd = [None, "", "no address", "example.org/a", "://", "x://y://org/a", "http://org\n/a"]
    return odd + [f"http://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(n)]


def test_verdicts_match_a_search_over_all_rules(spark):
    urls = made_up_urls(600)
    rows = [(i if i != 5 else None, u, "extra", "x") for i, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, host string, range string").repartition(5)
    rules = spark.createDataFrame([*RULES, (None, "/", "block")], "host string, path string, verdict string")
    got = sorted(map(tuple, urlrules.judge(pages, rules).collect()), key=repr)
    assert got == sorted([(i, *plain_verdict(u)) for i, u, *_ in rows], key=repr)


def test_tables_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id bigint, url string")
    assert [tuple(r) for r in urlrules.judge(pages, rules, default="block").collect()] == [(1, "a.org", "/x", None, "block")]
    assert urlrules.judge(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_page_verdicts_match_sql(spark, data_root, size, monkeypatch):
    monkeypatch.setattr("compare.TABLES", ["pages"])
    folder = os.path.join(data_root, size)
    assert mismatch(jobs.judge_urls(spark, folder), folder, urlrules.URL_VERDICTS_SQL) is None


def plain_runs(words, least=6, repeats=4):
    found = []
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[start : end + q]
            smaller = any(all(part[i] == part[i + p] for i in range(len(part) - p)) for p in range(1, q))
            if end > start and len(part) >= max(least, repeats * q) and not smaller:
                found.append((start, len(part), q))
            start = max(end, start + 1)
    return sorted(found)


def made_up_words(draw):
    words = [draw.randint(1, draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(0, 90))]
    for _ in range(draw.randint(0, 3)):
        if words:
            start, period = draw.randrange(len(words)), draw.randint(1, 20)
            for i in range(start, min(len(words), start + draw.randint(1, 90))):
                words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_a_search_over_all_periods():
    draw = random.Random(1)
    for _ in range(1500):
        words = made_up_words(draw)
        assert periodic.runs_of(np.array(words, np.int64)) == plain_runs(words), words


def test_transform_gives_exact_sums_of_products():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, periodic.PRIME, (2, 3, 8))
    left, right = (np.pad(x, ((0, 0), (0, 8))) for x in (a, b))
    product = periodic.transform(periodic.transform(left) * periodic.transform(right) % periodic.PRIME, inverse=True)
    for x, y, found in zip(a.tolist(), b.tolist(), product.tolist()):
        plain = [sum(x[i] * y[n - i] for i in range(8) if 0 <= n - i < 8) % periodic.PRIME for n in range(16)]
        assert found == plain


def test_runs_of_texts(spark, odd_docs, no_docs):
    draw = random.Random(4)
    texts = [" ".join(f"w{w}" for w in made_up_words(draw)) for _ in range(300)] + ["a b\t" * 30_000]
    docs = odd_docs.select("doc_id", "text", F.lit("x").alias("runs"), F.lit(1).alias("n_words")).unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"), allowMissingColumns=True
    )
    expected = []
    for doc_id, text, *_ in docs.collect():
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 60_000, 2)] if words[0] == "a" else []
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in again)))
    got = [tuple(norm(v) for v in r) for r in periodic.find_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert periodic.find_runs(no_docs).count() == 0 and periodic.describe_runs(no_docs).count() == 0
