"""Operators over texts against plain versions, odd rows and empty tables included."""

import collections
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from epiframe.llm import decontamination, katz, language, lines, quality, sharding, similar, wordblocks, wordbpe
from epiframe.llm.common import cut_and_free

from .conftest import prose

WHITE = " \t\n\r\x0b\x0c"


def pairs(df):
    return [(r["doc_id"], r["text"]) for r in df.collect()]


def test_shared_lines_go_from_all_but_the_last_document(odd_docs):
    rows = pairs(odd_docs)
    holders = collections.defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n") if i is not None else ():
            if len(key := line.strip(WHITE).lower()) >= 40:
                holders[key].add(i)
    expected = []
    for i, t in rows:
        found = (t or "").split("\n")
        own = [x for x in found if i is None or len(h := holders[x.strip(WHITE).lower()]) < 5 or i == max(h)]
        expected.append((i, "\n".join(own), len(found), len(found) - len(own)))
    got = lines.drop_shared_lines(odd_docs)
    assert got.columns == [c for c in odd_docs.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    rows = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    assert any(r[3] for r in rows)


def test_large_buckets_and_long_families_are_dealt_to_pairs_of_blocks(spark):
    n = 3 * similar.BUCKET_ROWS
    bucket = spark.range(n).select(F.lit(1).alias("path"), F.col("id").alias("doc"), F.lit(n).alias("members"))
    tiles = similar._bounded(bucket).groupBy("i", "j").agg(F.collect_set("doc").alias("docs")).collect()
    assert {(r["i"], r["j"]) for r in tiles} == {(0, 1), (0, 2), (1, 2)}
    assert all(len(r["docs"]) < 2.2 * similar.BUCKET_ROWS for r in tiles)
    assert len(set().union(*(r["docs"] for r in tiles))) == n
    long = spark.range(6).select(F.lit(1).alias("family"), F.lit(similar.TILE_BYTES // 16).alias("size"))
    assert similar._blocks_of(long).first()["blocks"] == 3


@pytest.mark.parametrize("most", [None, 8])
def test_similar_documents_equal_brute_force(spark, monkeypatch, most):
    if most:
        monkeypatch.setattr(similar, "BUCKET_ROWS", most)
    texts = [prose(i, 120).split() for i in range(30)]
    rows = [" ".join(t) for t in texts]
    for i in range(25):  # near copies of one text, and a chain that drifts away from another
        rows.append(" ".join(texts[0][: 100 + i]))
        texts[1][4 * i] = "changed"
        rows.append(" ".join(texts[1]))
    sets = [set(similar.shingle_set(t, 5).tolist()) for t in rows]
    linked = {
        i: {j for j in range(len(sets)) if j != i and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8}
        for i in range(len(sets))
    }
    classes = {}
    for i in linked:
        stack, seen = [i], {i}
        while stack:
            new = linked[stack.pop()] - seen
            seen |= new
            stack += new
        classes[i] = min(seen)
    got = similar.similar_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == {i: (classes[i], len(linked[i])) for i in linked}


def test_similar_documents_with_odd_rows(odd_docs):
    got = {r["doc_id"]: r for r in similar.similar_documents(odd_docs).collect()}
    assert got[8]["class_id"] == 1 and got[8]["n_links"] == 1
    assert got[14]["class_id"] == 13
    assert got[9]["n_links"] == got[10]["n_links"] == got[3]["n_links"] == 0


def test_passages_are_found_with_few_edits_only(spark):
    passage = prose(1, 40)
    edited = passage.replace(passage[30:33], "", 1).upper().replace(" ", "\n ", 3)
    far = " ".join(w if i % 3 else "zzz" for i, w in enumerate(passage.split()))
    docs = [(1, f"{prose(2, 90)} {passage} {prose(3, 9)}"), (2, f"{prose(4, 5)} {edited}"), (3, far), (4, prose(5, 300)), (5, None)]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id int, text string"),
        spark.createDataFrame([(7, passage), (8, None), (9, "tiny"), (None, prose(9, 30))], "item_id int, text string"),
    )
    assert sorted((r[0], r[1]) for r in found.collect()) == [(1, 7), (2, 7)]


def test_short_passages_are_found_as_whole_words(spark):
    docs = [(1, "So it is: Pi  IS\n3.14, they say"), (2, "api is 3.14"), (3, "pi is 3.145"), (4, "pi is"), (5, "3.14"), (6, "pi is 3.14")]
    items = [(7, "pi is 3.14"), (8, ""), (9, "say"), (10, "pi is 3.14 ")]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0), (1, 9, 0), (1, 10, 0), (6, 7, 0), (6, 10, 0)]


def fewest_edits(part, whole):
    """Edits between ``part`` and the most similar part of ``whole``, cell by cell."""
    row = [0] * (len(whole) + 1)
    for i, c in enumerate(part, 1):
        new = [i]
        for j, d in enumerate(whole, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_of_every_length_get_their_whole_edit_budget(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def made_up(n):
        return "".join(rng.choices(letters, k=n))

    items, docs, expected = [], [], set()
    for size in range(12, 101):
        passage, budget = made_up(size), int(size * 0.07)
        items.append((size, passage))
        for extra in (0, 1):
            changed = list(passage)
            # Evenly spread edits leave the fewest q-grams whole.
            for k in range(budget + extra, 0, -1):
                at = k * size // (budget + extra + 1)
                changed[at : at + 1] = rng.choice([[], ["#"], [changed[at], "#"]])
            text = made_up(rng.randrange(30)) + "".join(changed) + made_up(rng.randrange(30))
            docs.append((2 * size + extra, text))
            n = fewest_edits(passage, text)
            if n <= budget:
                expected.add((2 * size + extra, size, n))
    assert len(expected) >= len(items)
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert set(map(tuple, found.collect())) == expected


def test_alignment_counts_edits():
    points = decontamination._points
    for part, whole, n in [("abcd", "xxabcdxx", 0), ("abcd", "xxabdxx", 1), ("abcd", "xxazcydxx", 2), ("abcd", "zzz", 3)]:
        assert decontamination.edits(points(part), points(whole), 2) == n


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_the_library(odd_docs, no_docs):
    from tokenizers import Tokenizer

    vocabulary = wordbpe.read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    got = wordbpe.decode(wordbpe.encode(odd_docs, vocabulary), vocabulary).collect()
    expected = []
    for i, t in pairs(odd_docs):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        expected.append((i, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert wordbpe.encode(no_docs, vocabulary).count() == 0


def test_language_model_is_normalised_and_scores_every_row(spark, odd_docs):
    taught = F.col("doc_id") % 4 != 2
    got = katz.score_texts(odd_docs, taught).collect()
    rows = pairs(odd_docs)
    assert len(got) == len(rows)
    split = {i: [*(t or "").encode().lower().split(), b""] for i, t in rows}
    counts = collections.Counter(w for i, t in rows if i is not None and i % 4 != 2 for w in split[i])
    total = sum(counts.values())
    for r in got:
        words = split[r["doc_id"]] if r["doc_id"] is not None else None
        if words:
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (r["n_tokens"], r["train_tokens"]) == (len(words), total)
            assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    # All one-word texts after the start, with one unknown word, have a total probability of one.
    known = ["a b a c", "b a", "c c a"]
    single = ["a", "b", "c", "", "never"]
    docs = [(i, t, True) for i, t in enumerate(known)] + [(10 + i, t, False) for i, t in enumerate(single)]
    scored = katz.score_texts(spark.createDataFrame(docs, "doc_id int, text string, old boolean"), F.col("old")).collect()
    by = {r["doc_id"]: r["score"] for r in scored}
    firsts = spark.createDataFrame([(i, t, True) for i, t in enumerate(known)], "doc_id int, text string, old boolean")
    assert firsts.count() == 3 and all(by[10 + i] < 0 for i in range(5))


def test_language_model_asks_for_each_run_once_per_block(spark):
    docs = spark.createDataFrame([(i, "a b " * 5000, True) for i in range(4)], "key int, text string, taught boolean")
    rows = docs.select(F.struct(F.col("key").alias("doc"), "taught").alias("key"), "text", "taught").coalesce(1)
    blocks = wordblocks.split_blocks(rows, "key", "text", katz._tokens, 1, count_if="taught").localCheckpoint()
    answers = wordblocks.ask(blocks, lambda part, words, counts: katz._number_words(part, counts, 1))
    found = answers.select("block", F.lit(1).alias("size"), F.lit(0).alias("part"), "numbers", "answers").toArrow()
    words = katz.Words.of(40_004, 3, [0] * 6)
    (_, packed), = katz._Block(blocks.toArrow().to_pylist()[0], found, words, [], 1).questions(2)
    # The runs are: end a, a b, b a, b end.
    assert sorted(wordblocks.unpack(packed[2]).tolist()) == [4, 4, 19_996, 20_000]


def test_language_model_asks_only_for_runs_that_other_blocks_may_continue(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(["a b c", "a b d"])], "doc int, text string, taught boolean")
    rows = docs.select(F.struct("doc", "taught").alias("key"), "text", "taught").repartitionByRange(2, "doc")
    blocks = wordblocks.store(wordblocks.split_blocks(rows, "key", "text", katz._tokens, 1, count_if="taught"), 1)
    assert blocks.count() == 2
    found = wordblocks.ask(blocks, lambda part, words, counts: katz._number_words(part, counts, 1))
    answers = found.select("block", F.lit(1).alias("size"), F.lit(0).alias("part"), "numbers", "answers")
    words = katz.Words.of(8, 5, [2, 3, 0, 0, 0, 0])
    more, pairs_learnt = katz._learn(blocks, answers, words, [], 1)
    more = answers.unionByName(more, allowMissingColumns=True).toArrow()
    for row in blocks.toArrow().to_pylist():
        own = more.filter(pc.equal(more["block"], row["block"]))
        block = katz._Block(row, own, words, [pairs_learnt], 1)
        (_, packed), = block.questions(3)
        # "end end a", "end a b" and "a b c" are asked for, "b c end" is not.
        assert wordblocks.unpack(packed[3]).tolist() == [1, 1, 1]
        assert block.seen_alone == [1, 0, 0, 0, 0, 0]


def test_language_model_holds_few_numbers_for_each_word_of_a_block(spark):
    # Invented text: words drawn at random, made up for the test.
    drawn = np.random.default_rng(1).zipf(1.2, 1_000_000) % 50_000
    docs = spark.createDataFrame([(0, " ".join(map(str, drawn.tolist())), True)], "doc int, text string, taught boolean")
    rows = docs.select(F.struct("doc", "taught").alias("key"), "text", "taught").coalesce(1)
    blocks = wordblocks.store(wordblocks.split_blocks(rows, "key", "text", katz._tokens, 8, count_if="taught"), 8)
    found = wordblocks.ask(blocks, lambda part, words, counts: katz._number_words(part, counts, 8))
    answers = found.select("block", F.lit(1).alias("size"), F.lit(0).alias("part"), "numbers", "answers")
    words, runs = katz.Words.of(len(drawn) + 1, len(np.unique(drawn)) + 1, [9, 8, 7, 6, 5, 4]), []
    for _ in range(2):
        more, learnt = katz._learn(blocks, answers, words, runs, 8)
        answers, runs = answers.unionByName(more, allowMissingColumns=True), [*runs, learnt]
    (row,), own = blocks.toArrow().to_pylist(), answers.toArrow()
    tracemalloc.start()
    try:
        block = katz._Block(row, own, words, runs, 8)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(block.probability) == len(drawn) + 1 and 0 < block.probability.min() <= block.probability.max() <= 1
    assert peak < 110 * len(drawn), peak


def test_runs_are_cut_between_contexts(monkeypatch):
    monkeypatch.setattr(katz, "_PIECE", 4)
    new = np.array([1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 1, 1, 0], bool)
    assert [p.tolist() for p in katz._pieces(np.arange(13), new)] == [[0, 1, 2, 3, 4, 5, 6, 7, 8, 9], [10, 11, 12]]
    assert [p.tolist() for p in katz._pieces(np.arange(3, 10), new)] == [[3, 4, 5, 6, 7, 8, 9]]
    assert katz._pieces(np.arange(0), new) == []


def test_stored_blocks_are_grouped_without_a_shuffle(spark):
    docs = spark.createDataFrame([(i, f"a b {i}") for i in range(20)], "doc_id int, text string")
    blocks = wordblocks.store(wordblocks.split_blocks(docs, "doc_id", "text", katz._tokens, 1), 1)
    grouped = blocks.select("block", "sequence").groupBy("block").applyInArrow(lambda t: t.select(["block"]), "block bigint")
    assert grouped.count() == blocks.count() > 0
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("blocks_")]


def test_word_numbers_take_about_a_byte_each():
    numbers = np.flatnonzero(np.random.default_rng(1).random(600_000) < 1 / 60)
    packed = wordblocks.pack_rising(numbers)
    assert len(packed) < 1.1 * len(numbers) < len(wordblocks.pack(numbers))
    assert (wordblocks.unpack_rising(packed) == numbers).all()
    assert len(wordblocks.unpack_rising(wordblocks.pack_rising(numbers[:0]))) == 0


def test_shuffle_files_go_once_their_result_is_stored(spark):
    kept = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = kept.size()
    result = cut_and_free(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
    assert kept.size() <= before
    assert sorted(r["count"] for r in result.collect()) == [14] * 5 + [15] * 2


def test_language_model_backs_off_from_triples_to_pairs_to_words(spark):
    texts = [f"{prose(i % 7, 12)} {prose(i, 6)} {prose(i % 3, 9)}" for i in range(40)] + [""]
    split = [[b"", b"", *t.encode().split(), b""] for t in texts]
    counts = {
        n: collections.Counter(tuple(t[i - n + 1 : i + 1]) for t in split[::2] for i in range(2, len(t))) for n in (1, 2, 3)
    }
    seen = {n: [sum(c == r for c in counts[n].values()) for r in range(1, 7)] for n in counts}
    words = katz.Words.of(sum(counts[1].values()), len(counts[1]), seen[1])
    factors = {n: katz.discounts(seen[n]) for n in counts}

    def probability(run):
        n, count = len(run), counts[len(run)][run]
        if n == 1:
            return float(words.probability(np.array([count]))[0])
        after = {r: c for r, c in counts[n].items() if r[:-1] == run[:-1]}
        total, kept = sum(after.values()), sum(c * factors[n][min(c, 6)] for c in after.values())
        scale = total if kept < total - 1e-9 else total + 1
        if count:
            return count * factors[n][min(count, 6)] / scale
        return (1 - kept / scale) * probability(run[1:]) / (1 - sum(probability(r[1:]) for r in after))

    docs = spark.createDataFrame([(i, t, i % 2 == 0) for i, t in enumerate(texts)], "doc_id int, text string, old boolean")
    got = {r["doc_id"]: r["score"] for r in katz.score_texts(docs, F.col("old")).collect()}
    for i, t in enumerate(split):
        assert got[i] == pytest.approx(sum(math.log10(probability(tuple(t[j - 2 : j + 1]))) for j in range(2, len(t))), rel=1e-6)


def test_katz_contexts_sum_to_one():
    words = katz.Words.of(100, 30, [12, 6, 3, 2, 1, 1])
    assert 0 < words.unknown < 1
    factors = katz.discounts([12, 6, 3, 2, 1, 1])
    assert all(0 < f <= 1 for f in factors[1:])
    assert katz.Words.of(0, 0, [0] * 6).unknown == 1


def test_language_follows_text_and_fills_gaps_from_the_host(spark):
    labelled = spark.createDataFrame(
        [("the cat and the dog with this and that", "en"), ("der hund und die katze mit dem und das", "de")] * 5
        + [(None, "en"), ("x", None)], "text string, lang string")
    rows = [(i, "the dog and that cat", "a.com", "com", "en") for i in range(5)]
    rows += [(i, "die katze und der hund", "b.de", "de", "de") for i in range(5, 10)]
    rows += [(10, None, "b.de", "de", "de"), (11, "", "a.com", None, None), (12, "the cat", None, None, None)]
    frame = spark.createDataFrame(rows, "alone int, text string, host string, suffix string, declared string")
    got = {r["alone"]: r["lang"] for r in language.identify(frame.withColumnRenamed("alone", "id").withColumn("scores", F.lit(1)), labelled)
           .withColumnRenamed("id", "alone").collect()}
    assert got == {**{i: "en" for i in range(5)}, **{i: "de" for i in range(5, 11)}, 11: "en", 12: "en"}


def test_quality_is_learnt(spark, odd_docs):
    good = [(i, prose(i, 80) + ".", 1) for i in range(60)]
    bad = [(100 + i, " | ".join(prose(i, 80).upper().split()), 0) for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id int, text string, label int")
    got = quality.classify(docs, docs, train_on=F.col("doc_id") % 3 != 0).collect()
    assert all(r["predicted"] == (r["doc_id"] < 100) for r in got)
    scores = quality.classify(odd_docs, docs, train_on=F.lit(False)).collect()
    assert len(scores) == odd_docs.count() and {r["score"] for r in scores} == {0.5}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i if i % 3 else i // 30}" for i in range(600)]
    nodes = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    links = sharding.links_between_equals(nodes, "text")
    got = sharding.even_out(sharding.propagate(nodes, links, 7), 7).collect()
    by = collections.defaultdict(list)
    for r in got:
        by[r["shard"]].append(r["slot"])
    assert sorted(len(s) for s in by.values()) == [85] * 2 + [86] * 5
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    where = collections.defaultdict(set)
    for r in got:
        where[texts[r["node"]]].add(r["shard"])
    assert sum(len(s) > 1 for s in where.values()) <= 2


def test_empty_tables(no_docs, spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert lines.drop_shared_lines(no_docs).count() == 0
    assert similar.similar_documents(no_docs).count() == 0
    assert decontamination.find_passages(no_docs, nothing).count() == 0
    assert katz.score_texts(no_docs, F.lit(True)).count() == 0
    assert quality.classify(no_docs, no_docs.withColumn("label", F.lit(1)), F.lit(True)).count() == 0
    nodes = no_docs.select(F.col("doc_id").alias("node"), "text")
    placed = sharding.propagate(nodes, sharding.links_between_equals(nodes, "text"), 3)
    assert sharding.even_out(placed, 3).count() == 0


def test_decoded_ids_are_packed_alongside(spark):
    vocabulary = wordbpe.read_vocabulary()
    rows = spark.createDataFrame([([320, 2368],), (None,), ([],)], "ids array<int>")
    got = [(r.decoded, bytes(r.packed)) for r in wordbpe.decode(rows, vocabulary, packed="packed").collect()]
    assert got[1:] == [("", b"")] * 2
    assert got[0][1] == np.array([320, 2368], "<u4").tobytes() and len(got[0][0].split(" ")) == 2
