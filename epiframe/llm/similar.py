"""N-gram Jaccard join by chosen paths.

Each document is the set of its word n-grams. In one run, a set samples about 1/t of
its tokens (t: the similarity threshold) by a hash that all sets share, and every
sampled token is a path to a bucket. Similar sets probably share a path. A bucket
with many sets is split again on tokens sampled by a hash of its own path; small
ones are compared by brute force. Near copies stay together in every split, so buckets
that are still large are dealt to pairs of blocks. Runs repeat until the expected
recall is reached.

Buckets compare short sketches and only pass on a spanning forest of plausible
links. Families of such links are then compared on their exact sets, tile by tile,
which gives exact links whatever led to the family.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import cut, in_chunks
from epiframe.llm.components import components

BINS = 128
SMALL_BUCKET = 64
BUCKET_ROWS = 2048
TILE_ROWS = 512
TILE_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20
_DOUBT = 0.2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray, seed) -> np.ndarray:
    x = (x ^ seed) * _MIX
    x ^= x >> np.uint64(32)
    return x * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` lower-case words; a shorter text is one run."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hash_word, found), np.uint64, len(found))
    n = max(1, len(codes) - words + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(words, len(codes))):
        out = (out ^ codes[i : i + n]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def hash_word(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def runs_needed(threshold: float, recall: float, depth: int = 2) -> int:
    """Runs after which a pair at ``threshold`` shares a bucket of ``depth`` splits with probability ``recall``."""
    share = 1.0
    for _ in range(depth):
        share = 1 - math.exp(-share)
    return math.ceil(math.log(1 - recall) / math.log(1 - share))


def _sampled(flat: np.ndarray, limits: np.ndarray, seed) -> np.ndarray:
    return np.flatnonzero(_mixed(flat, seed) < limits)


def describe(docs: DataFrame, key: str, text: str, words: int, threshold: float, runs: int) -> DataFrame:
    """``doc``, ``same`` (digest of its set), ``size``, ``sketch`` and ``paths`` of every document that has words.

    ``sketch`` holds the smallest hash in each of ``BINS`` bins. ``paths`` holds the first
    path of each sample and, below it, the paths of a second split.
    """

    def run(batches):
        for b in in_chunks(batches, "text", CHUNK_BYTES):
            keys, sets = [], []
            for k, t in zip(b.column("key").to_pylist(), b.column("text").to_pylist()):
                s = shingle_set(t or "", words)
                if k is not None and len(s):
                    keys.append(k)
                    sets.append(s)
            if not keys:
                continue
            sizes = np.array([len(s) for s in sets])
            flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            starts = np.cumsum(sizes) - sizes
            limits = np.minimum(2.0**64 / (threshold * sizes), 2.0**64 - 2048).astype(np.uint64)
            sketch = np.full(len(sets) * BINS, 0xFFFFFFFF, np.uint32)
            mixed = _mixed(flat, np.uint64(1))
            np.minimum.at(
                sketch, owner * BINS + (mixed % np.uint64(BINS)).astype(np.int64), (mixed >> np.uint64(33)).astype(np.uint32)
            )
            sketch = sketch.reshape(-1, BINS)
            paths = [[] for _ in sets]
            for r in range(runs):
                chosen = _sampled(flat, limits[owner], np.uint64(1000 + r))
                first = _mixed(flat[chosen], np.uint64(5000 + r))
                docs_of = owner[chosen]
                # The second split of every path looks at the whole set again.
                counts = sizes[docs_of]
                ends = np.cumsum(counts)
                entry = np.repeat(starts[docs_of] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
                path_of = np.repeat(np.arange(len(chosen)), counts)
                again = _sampled(flat[entry], limits[docs_of][path_of], first[path_of])
                below = _mixed(flat[entry[again]], first[path_of[again]] + np.uint64(1)).view(np.int64)
                bounds = np.searchsorted(path_of[again], np.arange(len(chosen) + 1))
                for i, (d, p) in enumerate(zip(docs_of.tolist(), first.view(np.int64).tolist())):
                    paths[d].append({"path": p, "below": below[bounds[i] : bounds[i + 1]]})
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array(sizes, pa.int64()), pa.array([s.tobytes() for s in sketch], pa.binary()),
                    pa.array(paths, pa.list_(pa.struct([("path", pa.int64()), ("below", pa.list_(pa.int64()))]))),
                ],
                names=["doc", "same", "size", "sketch", "paths"],
            )

    chosen = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(
        run, "doc bigint, same binary, size bigint, sketch binary, paths array<struct<path: bigint, below: array<bigint>>>"
    )


def _shared_buckets(rows: DataFrame) -> DataFrame:
    """Rows whose ``path`` holds at least two documents, with the number in ``members``."""
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return rows.join(counts, "path")


def _in_pairs(rows: DataFrame) -> DataFrame:
    """Deal rows to ``blocks`` blocks and copy each to all pairs ``i``-``j`` with its ``block``, so that any two rows meet."""
    block = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return rows.withColumn("block", block).withColumn("other", other).select(
        *rows.columns, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")
    )


def _bounded(buckets: DataFrame) -> DataFrame:
    """``path``, ``doc`` and the pair of blocks ``i``-``j``, of about ``BUCKET_ROWS`` sets each, that a task compares."""
    sized = buckets.select("path", "doc", F.ceil(F.col("members") / BUCKET_ROWS).cast("int").alias("blocks"))
    # Pairs of two blocks compare the sets within each block too.
    return _in_pairs(sized).where("blocks = 1 or i < j").select("path", "doc", "i", "j")


def plausible_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``-``b`` that connect, within each bucket, all sets whose sketches look similar enough."""
    first = cut(_shared_buckets(sets.select("doc", F.explode("paths").alias("p")).select("doc", "p.path", "p.below")))
    small = first.where(F.col("members") <= SMALL_BUCKET).select("path", "doc", "members")
    large = first.where(F.col("members") > SMALL_BUCKET).select("doc", F.explode("below").alias("path"))
    buckets = small.unionByName(_shared_buckets(large).select("path", "doc", "members"))
    least = threshold - _DOUBT

    def connect(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint32).reshape(-1, BINS)
        empty = sketches == 0xFFFFFFFF
        left, queue, a, b = np.arange(len(docs)), [], [], []
        while len(left) or queue:
            if not queue:
                queue, left = [left[0]], left[1:]
            at = queue.pop()
            if not len(left):
                break
            used = ~(empty[left] & empty[at])
            alike = ((sketches[left] == sketches[at]) & used).sum(axis=1) >= least * used.sum(axis=1)
            near, left = left[alike], left[~alike]
            a.append(np.full(len(near), docs[at]))
            b.append(docs[near])
            queue += near.tolist()
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    with_sketch = _bounded(buckets).join(sets.select("doc", "sketch"), "doc")
    return with_sketch.groupBy("path", "i", "j").applyInArrow(connect, "a bigint, b bigint").distinct()


def _blocks_of(families: DataFrame) -> DataFrame:
    """``family`` and into how many ``blocks`` it goes, so that one has about ``TILE_ROWS`` sets and ``TILE_BYTES`` at most."""
    rows = F.count(F.lit(1))
    by_bytes = F.least(rows, F.ceil(F.sum("size") * 8 / TILE_BYTES))
    return families.groupBy("family").agg(F.greatest(F.ceil(rows / TILE_ROWS), by_bytes).cast("int").alias("blocks"))


def exact_links(
    docs: DataFrame, key: str, text: str, families: DataFrame, words: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Compare all sets within each family on their exact n-grams.

    ``families`` has ``doc``, ``same``, ``size``, ``family`` and ``copies``. A family of many
    or long sets is dealt to pairs of blocks, so a task holds two blocks at most. Returns
    the links per document (``doc``, ``n``: linked documents, copies counted) and links
    ``a``-``b`` that connect what is linked.
    """
    wanted = families.join(_blocks_of(families), "family").drop("size")

    def sets(batches):
        for b in in_chunks(batches, "text", CHUNK_BYTES):
            rows = {"doc": [], "family": [], "copies": [], "blocks": [], "tokens": []}
            for r in b.to_pylist():
                s = shingle_set(r["text"] or "", words)
                if xxhash.xxh3_128_digest(s.tobytes()) == r["same"]:
                    for c in ("doc", "family", "copies", "blocks"):
                        rows[c].append(r[c])
                    rows["tokens"].append(s.tobytes())
            kinds = [pa.int64()] * 3 + [pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_pydict(rows, pa.schema(list(zip(rows, kinds))))

    chosen = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    members = (
        chosen.join(wanted, "doc")
        .mapInArrow(sets, "doc bigint, family bigint, copies bigint, blocks int, tokens binary")
        .dropDuplicates(["doc"])
    )
    tiles = _in_pairs(members).drop("blocks")

    def compare(table: pa.Table) -> pa.Table:
        block = table.column("block").to_numpy()
        table = table.take(pa.array(np.argsort(block, kind="stable")))
        docs, copies = table.column("doc").to_numpy(), table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        parts = [np.frombuffer(x, np.uint64) for x in table.column("tokens").to_pylist()]
        sizes = np.array([len(p) for p in parts])
        codes = np.unique(np.concatenate(parts), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        within = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        rows = np.arange(len(docs)) if within else np.flatnonzero(block == block[0])
        n, root = np.zeros(len(docs), np.int64), np.arange(len(docs))
        mark = np.zeros(codes.max() + 1, np.int64)
        for x in rows.tolist():
            low = x + 1 if within else len(rows)
            if low >= len(docs):
                continue
            own = codes[starts[x] : starts[x] + sizes[x]]
            mark[own] = 1
            shared = np.add.reduceat(mark[codes[starts[low] :]], starts[low:] - starts[low])
            mark[own] = 0
            linked = low + np.flatnonzero(shared >= threshold * (sizes[x] + sizes[low:] - shared) - 1e-9)
            if len(linked):
                n[x] += copies[linked].sum()
                n[linked] += copies[x]
                joined = np.unique(root[np.r_[x, linked]])
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"doc": docs, "n": n, "root": docs[root]})

    found = cut(tiles.groupBy("family", "i", "j").applyInArrow(compare, "doc bigint, n bigint, root bigint"))
    links = found.where("doc <> root").select(F.col("doc").alias("a"), F.col("root").alias("b"))
    return found.groupBy("doc").agg(F.sum("n").alias("n")), links


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, threshold: float = 0.8,
    recall: float = 0.9995,
) -> DataFrame:
    """``key``, ``class_id`` and ``n_links`` for every document.

    Two documents are linked where the Jaccard similarity of their sets of ``words``-word
    runs is at least ``threshold``; a class is what links connect, named by its smallest
    ``key`` (an integer). ``n_links`` counts the other linked documents. Equal sets are
    compared once and counted by their copies. Documents without words or without a key
    are linked to nothing; repeated rows of a key are one document.
    """
    sets = cut(describe(docs, key, text, words, threshold, runs_needed(threshold, recall)).dropDuplicates(["doc"]))
    same = cut(sets.groupBy("same").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies")))
    firsts = sets.join(same.select(F.col("first").alias("doc"), "copies"), "doc")
    family = components(plausible_links(firsts.select("doc", "sketch", "paths"), threshold))
    families = firsts.join(family, F.col("doc") == F.col("node")).select(
        "doc", "same", "size", F.col("component").alias("family"), "copies"
    )
    counts, links = exact_links(docs, key, text, families, words, threshold)
    classes = components(links)
    told = (
        same.join(counts.withColumnRenamed("doc", "first"), "first", "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select("same", F.coalesce("component", "first").alias("class_id"),
                (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    by_doc = sets.select("doc", "same").join(told, "same").drop("same")
    every = docs.select(F.col(key).alias("key"))
    return every.join(by_doc, F.col("key").cast("bigint") == F.col("doc"), "left").select(
        F.col("key").alias(key), F.coalesce("class_id", F.col("key").cast("bigint")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )
