"""Line dedup: drop long lines that many documents share, keeping each in one document.

Line keys are hashed to 128 bits and dealt to shards. Each shard indexes its
distinct lines with a minimal perfect hash, which addresses compact arrays: a
fingerprint, the number of documents (up to the limit that matters) and the
document that keeps the line. Documents send packed batches of line hashes to the
shards and get back the hashes to drop; lines are never joined row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epiframe.llm import perfect_hash
from epiframe.llm.common import cut, in_chunks, unused

DOCS_PER_SHARD = 4096
CHUNK_BYTES = 16 << 20
PROBE_BYTES = 64 << 20


def line_hash(line: bytes, least_chars: int) -> bytes | None:
    """16-byte hash of a line's key, or None where the key is shorter than ``least_chars`` code points.

    The key is the line without the ASCII white space at its ends and with A-Z lower-cased.
    """
    key = line.strip(b" \t\n\r\x0b\x0c").lower()
    if len(key) < least_chars or (len(key) < 4 * least_chars and len(key.decode("utf-8", "replace")) < least_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _halves(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(packed, "<u8").reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def pack_lines(docs: DataFrame, key: str, text: str, shards: int, least_chars: int) -> DataFrame:
    """Line hashes of the documents, packed by batch and shard.

    Each row has the distinct ``hashes`` of a batch that fall into ``shard``, how many
    documents hold each (``counts``) and those documents' ids one after another (``ids``).
    """

    def run(batches):
        for b in in_chunks(batches, "text", CHUNK_BYTES):
            holders: dict[bytes, set[int]] = {}
            for doc, value in zip(b.column("key").to_pylist(), b.column("text").to_pylist()):
                if doc is None or not value:
                    continue
                for line in value.encode("utf-8", "replace").split(b"\n"):
                    if h := line_hash(line, least_chars):
                        holders.setdefault(h, set()).add(doc)
            if not holders:
                continue
            hashes = np.array([np.frombuffer(h, "<u8") for h in holders])
            shard = (hashes[:, 1] % np.uint64(shards)).astype(np.int64)
            lists = list(holders.values())
            order = np.argsort(shard, kind="stable")
            # Only the shards that occur here, as their number grows with the collection.
            present, first = np.unique(shard[order], return_index=True)
            rows = []
            for s, own in zip(present.tolist(), np.split(order, first[1:])):
                chosen = [sorted(lists[i]) for i in own]
                rows.append(
                    {
                        "shard": s, "hashes": hashes[own].tobytes(),
                        "counts": np.array([len(c) for c in chosen], "<i4").tobytes(),
                        "ids": np.concatenate([np.array(c, "<i8") for c in chosen]).tobytes(),
                    }
                )
            yield pa.RecordBatch.from_pylist(
                rows,
                pa.schema([("shard", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary())]),
            )

    chosen = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return chosen.mapInArrow(run, "shard int, hashes binary, counts binary, ids binary")


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    low, high = _halves(row["hashes"])
    counts = np.frombuffer(row["counts"], "<i4")
    return low, high, np.repeat(np.arange(len(counts)), counts), np.frombuffer(row["ids"], "<i8")


def index_lines(packed: DataFrame, least_docs: int) -> DataFrame:
    """One row per shard: the perfect hash ``levels`` and the ``fingerprints``, ``counts`` and ``keepers`` arrays.

    ``least_docs`` distinct documents per line settle whether it is dropped, so each
    batch passes on its largest ``least_docs`` ids of a line at most; a line that a
    third of all documents share costs a shard no more than a few numbers per batch.
    """

    def largest(batches):
        for b in batches:
            out = {"shard": [], "lines": []}
            for row in b.to_pylist():
                low, high, owner, ids = _unpack(row)
                last = np.cumsum(np.bincount(owner, minlength=len(low)))[owner]
                few = last - np.arange(len(ids)) <= least_docs
                lines = np.column_stack([low[owner[few]], high[owner[few]], ids[few].view("<u8")])
                out["shard"].append(row["shard"])
                out["lines"].append(np.ascontiguousarray(lines).tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([("shard", pa.int32()), ("lines", pa.binary())]))

    def build(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, "<u8").reshape(-1, 3) for x in table.column("lines").to_pylist()]
        lines = np.concatenate(parts)
        ids = lines[:, 2].view("<i8")
        order = np.lexsort((ids, lines[:, 1], lines[:, 0]))
        low, high, ids = lines[order, 0], lines[order, 1], ids[order]
        new_line = np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]
        new_doc = new_line | np.r_[True, ids[1:] != ids[:-1]]
        start = np.flatnonzero(new_line)
        counts = np.minimum(np.add.reduceat(new_doc.astype(np.int64), start), least_docs)
        keepers = ids[np.r_[start[1:], len(ids)] - 1]
        low, high = low[start], high[start]
        keys = low ^ (high * np.uint64(0x9E3779B97F4A7C15))
        levels = perfect_hash.build(keys)
        at = perfect_hash.lookup(levels, keys)
        slots = np.empty(len(at), np.int64)
        slots[at] = np.arange(len(at))
        return pa.Table.from_pylist(
            [
                {
                    "shard": table.column("shard")[0].as_py(), "levels": levels,
                    "fingerprints": high[slots].tobytes(), "counts": counts[slots].astype("<u4").tobytes(),
                    "keepers": keepers[slots].tobytes(),
                }
            ],
            pa.schema(
                [
                    ("shard", pa.int32()), ("levels", pa.list_(pa.binary())), ("fingerprints", pa.binary()),
                    ("counts", pa.binary()), ("keepers", pa.binary()),
                ]
            ),
        )

    return (
        packed.mapInArrow(largest, "shard int, lines binary").groupBy("shard")
        .applyInArrow(build, "shard int, levels array<binary>, fingerprints binary, counts binary, keepers binary")
    )


def probe(packed: DataFrame, index: DataFrame, least_docs: int) -> DataFrame:
    """``doc`` and line ``hash`` of every line to drop: held by ``least_docs`` documents, kept by a later one.

    A shard asked for more than ``PROBE_BYTES`` is copied, and its questions are dealt over the copies.
    """
    copies = packed.groupBy("shard").agg(
        F.ceil(F.sum(F.length("ids") + F.length("hashes")) / PROBE_BYTES).cast("int").alias("copies")
    )
    asked = packed.join(copies, "shard").withColumn("part", F.pmod(F.xxhash64("hashes"), F.col("copies")).cast("int"))
    answers = index.join(copies, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))

    def answer(key, questions: pa.Table, known: pa.Table) -> pa.Table:
        docs, hashes = [], []
        if questions.num_rows and known.num_rows:
            index = known.to_pylist()[0]
            fingerprints = np.frombuffer(index["fingerprints"], "<u8")
            counts, keepers = np.frombuffer(index["counts"], "<u4"), np.frombuffer(index["keepers"], "<i8")
            for row in questions.to_pylist():
                low, high, owner, ids = _unpack(row)
                at = perfect_hash.lookup(index["levels"], low ^ (high * np.uint64(0x9E3779B97F4A7C15)))
                shared = (at >= 0) & (fingerprints[at] == high) & (counts[at] >= least_docs)
                gone = shared[owner] & (ids != keepers[at[owner]])
                docs.append(ids[gone])
                hashes += [row["hashes"][16 * i : 16 * i + 16] for i in owner[gone].tolist()]
        ids = np.concatenate(docs) if docs else np.zeros(0, np.int64)
        return pa.table({"doc": pa.array(ids, pa.int64()), "hash": pa.array(hashes, pa.binary())})

    return (
        asked.select("shard", "part", "hashes", "counts", "ids").groupBy("shard", "part")
        .cogroup(answers.drop("copies").groupBy("shard", "part")).applyInArrow(answer, "doc bigint, hash binary")
    )


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 40, least_docs: int = 5
) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line whose key has at least ``least_chars`` code points and occurs in at least
    ``least_docs`` distinct documents stays only in the one with the largest ``key``
    (an integer); there, all its lines stay. A null text counts as one empty line and
    becomes an empty text. Rows without a key neither count nor lose lines; repeated
    rows of a key are one document and are treated alike. Columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    shards = max(1, docs.count() // DOCS_PER_SHARD)
    packed = cut(pack_lines(docs, key, text, shards, least_chars))
    gone = probe(packed, index_lines(packed, least_docs), least_docs)
    mark = unused("gone", docs)
    rest = docs.drop("n_lines", "n_dropped")
    marked = rest.join(
        gone.groupBy(F.col("doc").alias(mark + "_key")).agg(F.collect_set("hash").alias(mark)),
        F.col(key).cast("bigint") == F.col(mark + "_key"), "left",
    ).drop(mark + "_key")
    out = StructType([*rest.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    columns, names = rest.columns, out.names

    def run(batches):
        for b in batches:
            kept, total, dropped = [], [], []
            for value, drop in zip(b.column(text).to_pylist(), b.column(mark).to_pylist()):
                lines = (value or "").split("\n")
                total.append(len(lines))
                if drop:
                    drop = set(drop)
                    lines = [x for x in lines if line_hash(x.encode("utf-8", "replace"), least_chars) not in drop]
                kept.append("\n".join(lines))
                dropped.append(total[-1] - len(lines))
            same = [pa.array(kept, pa.string()) if c == text else b.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(total, pa.int64()), pa.array(dropped, pa.int64())], names=names
            )

    return marked.mapInArrow(run, out)
