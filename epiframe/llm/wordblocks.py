"""Texts as blocks of word numbers, with each block's distinct words dealt out for lookup.

A block covers the texts of one bounded batch. It numbers its distinct words and keeps
the texts as compressed sequences of these numbers. The words themselves go to
partitions by hash, so one task sees all occurrences of a word as one entry per block,
however frequent the word is. Answers come back in the block's own numbering.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from epiframe.llm.common import in_chunks
from epiframe.session import new_output_dir

BLOCK_BYTES = 16 << 20
_MOST_BUCKETS = 50_000
PART_DOCS = 4096
_DEALT = ("words", "numbers", "counts")


def squeeze(content: bytes, level: int = 1) -> bytes:
    """Compress bytes, with their number before them."""
    return len(content).to_bytes(8, "little") + pa.Codec("zstd", compression_level=level).compress(content, asbytes=True)


def expand(squeezed: bytes) -> bytes:
    return pa.decompress(squeezed[8:], int.from_bytes(squeezed[:8], "little"), codec="zstd", asbytes=True)


def pack(numbers: np.ndarray, level: int = 1) -> bytes:
    """Compress whole numbers from 0 on, one byte plane after another, in as many planes as the largest needs."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width])
    return bytes([width]) + squeeze(planes.tobytes(), level)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(expand(packed[1:]), np.uint8).reshape(packed[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : packed[0]] = planes.T
    return out.reshape(-1).view("<i8")


def pack_rising(numbers: np.ndarray) -> bytes:
    """Compress whole numbers that never fall, as the steps between them."""
    return pack(np.diff(numbers, prepend=0))


def unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start``, ``start`` + 1, ... (``count`` of them) of every span, one span after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word):
        self[word] = n = len(self)
        return n


def split_blocks(
    docs: DataFrame, key: str, text: str, split: Callable[[str], list[bytes]], parts: int, count_if: str | None = None,
    block_bytes: int = BLOCK_BYTES, level: int = 1,
) -> DataFrame:
    """One row per block: ``block``, ``keys``, ``lengths`` (words per text), ``sequence`` and ``words``.

    ``split`` gives the words of a text, none of them with a line break. ``words`` lists,
    for each partition that has some, the words, their numbers in this block and their
    occurrences in texts whose boolean column ``count_if`` is true. A higher ``level`` takes
    longer to compress texts and words into less space. Store the result before
    using it twice (see ``store``): block numbers follow the batches that a task saw.
    """

    def run(batches):
        for n, b in enumerate(in_chunks(batches, "text", block_bytes)):
            numbers, lengths, found = Numbers(), [], []
            for value in b.column("text").to_pylist():
                words = split(value or "")
                lengths.append(len(words))
                found.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            words = list(numbers)
            counted = [f for f, c in zip(found, b.column("counted").to_pylist()) if c]
            occurrences = np.bincount(np.concatenate(counted), minlength=len(words)) if counted else np.zeros(len(words))
            part = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.flatnonzero(np.r_[np.diff(part[order].astype(np.int64)) != 0, len(order) > 0]) + 1
            dealt, start = [], 0
            for end in ends.tolist():
                own = order[start:end]
                dealt.append(
                    {
                        "part": int(part[own[0]]), "words": squeeze(b"\n".join([words[i] for i in own.tolist()]), level),
                        "numbers": pack_rising(own), "counts": pack(occurrences[own]) if counted else None,
                    }
                )
                start = end
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([(TaskContext.get().partitionId() << 24) + n], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column("key")),
                    pa.array([pack(np.array(lengths, np.int64))], pa.binary()),
                    pa.array([pack(np.concatenate(found), level)], pa.binary()),
                    pa.array([dealt], pa.list_(pa.struct([("part", pa.int32()), *((c, pa.binary()) for c in _DEALT)]))),
                ],
                names=["block", "keys", "lengths", "sequence", "words"],
            )

    chosen = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), (F.col(count_if) if count_if else F.lit(False)).alias("counted")
    )
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(
        run,
        f"block bigint, keys array<{kind}>, lengths binary, sequence binary, "
        "words array<struct<part: int, words: binary, numbers: binary, counts: binary>>",
    )


def store(blocks: DataFrame, parts: int) -> DataFrame:
    """Write blocks to the shared folder, divided by ``block``, and read them back.

    Grouping the result by ``block`` takes no shuffle, so the texts are on disk only once.
    """
    spark = blocks.sparkSession
    buckets = min(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), _MOST_BUCKETS)
    table = f"blocks_{uuid.uuid4().hex}"
    blocks.write.bucketBy(buckets, "block").option("path", new_output_dir(spark, "blocks")).saveAsTable(table)
    found = spark.table(table)
    # The table has a folder of its own, so this takes back the name only.
    spark.sql(f"DROP TABLE {table}")
    return found


def ask(
    blocks: DataFrame, answer: Callable[[int, list[bytes], np.ndarray], tuple[list[bytes] | np.ndarray, list[int]]]
) -> DataFrame:
    """Look up every block's words: ``block``, ``numbers``, ``answers`` and ``summary``.

    ``answer`` is called once per partition with its number, its distinct words and their
    counts over all blocks. It returns one value for each word and a list of whole numbers
    that sums something up; only one row of the partition carries these. Values are whole
    numbers: a table with one row per word, which is packed column by column, or for each
    word the bytes of any number of them, little-endian and unsigned with 32 bits each.
    """

    def run(table: pa.Table) -> pa.Table:
        lists = [expand(w).split(b"\n") for w in table.column("words").to_pylist()]
        numbers = Numbers()
        at = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in lists]
        counts = np.zeros(len(numbers), np.int64)
        for own, packed in zip(at, table.column("counts").to_pylist()):
            if packed is not None:
                counts[own] += unpack(packed)
        values, summary = answer(table.column("part")[0].as_py(), list(numbers), counts)
        if isinstance(values, np.ndarray):
            packed = [pack(values[own].T.reshape(-1)) for own in at]
        else:
            packed = [pack(np.frombuffer(b"".join([values[i] for i in own.tolist()]), "<u4")) for own in at]
        summaries = pa.array([summary, *[None] * (len(at) - 1)], pa.list_(pa.int64()))
        return pa.table(
            {
                "block": table.column("block"), "numbers": table.column("numbers"),
                "answers": pa.array(packed, pa.binary()), "summary": summaries,
            }
        )

    asked = blocks.select("block", F.explode("words").alias("w")).select("block", "w.*")
    return asked.groupBy("part").applyInArrow(
        run, "block bigint, numbers binary, answers binary, summary array<bigint>"
    )


def key_type(blocks: DataFrame) -> pa.DataType:
    """Arrow type of the texts' keys."""
    return to_arrow_type(blocks.schema["keys"].dataType.elementType)
