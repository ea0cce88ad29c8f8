"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's shared checkpoint folder and cut its lineage.

    The files survive lost executors. With ``spark.cleaner.referenceTracking.cleanCheckpoints``
    set to true, Spark removes them once nothing refers to the result any more.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def cut_and_free(df: DataFrame) -> DataFrame:
    """Like ``cut``, and remove at once the shuffle files that led to the result.

    For data that nothing else is going to compute from: ``df`` itself can't be used again.
    """
    result = cut(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return result


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, stored as one file or as a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def id_bucket(key: Column, modulus: int) -> Column:
    """Stable bucket of a key: CRC-32 of its decimal text modulo ``modulus``."""
    return F.crc32(key.cast("string").cast("binary")) % modulus


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The text column of an Arrow batch, nulls as empty texts."""
    return [t or "" for t in batch.column(column).to_pylist()]


def in_chunks(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches so that ``column`` holds about ``most_bytes`` in each.

    A single larger value still gets a chunk of its own, so no row is ever split.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        start = 0
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > most_bytes:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield _joined(held)
                held, size, start = [], 0, i
            size += n
        if batch.num_rows > start:
            held.append(batch.slice(start))
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def load_tokenizer(content: str):
    """A tokenizer from its JSON text, without truncation and padding, for use within a task.

    It works in the task's own thread: Spark already gives every core a task, and each
    further thread would hold memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def unused(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores put before it until no column of ``frames`` has it."""
    taken = {c.lower() for f in frames for c in f.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
