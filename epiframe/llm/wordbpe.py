"""BPE encoding and decoding through a table of distinct words.

Texts are split at white space, which this tokenizer drops and never merges across.
Each distinct word of the whole collection is encoded once, and the ids are put back
by the words' positions. Decoding looks every id up in the vocabulary's pieces.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from epiframe.llm import wordblocks
from epiframe.llm.common import load_tokenizer, unused

BLOCK_BYTES = 12 << 20
DECODED_ROWS = 500

# Python's split() also breaks at these separators, which are no white space to a tokenizer.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACE = regex.compile(r"\p{White_Space}+")


def read_vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer file (JSON); ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` where no path is given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _words(text: str) -> list[bytes]:
    found = [w for w in _SPACE.split(text) if w] if _SEPARATORS.search(text) else text.split()
    return [w.encode("utf-8", "replace") for w in found]


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every whole text, without added special tokens.

    The vocabulary has to drop white space and use a normalizer that works word by word.
    Null and empty texts have no ids. Repeated rows each get theirs.
    """
    parts = max(1, docs.count() // wordblocks.PART_DOCS)
    blocks = wordblocks.store(
        wordblocks.split_blocks(docs, key, text, _words, parts, block_bytes=BLOCK_BYTES, level=6), parts
    )

    def ids_of(part: int, words: list[bytes], counts: np.ndarray) -> tuple[list[bytes], list[int]]:
        tokenizer = load_tokenizer(vocabulary)
        out = []
        for i in range(0, len(words), 10_000):
            batch = [w.decode() for w in words[i : i + 10_000]]
            for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                ids = np.array([0, *e.ids], "<u4")
                ids[0] = len(ids) - 1
                out.append(ids.tobytes())
        return out, []

    kind = wordblocks.key_type(blocks)

    def put_back(texts: pa.Table, answers: pa.Table) -> pa.Table:
        numbers, starts, counts, flat, base = [], [], [], [], 0
        for own, packed in zip(answers.column("numbers").to_pylist(), answers.column("answers").to_pylist()):
            own, values = wordblocks.unpack_rising(own), wordblocks.unpack(packed).astype("<u4")
            at, first = 0, np.empty(len(own), np.int64)
            sizes = values.tolist()
            for i in range(len(own)):
                first[i] = at
                at += 1 + sizes[at]
            numbers.append(own)
            starts.append(base + first + 1)
            counts.append(values[first].astype(np.int64))
            flat.append(values)
            base += len(values)
        keys, ids, sizes = [], [], []
        if numbers:
            order = np.argsort(np.concatenate(numbers))
            starts, counts, flat = np.concatenate(starts)[order], np.concatenate(counts)[order], np.concatenate(flat)
        for row in texts.to_pylist():
            sequence, lengths = wordblocks.unpack(row["sequence"]), wordblocks.unpack(row["lengths"])
            keys += row["keys"]
            if len(sequence):
                ids.append(flat[wordblocks.spans(starts[sequence], counts[sequence])].astype(np.int32))
                total = np.r_[0, np.cumsum(counts[sequence])]
            else:
                total = np.zeros(1, np.int64)
            ends = np.cumsum(lengths)
            sizes.append(total[ends] - total[ends - lengths])
        offsets = np.r_[0, np.cumsum(np.concatenate(sizes))].astype(np.int32)
        values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
        return pa.table({"key": pa.array(keys, kind), "ids": pa.ListArray.from_arrays(pa.array(offsets), values)})

    key_kind = blocks.schema["keys"].dataType.elementType.simpleString()
    return (
        blocks.select("block", "keys", "lengths", "sequence").groupBy("block")
        .cogroup(wordblocks.ask(blocks, ids_of).groupBy("block"))
        .applyInArrow(lambda a, b: put_back(a.drop_columns("block"), b), f"key {key_kind}, ids array<int>")
        .withColumnRenamed("key", key)
    )


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded", packed: str | None = None) -> DataFrame:
    """Add the text of ``ids`` as column ``into``, special tokens included.

    The ids are joined to the vocabulary's pieces, a table that is small by design and so
    is sent to every task, where an id is its row. The pieces stand with spaces between
    them, as in a vocabulary without a decoder. Null ids give an empty text. ``packed``
    names one more column for the ids as little-endian unsigned 32-bit integers.
    """
    from tokenizers import Tokenizer

    known = {i: piece for piece, i in Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True).items()}
    pieces = pa.array([known.get(i, "") for i in range(max(known) + 1)], pa.string())
    into = unused(into, encoded)
    fields = [StructField(into, StringType())]
    if packed:
        packed = unused(packed, encoded)
        fields.append(StructField(packed, BinaryType()))
    out = StructType([*encoded.schema.fields, *fields])
    names = out.names

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, DECODED_ROWS):
                b = whole.slice(start, DECODED_ROWS)
                lists = b.column(ids)
                flat = lists.flatten()
                offsets = np.r_[0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())].astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), pieces.take(flat)), " ")
                columns = [*b.columns, texts]
                if packed:
                    values = pa.py_buffer(flat.to_numpy().astype("<u4"))
                    columns.append(pa.BinaryArray.from_buffers(pa.binary(), b.num_rows, [None, pa.py_buffer(4 * offsets), values]))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return encoded.mapInArrow(run, out)
