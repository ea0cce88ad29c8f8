"""Alignment of two tokenizers over a collection: which tokens of one stand for which of the other.

Equal texts are brought together by a shuffle on the whole text, so each distinct text is
tokenised and aligned once, however many copies it has. Byte offsets where tokens of both
sides end cut a text into groups; the two tokens that end there are linked. Links are
counted over the collection with every text's number of copies, and the measures of the
texts are joined back to the documents.

Linked tokens end at the same byte, so the shorter one is a suffix of the longer one. The
pairs for which this holds are listed from the vocabularies alone, and their number, some
hundred thousand, is all that ever reaches the driver or is sent to every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import in_chunks, load_tokenizer
from epiframe.llm.wordblocks import Numbers, spans
from epiframe.session import new_output_dir

BATCH_BYTES = 1 << 20
#: So many words are remembered between batches.
KNOWN_WORDS = 100_000
#: Copies of a text are joined to its measures in so many shares.
SHARES = 64
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _byte_characters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: printable ones themselves, then U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, by id."""
    from tokenizers import Tokenizer

    codes = _byte_characters()
    tokenizer = Tokenizer.from_file(path)
    plain = tokenizer.get_vocab(with_added_tokens=False)
    out = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in plain.items():
        out[i] = bytes(codes[c] for c in token) if all(c in codes for c in token) else token.encode()
    return out


def piece_tokens(path: str) -> list[bytes]:
    """The bytes of every piece of a sentence-piece model, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces
    ]


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted codes ``(a id << 32) + b id`` of all pairs of tokens of which one ends with the other."""
    found = set()
    for left, right, swapped in ((a, b, False), (b, a, True)):
        ids: dict[bytes, list[int]] = {}
        for i, token in enumerate(right):
            ids.setdefault(token, []).append(i)
        for i, token in enumerate(left):
            for start in range(len(token)):
                for j in ids.get(token[start:], ()):
                    found.add((j << 32) + i if swapped else (i << 32) + j)
    return np.array(sorted(found), np.int64)


class Aligner:
    """Tokenises texts both ways and cuts them where tokens of both sides end.

    Tokens of both sides end before a space that stands between a word and another, so a
    text's groups are those of its words one after another, and each word is tokenised and
    aligned once for all texts that follow.
    """

    def __init__(self, byte_path: str, piece_path: str, a: list[bytes], b: list[bytes]):
        from sentencepiece import SentencePieceProcessor

        with open(byte_path, encoding="utf-8") as f:
            self.tokenizer = load_tokenizer(f.read())
        self.tokenizer.encode_special_tokens = True
        self.model = SentencePieceProcessor(model_file=piece_path)
        self.tokens = a, b
        self.sizes = [np.array([len(t) for t in side], np.int64) for side in (a, b)]
        # Every id as it is written within its group, at the end of its side, and at the end of a word.
        self.written = pa.array(
            [f"{i}{end}" for side, ends in ((a, ",|"), (b, (",", ";", ""))) for end in ends for i in range(len(side))]
        )
        # A piece with a space after another character could join two words.
        self.split = re.compile("(?!)" if any(b" " in t.lstrip(b" ") for t in b) else r"(?<=[^ ]) (?=\S)")
        self.words, self.groups = Numbers(), []
        self.numbers, self.links = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def _forget(self, kept: int = 0) -> None:
        """Forget all but the first words, which frequent ones are among."""
        self.words, self.groups = Numbers(islice(self.words.items(), kept)), self.groups[:kept]
        self.numbers = self.numbers[:kept]
        self.links = self.links[: self.numbers[:, 3].sum()]

    def _learn(self) -> None:
        """Tokenise and align the words that are new."""
        new = list(self.words)[len(self.groups) :]
        numbers, links = [self.numbers], [self.links]
        for i in range(0, len(new), 5_000):
            counts, groups, linked = self._align(new[i : i + 5_000])
            numbers.append(counts)
            self.groups += groups
            links.append(linked)
        self.numbers, self.links = np.concatenate(numbers), np.concatenate(links)

    def _align(self, words: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Whether each word is given back, its numbers of tokens and groups; its groups as text; all links' pairs."""
        whole = [f" {w}" for w in words]
        sides = (
            [e.ids for e in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)],
            self.model.encode(words, num_threads=1),
        )
        right = np.ones(len(words), bool)
        for side, tokens in zip(sides, self.tokens):
            if b"".join(map(tokens.__getitem__, chain.from_iterable(side))) != "".join(whole).encode():
                right &= [b"".join(map(tokens.__getitem__, ids)) == w.encode() for ids, w in zip(side, whole)]
        numbers = np.zeros((len(words), 4), np.int64)
        if not right.any():
            return numbers, [""] * len(words), np.zeros(0, np.int64)
        if not right.all():
            sides = [[ids for ids, ok in zip(side, right.tolist()) if ok] for side in sides]
        n_a, n_b = (np.fromiter(map(len, side), np.int64) for side in sides)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in sides)
        # Both sides cover the same bytes, so offsets over all words stay comparable.
        ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        common = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(side, common) for side in ends]
        group = [np.searchsorted(common, side) for side in ends]
        n_groups = np.diff(np.r_[0, np.searchsorted(common, ends[0][np.cumsum(n_a) - 1]) + 1])
        numbers[right] = np.column_stack([np.ones(len(n_a), np.int64), n_a, n_b, n_groups])

        form = a.copy(), b + 2 * len(self.tokens[0])
        form[0][last[0]] += len(self.tokens[0])
        form[1][last[1]] += len(self.tokens[1])
        form[1][np.cumsum(n_b) - 1] += len(self.tokens[1])
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.r_[0, last[1] + 1][group[0]]] = form[0]
        order[np.arange(len(b)) + last[0][group[1]] + 1] = form[1]
        offsets = pa.array(np.r_[0, np.cumsum(numbers[:, 1] + numbers[:, 2])], pa.int32())
        written = pc.binary_join(pa.ListArray.from_arrays(offsets, self.written.take(pa.array(order))), "")
        return numbers, written.to_pylist(), (a[last[0]] << 32) + b[last[1]]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For every text (none of them empty) its numbers of tokens and groups, its groups as text, and all links' pairs.

        The numbers have the columns ``a``, ``b`` and ``groups``. Texts that either side
        doesn't give back byte for byte have zeros.
        """
        if len(self.words) > KNOWN_WORDS:
            self._forget(KNOWN_WORDS // 2)
        found = [list(map(self.words.__getitem__, self.split.split(text))) for text in texts]
        self._learn()
        lengths = np.array([len(words) for words in found])
        sequence = np.fromiter(chain.from_iterable(found), np.int64, lengths.sum())
        sums = np.add.reduceat(self.numbers[sequence], np.cumsum(lengths) - lengths)
        given_back = sums[:, 0] == lengths
        sequence = sequence[np.repeat(given_back, lengths)]
        counts = self.numbers[:, 3]
        links = self.links[spans((np.cumsum(counts) - counts)[sequence], counts[sequence])]
        groups = [";".join(map(self.groups.__getitem__, words)) if ok else "" for words, ok in zip(found, given_back.tolist())]
        return np.where(given_back[:, None], sums[:, 1:], 0), groups, links


def _in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def _places(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of an Arrow column, and how many each row has."""
    return np.frombuffer(b"".join(links.to_pylist()), "<i4"), pc.binary_length(links).to_numpy() // 4


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text``, ``copies`` and ``shares`` of every distinct text that isn't null or empty.

    ``shares`` has a bit for each of ``SHARES`` shares of keys in which the text occurs.
    """
    rows = docs.select(F.col(text).alias("text"), _share(key).alias("share")).where("text <> ''")
    return rows.groupBy("text").agg(
        F.count("*").alias("copies"), F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares")
    )


def _share(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARES)).cast("int")


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def align_documents(
    docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, key: str = "doc_id", text: str = "text",
    groups_as: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Token counts, groups and links of every document under two tokenizers.

    A is a byte-level vocabulary (``byte_path``; ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``
    by default) and gets a space before the text, B a sentence-piece model (``piece_path``;
    ``piece_bpe_32k.model``), which adds one itself. Returned for each document:

    * ``n_a``, ``n_b``: tokens of each side; ``n_groups``, ``n_links``: groups and links.
    * ``n_best``: links whose pair is the most frequent one of its B token in the collection,
      ties included; ``count_sum``: the pairs' numbers of links in the collection, added up.
    * ``groups``: ids as ``a1,a2|b1;a3|b2,b3``. ``groups_as`` can turn this text into
      something shorter, such as a digest, before it is joined to all copies.

    Null and empty texts, and those that either side doesn't give back byte for byte, have
    zeros and an empty ``groups``. Every row gets its measures, repeated rows and null keys
    too; other columns are not used.
    """
    byte_path = byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    a, b = byte_level_tokens(byte_path), piece_tokens(piece_path)
    pairs = possible_pairs(a, b)
    schema = "digest binary, copies bigint, shares bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"

    def run(batches):
        aligner = None
        for batch in in_chunks(batches, "text", BATCH_BYTES):
            aligner = aligner or Aligner(byte_path, piece_path, a, b)
            numbers, groups, links = aligner.align(batch.column("text").to_pylist())
            # Every link as the 4-byte place of its pair.
            offsets = pa.py_buffer((4 * np.r_[0, np.cumsum(numbers[:, 2])]).astype(np.int32))
            places = pa.py_buffer(np.searchsorted(pairs, links).astype("<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("digest", "copies", "shares")), *(pa.array(c) for c in numbers.T),
                    pa.array(groups, pa.string()), pa.BinaryArray.from_buffers(pa.binary(), batch.num_rows, [None, offsets, places]),
                ],
                names=["digest", "copies", "shares", "n_a", "n_b", "n_groups", "groups", "links"],
            )

    spark = docs.sparkSession
    distinct = distinct_texts(docs, key, text).select("text", "copies", "shares", _digest("text").alias("digest"))
    stored = new_output_dir(spark, "aligned")
    distinct.mapInArrow(run, schema).withColumn("groups", groups_as(F.col("groups"))).write.parquet(stored)
    aligned = spark.read.parquet(stored)

    def count(batches):
        total = np.zeros(len(pairs), np.int64)
        for batch in _in_slices(batches):
            at, sizes = _places(batch.column("links"))
            np.add.at(total, at, np.repeat(batch.column("copies").to_numpy(), sizes))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["link", "n"])

    # At most as many rows as there are possible pairs, whatever the number of texts.
    counted = aligned.select("links", "copies").mapInArrow(count, "link bigint, n bigint").groupBy("link").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(pairs), np.int64)
    counts[counted["link"]] = counted["n"]
    highest = np.zeros(len(b), np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    best = counts == highest[pairs & 0xFFFFFFFF]

    def measure(batches):
        for batch in _in_slices(batches):
            at, sizes = _places(batch.column("links"))
            ends = np.cumsum(sizes)
            sums = [np.r_[0, np.cumsum(values[at])] for values in (best.astype(np.int64), counts)]
            more = [pa.array(s[ends] - s[np.r_[0, ends[:-1]]]) for s in sums]
            rest = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *more], names=[*rest.schema.names, "n_best", "count_sum"])

    groups_type = aligned.schema["groups"].dataType.simpleString()
    measured = aligned.drop("copies", "n_links").mapInArrow(
        measure, f"digest binary, shares bigint, n_a bigint, n_b bigint, n_groups bigint, groups {groups_type}, n_best bigint, count_sum bigint"
    )
    shares = F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda s: F.getbit(F.col("shares"), s) == 1)
    dealt = measured.withColumn("n_links", F.col("n_groups")).withColumn("share", F.explode(shares))
    rows = docs.select(F.col(key).alias("key"), _share(key).alias("share"), _digest(text).alias("digest"))
    zeros = [F.coalesce(m, F.lit(0).cast("bigint")).alias(m) for m in _MEASURES]
    found = rows.join(dealt, ["digest", "share"], "left").select("key", *zeros, "groups")
    return found.withColumn("groups", F.coalesce("groups", groups_as(F.lit("")))).withColumnRenamed("key", key)
