"""A Katz backoff language model over runs of words, counted and evaluated in Spark partitions.

A run that was seen keeps a Good-Turing discounted share of its context's count; what is
left goes to the words unseen after that context, by their probability after the context
without its first word, scaled so that every context sums to one exactly. Single words
are discounted the same way, and what they leave is the probability of any unknown word.

Each length of runs is looked up after the one below it. A block of texts adds up its
equal runs first, so a run is one entry per block however frequent it is. Entries go to
partitions by context. A run that only one block has is the context of that block's own
runs only, so the block counts these itself. Contexts so frequent that they would fill a partition are dealt out
by all words; such contexts are few by definition, and their totals are added up apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.llm import wordblocks
from epiframe.llm.common import cut_and_free

HOT_SHARE = 1000
_TOP = 5
_PIECE = 1 << 18


def discounts(seen: list[int]) -> np.ndarray:
    """Factor for each count from 0 to ``_TOP`` and above, given how many types occur 1, 2, ... ``_TOP`` + 1 times.

    Where the sample gives no valid Good-Turing factor, half an occurrence is taken off instead.
    """
    n = [0, *seen]
    out = np.ones(_TOP + 2)
    common = (_TOP + 1) * n[_TOP + 1] / n[1] if n[1] else 1.0
    for r in range(1, _TOP + 1):
        ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        value = (ratio - common) / (1 - common) if common < 1 else 0.0
        out[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return out


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, _TOP + 1)]


@dataclass
class Words:
    """Totals of the training words and the discounts of single words."""

    total: int
    distinct: int
    factors: np.ndarray
    unknown: float
    scale: float

    @classmethod
    def of(cls, total: int, distinct: int, seen: list[int]) -> Words:
        factors = discounts(seen)
        kept = sum(r * n * factors[r] for r, n in enumerate(seen[:_TOP], 1)) + total - sum(
            r * n for r, n in enumerate(seen[:_TOP], 1))
        # Without rare words nothing is left for unknown ones, so one more occurrence is assumed.
        scale = float(total if kept < total else total + 1)
        return cls(total, distinct, factors, 1 - kept / scale if total else 1.0, scale)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.factors) / self.scale, self.unknown)


def _tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and an empty word as the end of the text."""
    return [*text.encode("utf-8", "replace").lower().split(), b""]


def _number_words(part: int, counts: np.ndarray, parts: int) -> tuple[np.ndarray, list[int]]:
    """Each word's number, which is unique over all partitions, and its training count.

    Frequent words have the smallest numbers, so that these take little space where the
    words are stored again and again.
    """
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return np.column_stack([rank * parts + part, counts]), [int(counts.sum()), int((counts > 0).sum()), *_rare(counts)]


def _rare(counts: np.ndarray) -> list[int]:
    """How many of the counts are 1, 2, ... ``_TOP`` + 1."""
    return np.bincount(np.minimum(counts, _TOP + 2), minlength=_TOP + 3)[1 : _TOP + 2].tolist()


def _sums(rows: DataFrame, column: str, size: int) -> list[int]:
    found = rows.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    by = {r["pos"]: r["n"] for r in found}
    return [by.get(i, 0) for i in range(size)]


_ANSWERS = "block bigint, size int, part int, numbers binary, answers binary, all binary, rare binary, used binary, alone binary"
_TOTALS = "seen array<bigint>, frequent array<struct<context: array<bigint>, sums: array<double>>>"
_ANSWER_SCHEMA = pa.schema(
    [
        ("block", pa.int64()), ("size", pa.int32()), ("part", pa.int32()),
        *((c, pa.binary()) for c in ("numbers", "answers", "all", "rare", "used", "alone")), ("seen", pa.list_(pa.int64())),
        ("frequent", pa.list_(pa.struct([("context", pa.list_(pa.int64())), ("sums", pa.list_(pa.float64()))]))),
    ]
)


def _codes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One number for each row of ``columns``: equal for equal rows, and in the order of the rows."""
    columns = iter(columns)
    out = next(columns).astype(np.int64)
    for c in columns:
        size = int(c.max(initial=0)) + 1
        if (int(out.max(initial=0)) + 1) * size >= 1 << 63:
            out = np.unique(out, return_inverse=True)[1]
        out *= size
        out += c
    return out


def _changes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Whether each row of ``columns`` differs from the one before it; the first row does."""
    return np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]


@dataclass
class Runs:
    """Discounts of the runs of one length, and the totals of their frequent contexts."""

    factors: np.ndarray
    frequent: dict[tuple[int, ...], list[float]]

    def probability(
        self, count: np.ndarray, occurrences: np.ndarray, lost: np.ndarray, used: np.ndarray, lower: np.ndarray
    ) -> np.ndarray:
        """Probability of each run's last word after the others.

        ``occurrences`` and ``lost`` are the context's count and what discounts take off it,
        ``used`` the ``lower`` probabilities of all words seen after it.
        """
        # A context without rare words leaves nothing for others, so one more occurrence is assumed there.
        scale = np.where(lost > 0, occurrences, occurrences + 1)
        left = 1 - (occurrences - lost) / scale
        # An unseen word is part of what is not used, which rounding must not make smaller than the word.
        return np.where(count > 0, _discounted(count, self.factors) / scale, left * lower / np.maximum(1 - used, lower))

    def lost(self, rare: np.ndarray) -> np.ndarray:
        """What discounts take off contexts with so many runs seen 1 to ``_TOP`` times (one row for each count)."""
        return (np.arange(1, _TOP + 1) * (1 - self.factors[1 : _TOP + 1])) @ rare

    def sums(self, context: tuple[int, ...]) -> tuple[float, float, float]:
        """Count of a frequent context, what discounts take off it, and the lower probabilities of the words seen after it."""
        *rare, occurrences, used = self.frequent[context]
        return occurrences, self.lost(np.array(rare)), used


def _contexts(new: np.ndarray, count: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
    """For sorted distinct runs: where each context begins, each run's context, and the contexts' sums.

    ``new`` is true for the first run of each context. The sums are how many of its runs
    occur 1 to ``_TOP`` times (one row for each count), its occurrences, and the ``lower``
    probabilities of the words seen after it.
    """
    begin = np.flatnonzero(new)
    rare = np.array([np.add.reduceat(count == r, begin, dtype=np.int64) for r in range(1, _TOP + 1)])
    context = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(count)]))
    return begin, context, rare, np.add.reduceat(count, begin), np.add.reduceat(np.where(count > 0, lower, 0.0), begin)


class _Block:
    """The texts of a block, with every word's probability by the runs that are answered so far.

    What is worked out for runs is worked out a partition or ``_PIECE`` at a time, so that a
    block takes little more memory than a few numbers for each of its words.
    """

    def __init__(self, row: dict, answers: pa.Table, words: Words, runs: list[Runs], parts: int):
        self.parts, self.least = parts, max(1, words.total // HOT_SHARE)
        answers = answers.to_pylist()
        self.sequence, self.lengths = wordblocks.unpack(row["sequence"]).astype(np.int32), wordblocks.unpack(row["lengths"])
        table = np.zeros((2, self.sequence.max() + 1), np.int64)
        for r in answers:
            if r["size"] == 1:
                table[:, wordblocks.unpack_rising(r["numbers"])] = wordblocks.unpack(r["answers"]).reshape(2, -1)
        self.word, self.count = table
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.taught = np.repeat([k["taught"] for k in row["keys"]], self.lengths)
        self.probability = words.probability(self.count)[self.sequence]
        hot = self.count >= self.least
        self.hot_start, self.hot = hot[self.sequence[-1]], hot[self.sequence]
        self.alone, self.seen_alone = np.zeros(len(self.sequence), bool), [0] * (_TOP + 1)
        for size, learnt in enumerate(runs, 2):
            self._answer(size, learnt, [r for r in answers if r["size"] == size])

    def _earlier(self, places: int) -> np.ndarray:
        """For each word the one so many places before it. Before its first word, a text has end words."""
        end, size = self.sequence[-1], len(self.sequence)
        out = np.full(size, end)
        out[places:] = self.sequence[: max(0, size - places)]
        for i in range(places):
            out[self.starts[self.lengths > i] + i] = end
        return out

    def _distinct(self, size: int):
        """The distinct runs in order, and how they are dealt.

        Returns a place where each occurs, each word's run, which runs begin a context, which
        have a frequent one, and the runs by partition with the partitions' bounds. Runs whose
        context only this block has are dealt to no partition, and come last.
        """
        codes = _codes(self._earlier(i) for i in range(size - 1, -1, -1))
        order = np.argsort(codes)
        different = _changes([codes[order]])
        del codes
        place, run = order[different], np.empty(len(order), np.int32)
        run[order] = np.cumsum(different, dtype=np.int32) - 1
        del order, different
        hot = np.r_[False, self.hot[:-1]]
        hot[self.starts] = self.hot_start
        alone = np.r_[False, self.alone[:-1]]
        alone[self.starts] = False
        alone = alone[place]
        hot = hot[place] & ~alone
        new, mixed = np.zeros(len(place), bool), np.zeros(len(place), np.uint64)
        for i in range(size - 1, -1, -1):
            own = self._earlier(i)[place]
            if i:
                new |= _changes([own])
            mixed += (self.word[own] if i else np.where(hot, self.word[own] + 1, 0)).view(np.uint64)
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        # Small numbers are sorted faster.
        kind = np.min_scalar_type(self.parts)
        part = np.where(alone, kind.type(self.parts), (mixed % np.uint64(self.parts)).astype(kind))
        del mixed
        order = np.argsort(part, kind="stable")
        return place, run, new, hot, order, np.searchsorted(part[order], np.arange(self.parts + 1, dtype=kind))

    def questions(self, size: int):
        """For each partition that has some, the distinct runs of ``size`` words with their training counts."""
        place, run, _, hot, order, bounds = self._distinct(size)
        taught = np.bincount(run[self.taught], minlength=len(place))
        self.seen_alone = _rare(taught[order[bounds[-1] :]])
        lower = np.where(taught > 0, self.probability[place], 0).astype("<f4").view("<u4")
        columns = [self._earlier(i) for i in range(size - 1, -1, -1)]
        for p in np.flatnonzero(np.diff(bounds)).tolist():
            own = order[bounds[p] : bounds[p + 1]]
            run_words = (self.word[c[place[own]]] for c in columns)
            yield p, [wordblocks.pack(c) for c in (*run_words, taught[own], lower[own], hot[own])]

    def _answer(self, size: int, learnt: Runs, answers: list[dict]) -> None:
        place, run, new, hot, order, bounds = self._distinct(size)
        begin = place[new & hot]
        contexts = zip(*(self.word[self._earlier(i)[begin]].tolist() for i in range(size - 1, 0, -1)))
        frequent = np.array([learnt.sums(c) for c in contexts]).reshape(-1, 3).T
        whose = np.cumsum(new & hot, dtype=np.int32) - 1
        probability, common, alone = self.probability[place], np.zeros(len(place), bool), np.ones(len(place), bool)
        del place, begin
        for r in answers:
            own = order[bounds[r["part"]] : bounds[r["part"] + 1]]
            count, sums = wordblocks.unpack(r["answers"]), np.zeros((3, len(own)))
            sums[0], sums[1] = wordblocks.unpack(r["all"]), learnt.lost(wordblocks.unpack(r["rare"]).reshape(_TOP, -1))
            sums[2, count == 0] = np.frombuffer(r["used"])
            sums[:, hot[own]] = frequent[:, whose[own[hot[own]]]]
            probability[own], common[own] = learnt.probability(count, *sums, probability[own]), count >= self.least
            alone[own] = np.unpackbits(np.frombuffer(r["alone"], np.uint8), count=len(own))
        taught = np.bincount(run[self.taught], minlength=len(new))
        for own in _pieces(order[bounds[-1] :], new):
            count, lower = taught[own], probability[own].astype("<f4").astype(float)
            _, context, rare, total, after = _contexts(new[own], count, lower)
            sums = total[context], learnt.lost(rare)[context], after[context]
            probability[own], common[own] = learnt.probability(count, *sums, probability[own]), count >= self.least
        self.probability, self.hot, self.alone = probability[run], common[run], alone[run]


def _pieces(runs: np.ndarray, new: np.ndarray) -> list[np.ndarray]:
    """Cut sorted runs into pieces of about ``_PIECE``, none of them within a context."""
    begin = np.r_[np.flatnonzero(new[runs]), len(runs)]
    cuts = np.unique(begin[np.searchsorted(begin, np.arange(_PIECE, len(runs), _PIECE))])
    return [p for p in np.split(runs, cuts) if len(p)]


def _add_up(table: pa.Table, size: int) -> pa.Table:
    """Counts of one partition's runs over all blocks, and those of their contexts, in the order of the questions."""
    packed = table.column("runs").to_pylist()
    sizes = [len(wordblocks.unpack(r[-1])) for r in packed]
    *columns, taught, lower, hot = (np.concatenate([wordblocks.unpack(r[i]) for r in packed]) for i in range(size + 3))
    codes = _codes(columns)
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    run = np.empty(len(order), np.int64)
    run[order] = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(order)]))
    count = np.add.reduceat(taught[order], first)
    at = order[first]
    # Only blocks that teach a run give its lower probability.
    lower = np.maximum.reduceat(lower[order], first).astype("<u4").view("<f4").astype(float)
    begin, context, rare, occurrences, used = _contexts(_changes(c[at] for c in columns[:-1]), count, lower)
    # A block asks for each of its runs once.
    alone = np.diff(np.r_[first, len(order)]) == 1
    frequent = [
        {"context": [int(c[at[begin[i]]]) for c in columns[:-1]], "sums": [*rare[:, i].tolist(), occurrences[i], used[i]]}
        for i in np.flatnonzero(hot[at[begin]]).tolist()
    ]
    out = []
    for block, own in zip(table.column("block").to_pylist(), np.split(run, np.cumsum(sizes)[:-1])):
        whose = context[own]
        out.append(
            {
                "block": block, "size": size, "part": table.column("part")[0].as_py(), "answers": wordblocks.pack(count[own]),
                "all": wordblocks.pack(occurrences[whose]), "rare": wordblocks.pack(rare[:, whose].reshape(-1)),
                "used": used[whose[count[own] == 0]].tobytes(), "alone": np.packbits(alone[own]).tobytes(),
            }
        )
    seen = np.array([_rare(count), *(s for s in table.column("seen").to_pylist() if s)]).sum(axis=0).tolist()
    out[0] |= {"seen": seen, "frequent": frequent}
    return pa.Table.from_pylist(out, _ANSWER_SCHEMA)


def _learn(blocks: DataFrame, answers: DataFrame, words: Words, runs: list[Runs], parts: int) -> tuple[DataFrame, Runs]:
    """Look up the runs that are one word longer than those in ``answers``."""
    size = len(runs) + 2

    def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        block = _Block(row, answers, words, runs, parts)
        # The first word of a text is always asked for, so every block has a question to send its own counts with.
        found = list(block.questions(size))
        return pa.table(
            {
                "block": pa.array([row["block"]] * len(found), pa.int64()), "part": pa.array([p for p, _ in found], pa.int32()),
                "runs": pa.array([r for _, r in found], pa.list_(pa.binary())),
                "seen": pa.array([block.seen_alone, *[None] * (len(found) - 1)], pa.list_(pa.int64())),
            }
        )

    asked = _with_answers(blocks, answers).applyInArrow(ask, "block bigint, part int, runs array<binary>, seen array<bigint>")
    found = cut_and_free(asked.groupBy("part").applyInArrow(lambda table: _add_up(table, size), f"{_ANSWERS}, {_TOTALS}"))
    each = [F.sum(F.col("f.sums")[i]) for i in range(_TOP + 2)]
    # At most HOT_SHARE contexts can hold a share of 1 / HOT_SHARE of all training tokens each.
    frequent = found.select(F.explode("frequent").alias("f")).groupBy("f.context").agg(F.array(*each)).collect()
    learnt = Runs(discounts(_sums(found, "seen", _TOP + 1)), {tuple(r[0]): r[1] for r in frequent})
    return found.drop("seen", "frequent"), learnt


def _with_answers(blocks: DataFrame, answers: DataFrame):
    return blocks.select("block", "keys", "lengths", "sequence").groupBy("block").cogroup(answers.groupBy("block"))


def score_texts(docs: DataFrame, taught: Column, key: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Learn the model from the rows where ``taught`` holds and score every text by it.

    Returns ``key``, ``taught``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (add-one single-word model) and ``score``, both log10 probabilities of the whole text.
    ``order`` is the length of the longest runs: a word's probability depends on the
    ``order`` - 1 words before it. Words lie between ASCII white space, with A-Z
    lower-cased; every text has one more token, its end, which also stands for the words
    before the first. Null texts count as empty, repeated rows each count. Without
    training rows every token is an unknown word.
    """
    parts = max(1, docs.count() // wordblocks.PART_DOCS)
    learnt = F.coalesce(taught, F.lit(False))
    rows = docs.select(F.struct(F.col(key).alias("doc"), learnt.alias("taught")).alias("key"), text, learnt.alias("taught"))
    blocks = wordblocks.store(wordblocks.split_blocks(rows, "key", text, _tokens, parts, count_if="taught"), parts)
    found = cut_and_free(wordblocks.ask(blocks, lambda part, words, counts: _number_words(part, counts, parts)))
    total, distinct, *seen = _sums(found, "summary", _TOP + 3)
    words, runs = Words.of(total, distinct, seen), []
    answers = found.select("block", F.lit(1).alias("size"), F.lit(0).alias("part"), "numbers", "answers")
    for _ in range(order - 1):
        more, learnt_runs = _learn(blocks, answers, words, runs, parts)
        answers = answers.unionByName(more, allowMissingColumns=True)
        runs = [*runs, learnt_runs]

    doc_type = wordblocks.key_type(blocks).field("doc").type
    doc_kind = blocks.schema["keys"].dataType.elementType["doc"].dataType.simpleString()

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        block = _Block(row, answers, words, runs, parts)
        by_word = (block.count > 0).astype(np.int64), np.log10((block.count + 1) / (total + distinct + 1))
        known, base = (np.add.reduceat(x[block.sequence], block.starts) for x in by_word)
        score = np.add.reduceat(np.log10(block.probability), block.starts)
        return pa.table(
            {
                "doc": pa.array([k["doc"] for k in row["keys"]], doc_type), "taught": [k["taught"] for k in row["keys"]],
                "n_tokens": block.lengths, "n_known": known, "base_score": base, "score": score,
            }
        )

    scored = _with_answers(blocks, answers).applyInArrow(
        score, f"doc {doc_kind}, taught boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(
        F.col("doc").alias(key), "taught", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )
