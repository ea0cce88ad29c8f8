"""Periodic runs of words: stretches that repeat a passage several times in a row.

A run with period q has words q apart equal throughout. For periods from s to 2s - 1, s
being a power of two, a run of four periods holds a whole block of s words that starts at
a multiple of s and occurs again q words later. So every such block is slid over the words
after it, and the sum of squared differences of word numbers is computed for all distances
at once by a number-theoretic transform: whole-number arithmetic without rounding, in
which equal stretches give exactly zero. Each zero is a distance to extend into a run.

A zero modulo the prime can also come from unequal stretches; extending compares the words
themselves, so these give no run. Blocks that can't occur again in time, since one of
their words doesn't, are left out before the transform, and so are those inside a run that
is already known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import in_chunks
from epiframe.llm.wordblocks import Numbers

#: The prime 119 * 2**23 + 1, which has roots of unity for lengths up to 2**23, and a generator of them.
PRIME, GENERATOR = 998_244_353, 3
BATCH_BYTES = 4 << 20
_TRANSFORM_WORDS = 1 << 20


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform modulo ``PRIME`` of every row; the length is a power of two."""
    n = rows.shape[1]
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(max(1, n // 2), np.int64)
    filled = 1
    while filled < len(powers):
        powers[filled : 2 * filled] = powers[:filled] * pow(root, filled, PRIME) % PRIME
        filled *= 2
    out, half = rows % PRIME, n // 2
    # Every pass halves the transforms' length and doubles their number, with results in natural order.
    out = out.reshape(len(rows), n, 1)
    while half:
        even, odd = out[:, :half], out[:, half:]
        turned = (even - odd) * powers[:: len(powers) // half][:half, None] % PRIME
        out = np.stack([(even + odd) % PRIME, turned], axis=2).reshape(len(rows), half, -1)
        half //= 2
    out = out.reshape(len(rows), n)
    return out * pow(n, -1, PRIME) % PRIME if inverse else out


def _distances(words: np.ndarray, starts: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``s`` words at ``starts`` that occur again ``s`` to ``2 * s - 1`` words later: their starts and distances."""
    padded = np.r_[words, np.zeros(3 * s, np.int64)]
    found = []
    for i in range(0, len(starts), max(1, _TRANSFORM_WORDS // (4 * s))):
        some = starts[i : i + max(1, _TRANSFORM_WORDS // (4 * s))]
        block = padded[some[:, None] + np.arange(s)]
        after = padded[some[:, None] + np.arange(s, 3 * s - 1)]
        # The block backwards, so that the product of the transforms belongs to the sums over equal distances.
        size = 4 * s
        left, right = np.zeros((2, len(some), size), np.int64)
        left[:, :s], right[:, : 2 * s - 1] = block[:, ::-1], after
        products = transform(transform(left) * transform(right) % PRIME, inverse=True)[:, s - 1 : 2 * s - 1]
        squares = np.zeros((len(some), 2 * s), np.int64)
        np.cumsum(after * after % PRIME, axis=1, out=squares[:, 1:])
        sums = (block * block % PRIME).sum(axis=1)[:, None] + squares[:, s:] - squares[:, :s] - 2 * products
        row, offset = np.nonzero(sums % PRIME == 0)
        inside = some[row] + 2 * s + offset <= len(words)
        found.append((some[row[inside]], s + offset[inside]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (starts[:0], starts[:0])


def _reach(same: np.ndarray, step: int = 64) -> int:
    """How many of the values are true before the first false one, looking at ever longer pieces."""
    at = 0
    while at < len(same):
        piece = same[at : at + step]
        if not piece.all():
            return at + int(piece.argmin())
        at, step = at + step, 2 * step
    return len(same)


class _Equal:
    """Whether words ``period`` apart are equal, compared only where asked."""

    def __init__(self, words: np.ndarray, period: int, start: int, step: int):
        self.words, self.period, self.start, self.step = words, period, start, step

    def __len__(self) -> int:
        return len(self.words) - self.period - self.start if self.step > 0 else self.start + 1

    def __getitem__(self, part: slice) -> np.ndarray:
        a, b = part.start, min(part.stop, len(self))
        if self.step > 0:
            first, last = self.start + a, self.start + b
            return self.words[first:last] == self.words[first + self.period : last + self.period]
        first, last = self.start - b + 1, self.start - a + 1
        return (self.words[first:last] == self.words[first + self.period : last + self.period])[::-1]


def runs_of(words: np.ndarray, least: int = 6, repeats: int = 4, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    ``words`` are whole numbers, equal for equal words. A run keeps its smallest period as
    far as possible to both sides and has at least ``least`` words and ``repeats``
    (4 or more) periods. Several texts can be searched at once with a negative number of
    its own after each; ``longest`` is then the length of the longest one.
    """
    n, runs = len(words), {}
    longest = n if longest is None else longest
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    known = np.zeros(n + 1, np.int64)
    s = 1
    while repeats * s <= longest:
        starts = np.arange(0, n - 2 * s + 1, s)
        lone = np.r_[0, np.cumsum(again >= 2 * s)]
        starts = starts[lone[starts + s] == lone[starts]]
        # Where a shorter period holds for a block and all words it is compared with, only multiples of it are found.
        if runs and len(starts):
            known[:] = 0
            for start, length in runs:
                end = start + length
                # Nothing follows a text's last word that could continue another period.
                last = end if end == n or words[end] < 0 else end - 3 * s
                if last >= start:
                    known[start] += 1
                    known[min(last + 1, n)] -= 1
            starts = starts[np.cumsum(known)[starts] == 0]
        covered: dict[int, int] = {}
        for at, period in zip(*(c.tolist() for c in _distances(words, starts, s))) if len(starts) else ():
            if at < covered.get(period, 0):
                continue
            ahead = _reach(_Equal(words, period, at, 1))
            behind = _reach(_Equal(words, period, at - 1, -1)) if at else 0
            covered[period] = at + ahead
            length = behind + ahead + period
            if length >= max(least, repeats * period):
                runs.setdefault((at - behind, length), period)
        s *= 2
    return sorted((start, length, period) for (start, length), period in runs.items())


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    Words lie between ASCII white space and are numbered from 0. ``runs`` lists each run's
    ``start``, ``length`` and ``period`` by start, then period: the words keep their
    smallest period over the whole run, its neighbours don't, and it has at least ``least``
    words and ``repeats`` (4 or more) periods. ``collapsed`` is the text without what
    follows the first period of any run, its words joined by single spaces.

    Null, empty and blank texts have no words, no runs and an empty ``collapsed``. Every
    row counts by itself, repeated rows and null keys too; other columns are not used.
    """
    if repeats < 4:
        raise ValueError("runs are only found from 4 periods on")
    kind = docs.schema[key].dataType.simpleString()

    def run(batches):
        for batch in in_chunks(batches, "text", BATCH_BYTES):
            texts = [(t or "").encode("utf-8", "replace").split() for t in batch.column("text").to_pylist()]
            sizes = np.array([len(words) for words in texts], np.int64)
            numbers, pieces = Numbers(), []
            for i, words in enumerate(texts, 1):
                pieces += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([-i])]
            starts = np.cumsum(sizes + 1) - sizes - 1
            found, kept = [[] for _ in texts], {}
            for start, length, period in runs_of(np.concatenate(pieces), least, repeats, int(sizes.max())):
                i = int(np.searchsorted(starts, start, "right")) - 1
                start -= int(starts[i])
                found[i].append({"start": start, "length": length, "period": period})
                kept.setdefault(i, np.ones(len(texts[i]), bool))[start + period : start + length] = False
            for i, mask in kept.items():
                texts[i] = [texts[i][k] for k in np.flatnonzero(mask).tolist()]
            collapsed = [b" ".join(words).decode() for words in texts]
            fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(fields)),
                    pa.array(collapsed, pa.string()),
                ],
                names=["key", "n_words", "runs", "collapsed"],
            )

    schema = f"key {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    chosen = docs.selectExpr(f"`{key}` as key", f"`{text}` as text")
    return chosen.mapInArrow(run, schema).withColumnRenamed("key", key)


def describe_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of runs of every text, its most repeated run, and digests of all runs and of the collapsed text.

    The most repeated run has the greatest ``length`` / ``period`` (ties: smallest start,
    then period); its columns are null for texts without runs. ``runs_sha256`` covers one
    line ``start,length,period`` for each run.
    """
    found = find_runs(docs, key, text)
    # Quotients of whole numbers this small are equal or ordered as doubles just as they are exactly.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", F.array_min(ranked)).select(
        key, F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
