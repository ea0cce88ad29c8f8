"""Benchmark decontamination: find documents that hold a benchmark passage, small edits included.

By the q-gram lemma, a passage of m characters and its copy with at most k edits
share at least m + 1 - q(k + 1) character q-grams, and these lie on diagonals at
most k apart. Shared q-grams are therefore counted in overlapping diagonal bands;
bands that reach the bound are verified by a banded alignment. Short passages, for which
that bound would be under one, are found through shorter q-grams. Passages shorter than
one full q-gram are searched for as they are, between word boundaries.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from epiframe.llm.common import in_chunks

SLICE_CHARS = 4_000_000
CHUNK_BYTES = 512 << 10
_FILTER_BITS = 22
_GAP = "\x00"
_NO_CHARACTER = np.uint64(1 << 32)


def normalised(text: str) -> str:
    """Lower case, every run of white space one space."""
    return " ".join(text.lower().split())


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _grams(points: np.ndarray, q: int) -> np.ndarray:
    """Hash of the ``q`` characters from each position on, built by joining shorter runs."""
    base, runs, length, out, done = 0x9E3779B97F4A7C15, points + np.uint64(1), 1, None, 0
    while True:
        if q & length:
            if out is None:
                out = runs
            else:
                n = len(runs) - done
                out = out[:n] * np.uint64(pow(base, length, 1 << 64)) + runs[done:]
            done += length
        if 2 * length > q:
            return out[: max(0, len(points) - q + 1)]
        runs = runs[:-length] * np.uint64(pow(base, length, 1 << 64)) + runs[length:]
        length *= 2


def edits(passage: np.ndarray, region: np.ndarray, limit: int) -> int:
    """Fewest edits between ``passage`` and any part of ``region``, or ``limit`` + 1 where there are more.

    The part may start and end anywhere. An alignment with at most ``limit`` edits leaves
    its diagonal by no more than that, so each row holds these diagonals only.
    """
    edge = np.full(limit, _NO_CHARACTER)
    region = np.concatenate([edge, region, edge])
    width = len(region) - len(passage) + 1
    if width < 1:
        return limit + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, c in enumerate(passage):
        new = row + (region[i : i + width] != c)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > limit:
            return limit + 1
    return int(row.min())


@dataclass
class Passages:
    """Benchmark passages that are searched for by the same q, and the sorted index of their q-grams."""

    q: int
    ids: list
    texts: list[str]
    budgets: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def by_length(cls, items: list[tuple], q: int, edit_rate: float) -> list[Passages]:
        """Index ``(id, text)`` items of at least ``q`` characters, by shorter q-grams where their edits could break all others."""
        groups: dict[int, list] = {}
        for i, t in items:
            if len(t) >= q:
                # Of k + 1 pieces of a passage, k edits leave one whole.
                groups.setdefault(max(1, min(q, len(t) // (int(len(t) * edit_rate) + 1))), []).append((i, t))
        return [cls.of(group, own, edit_rate) for own, group in sorted(groups.items())]

    @classmethod
    def of(cls, items: list[tuple], q: int, edit_rate: float) -> Passages:
        """Index ``(id, text)`` items by their ``q``-grams."""
        sizes = np.array([len(t) for _, t in items])
        budgets = (sizes * edit_rate).astype(np.int64)
        per_item = [_grams(_points(t), q) for _, t in items]
        grams = np.concatenate(per_item)
        owners = np.repeat(np.arange(len(items)), [len(g) for g in per_item])
        places = np.concatenate([np.arange(len(g)) for g in per_item])
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(
            q, [i for i, _ in items], [t for _, t in items], budgets, sizes + 1 - q * (budgets + 1),
            grams[order], owners[order], places[order], present,
        )

    def hits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, passage and diagonal of every q-gram that the text shares with a passage."""
        grams = _grams(points, self.q)
        at = np.flatnonzero(self.present[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, grams[at], "left")
        known = (first < len(self.grams)) & (self.grams[np.minimum(first, len(self.grams) - 1)] == grams[at])
        at, first = at[known], first[known]
        counts = np.searchsorted(self.grams, grams[at], "right") - first
        total = np.cumsum(counts)
        entry = np.repeat(first - total + counts, counts) + np.arange(total[-1] if len(total) else 0)
        at = np.repeat(at, counts)
        return at, self.owners[entry], at - self.places[entry]

    def regions(self, points: np.ndarray) -> list[tuple[int, int]]:
        """Passage and first position of each diagonal band that reaches the passage's bound."""
        at, owner, diagonal = self.hits(points)
        if not len(at):
            return []
        width = self.budgets[owner] + 1
        shift = len(points) + int(self.budgets.max()) + 1
        band = (diagonal + shift) // width
        span = 2 * shift + 1
        keys = np.concatenate([owner * span + band, owner * span + band - 1])
        keys, counts = np.unique(keys, return_counts=True)
        owner, band = keys // span, keys % span
        enough = counts >= self.bounds[owner]
        return [
            (int(o), int(b * (self.budgets[o] + 1) - shift)) for o, b in zip(owner[enough], band[enough])
        ]


@dataclass
class ShortPassages:
    """Passages shorter than a q-gram: the items of each text, and the hashes of the texts of each length."""

    ids: dict[str, list]
    hashes: dict[int, np.ndarray]

    @classmethod
    def of(cls, items: list[tuple], q: int) -> ShortPassages:
        ids: dict[str, list] = {}
        hashes: dict[int, list] = {}
        for i, t in items:
            if 0 < len(t) < q:
                ids.setdefault(t, []).append(i)
                hashes.setdefault(len(t), []).append(_grams(_points(t), len(t)))
        return cls(ids, {n: np.unique(np.concatenate(h)) for n, h in hashes.items()})

    def places(self, joined: str, points: np.ndarray) -> Iterator[tuple[int, str]]:
        """Position and text of each passage that neither starts nor ends within a word."""
        if not self.ids:
            return
        chars, which = np.unique(points, return_inverse=True)
        in_word = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in chars.tolist()], bool)[which]
        edge = np.r_[True, ~(in_word[1:] & in_word[:-1]), True]
        for n, hashes in self.hashes.items():
            if n <= len(points):
                grams = _grams(points, n)
                at = np.flatnonzero(edge[: len(grams)] & edge[n:])
                for i in at[np.isin(grams[at], hashes)].tolist():
                    if joined[i : i + n] in self.ids:
                        yield i, joined[i : i + n]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", q: int = 12, edit_rate: float = 0.07,
) -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, ``item`` and ``edits``.

    An item counts as found where some part of the document equals it but for at most
    ``edit_rate`` of its length in character edits; case and white space don't matter.
    Items shorter than ``q`` characters must stand there unchanged and as whole words.
    Clean documents give no row. Null and empty texts match nothing; repeated rows of a
    document give repeated rows. A
    benchmark of more than ``SLICE_CHARS`` characters is searched for slice by slice,
    so what travels with the tasks stays bounded.
    """
    wanted = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = size // SLICE_CHARS + 1
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = chosen.schema["key"].dataType.simpleString()
    item_type = wanted.schema["item"].dataType
    found = None
    for n in range(slices):
        part = wanted.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == n).distinct()
        items = [(r["item"], normalised(r["text"].replace(_GAP, " "))) for r in part.collect()]
        rows = chosen.mapInArrow(
            _searcher(Passages.by_length(items, q, edit_rate), ShortPassages.of(items, q), to_arrow_type(item_type)),
            f"key {key_type}, item {item_type.simpleString()}, edits int",
        )
        found = rows if found is None else found.unionByName(rows)
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "edits")


def _searcher(indexes: list[Passages], short: ShortPassages, item_type: pa.DataType):
    def search(values: list[str]) -> list[tuple]:
        """Row number, item and edits of each passage found in the texts."""
        joined = _GAP.join(values)
        points = _points(joined)
        starts = np.cumsum([0, *(len(v) + 1 for v in values)])
        best: dict[tuple[int, int, int], int] = {}
        for n, passages, owner, first in ((n, p, *r) for n, p in enumerate(indexes) for r in p.regions(points)):
            passage, budget = passages.texts[owner], int(passages.budgets[owner])
            begin, end = max(0, first - budget), first + 3 * (budget + 1) + len(passage)
            rows = np.searchsorted(starts, [begin, min(end, len(points) - 1)], "right") - 1
            for row in range(rows[0], rows[1] + 1):
                low, high = max(begin, starts[row]), min(end, starts[row + 1] - 1)
                if high - low < len(passage) - budget or best.get((row, n, owner)) == 0:
                    continue
                if passage in joined[low:high]:
                    changed = 0
                else:
                    changed = edits(_points(passage), points[low:high], budget)
                if changed <= budget:
                    best[row, n, owner] = min(changed, best.get((row, n, owner), changed))
        whole = {(int(np.searchsorted(starts, i, "right")) - 1, t) for i, t in short.places(joined, points)}
        return [(row, indexes[n].ids[owner], changed) for (row, n, owner), changed in best.items()] + [
            (row, item, 0) for row, t in whole for item in short.ids[t]
        ]

    def run(batches):
        for b in in_chunks(batches, "text", CHUNK_BYTES) if indexes or short.ids else ():
            found = search([normalised((t or "").replace(_GAP, " ")) for t in b.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [
                    b.column("key").take(pa.array([r for r, _, _ in found], pa.int64())),
                    pa.array([i for _, i, _ in found], item_type),
                    pa.array([n for _, _, n in found], pa.int32()),
                ],
                names=["key", "item", "edits"],
            )

    return run
