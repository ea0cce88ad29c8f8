"""Language identification by fusing evidence in Bayes' rule.

The text gives a likelihood of each language from hashed character trigrams. The
markup's declared language counts as much as it proved right over the whole
collection, and the prior comes from the other texts of the same host, smoothed
towards its address suffix and that towards all texts. All counts behind these are
grouped aggregations over every row.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from epiframe.llm.common import cut, in_chunks, unused

GRAMS = 1 << 14
CHUNK_BYTES = 2 << 20
_OPENING = re.compile(r"(?i)<(?:(script|style)\b|!--)")
_CLOSING = {"script": re.compile(r"(?i)</script\s*>"), "style": re.compile(r"(?i)</style\s*>"), "": re.compile("-->")}


def visible_text(markup: str) -> str:
    """Text between the tags of an HTML page, without scripts, styles and comments.

    What is opened but never closed counts as a plain tag. Broken markup takes no longer
    than other text: a closing that was once not found is not looked for again.
    """
    pieces, at, missing = [], 0, set()
    while (start := markup.find("<", at)) >= 0:
        end = 0
        if opening := _OPENING.match(markup, start):
            kind = (opening[1] or "").lower()
            if kind not in missing:
                closing = _CLOSING[kind].search(markup, opening.end())
                end = closing.end() if closing else 0
                if not closing:
                    missing.add(kind)
        end = end or markup.find(">", start) + 1
        if not end:
            break
        pieces.append(markup[at:start])
        at = end
    return html.unescape(" ".join([*pieces, markup[at:]]))


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of the texts, one after another, and how many each has."""
    raw = [" ".join(("", *t.lower().split(), "")).encode("utf-8", "replace") for t in texts]
    lengths = np.array([len(r) for r in raw])
    b = np.frombuffer(b"".join(raw) + b"  ", np.uint8).astype(np.uint32)
    codes = (b[:-2] * np.uint32(0x1F123BB5)) ^ (b[1:-1] * np.uint32(0x05491333)) ^ (b[2:] * np.uint32(0x9E3779B1))
    to_end = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    return codes[to_end > 2] >> np.uint32(18), np.maximum(lengths - 2, 0)


def learn_grams(labelled: DataFrame, text: str, language: str) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each trigram number in each of them (one row per language)."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for b in in_chunks(batches, "text", CHUNK_BYTES):
            labels = np.array(b.column("language").to_pylist(), object)
            codes, sizes = _codes([t or "" for t in b.column("text").to_pylist()])
            owner = np.repeat(labels, sizes)
            for name in set(labels):
                totals[name] = totals.get(name, 0) + np.bincount(codes[owner == name], minlength=GRAMS)
        for name, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(n[at], pa.int64())],
                names=["language", "gram", "n"],
            )

    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).where("language is not null")
    counts = known.mapInArrow(count, "language string, gram int, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # One entry per language and trigram number, so this has a fixed size.
    rows = counts.groupBy("language").agg(F.collect_list(F.struct("gram", "n")).alias("grams")).collect()
    names = sorted(r["language"] for r in rows)
    table = np.full((len(names), GRAMS), 0.5)
    for r in rows:
        at = names.index(r["language"])
        for gram, n in r["grams"]:
            table[at, gram] += n
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _softmax(logs: np.ndarray) -> np.ndarray:
    p = np.exp(logs - logs.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def identify(
    rows: DataFrame, labelled: DataFrame, text: str = "text", language: str = "lang", host: str = "host",
    suffix: str = "suffix", declared: str = "declared", markup: str | None = None, caution: float = 0.1,
    weight: float = 5.0,
) -> DataFrame:
    """Replace ``text`` of ``rows`` by ``language`` and ``probability``; other columns stay.

    ``labelled`` (``text``, ``language``) teaches the trigrams. Null ``host``, ``suffix`` and
    ``declared`` values are missing evidence; an empty or null text is judged by the rest.
    Rows whose boolean column ``markup`` is true hold HTML. ``caution`` scales the text's log
    likelihood, as neighbouring trigrams are no independent evidence; ``weight`` is the
    number of texts that a prior counts for against the level below it. Without labelled
    texts the language is null.
    """
    names, grams = learn_grams(labelled, text, language)
    kept = [c for c in rows.columns if c not in (text, language, "probability", markup)]
    fields = [rows.schema[c] for c in kept]
    scores = unused("scores", rows)
    if not names:
        return rows.select(*kept, F.lit(None).cast("string").alias(language), F.lit(None).cast("double").alias("probability"))

    def read(batches):
        for b in in_chunks(batches, text, CHUNK_BYTES):
            texts = [t or "" for t in b.column(text).to_pylist()]
            if markup:
                texts = [visible_text(t) if m else t for t, m in zip(texts, b.column(markup).to_pylist())]
            codes, sizes = _codes(texts)
            ends = np.cumsum(sizes)
            sums = [np.r_[0.0, np.cumsum(g[codes])] for g in grams]
            logs = caution * np.column_stack([s[ends] - s[ends - sizes] for s in sums])
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in kept), pa.array(list(logs), pa.list_(pa.float64())),
                 pa.array(list(_softmax(logs)), pa.list_(pa.float64()))],
                names=[*kept, scores, "alone"],
            )

    extra = "".join(f", {c} array<double>" for c in (scores, "alone"))
    read_rows = cut(rows.mapInArrow(read, _ddl(fields) + extra))

    def totals(*keys: str) -> DataFrame:
        each = F.array(*[F.sum(F.col("alone")[i]) for i in range(len(names))])
        return read_rows.where(" and ".join(f"`{k}` is not null" for k in keys) or "true").groupBy(*keys).agg(each.alias("sums"))

    overall = np.array((totals().first() or [None])[0] or np.ones(len(names)), float) + 1.0
    base = (overall / overall.sum()).tolist()
    hosts = totals(host).withColumnRenamed("sums", "of_host")
    suffixes = totals(suffix).withColumnRenamed("sums", "of_suffix")
    claims = totals(declared).withColumnRenamed("sums", "of_claim")
    joined = read_rows.join(hosts, host, "left").join(suffixes, suffix, "left").join(claims, declared, "left")
    joined = joined.select(*kept, scores, "alone", "of_host", "of_suffix", "of_claim")

    def fuse(batches):
        zero = [0.0] * len(names)
        for b in batches:
            logs, alone, of_host, of_suffix, of_claim = (
                np.array([v or zero for v in b.column(c).to_pylist()]).reshape(-1, len(names))
                for c in (scores, "alone", "of_host", "of_suffix", "of_claim")
            )
            # A row is no evidence about itself, so its own share is taken out of its groups.
            others = [np.maximum(0, g - alone * (g.sum(axis=1, keepdims=True) > 0)) for g in (of_host, of_suffix, of_claim)]
            prior = np.tile(base, (b.num_rows, 1))
            for n in (others[1], others[0]):
                prior = (n + weight * prior) / (n.sum(axis=1, keepdims=True) + weight)
            claim = (others[2] + weight * base) / overall
            posterior = _softmax(logs + np.log(prior) + np.log(claim))
            best = posterior.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in kept), pa.array([names[i] for i in best], pa.string()), pa.array(posterior.max(axis=1))],
                names=[*kept, language, "probability"],
            )

    base = np.array(base)
    return joined.mapInArrow(fuse, _ddl(fields) + f", `{language}` string, probability double")


def _ddl(fields: list[StructField]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
