"""Quality classifier: a regularised quadratic discriminant over document statistics.

Every document becomes a short vector of transformed statistics of its whole
text. Class means and covariances come from one grouped aggregation over the
labelled documents; each covariance is shrunk towards the pooled one and towards
its own diagonal, and factorised once (Cholesky). A score is the posterior of
label 1 from the difference of the two Gaussian log densities, whose Mahalanobis
distances are solved with the cached factors.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import cut, texts

FEATURES = (
    "log_words", "word_bytes", "upper", "digits", "sentence_marks", "other_marks", "lone_marks",
    "repeated_next", "distinct_words", "line_breaks",
)
_WIDTH = len(FEATURES)
_SENTENCE = [ord(c) for c in ".,;:'\"-?()"]
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum() and c not in _SENTENCE]


def _features(text: str) -> list[float]:
    """Statistics of one text; shares go through a square root, which spreads out small ones."""
    words = text.split()
    n = max(len(words), 1)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(raw, minlength=256)
    size = max(raw.size, 1)
    repeats = sum(map(operator.eq, words, words[1:]))
    shares = np.array(
        [
            seen[65:91].sum() / size,
            seen[48:58].sum() / size,
            seen[_SENTENCE].sum() / size,
            seen[_MARKS].sum() / size,
            sum(map(words.count, ("|", "-", "*", "#"))) / n,
            repeats / n,
            len(set(words)) / n,
            seen[10] / n,
        ]
    )
    return [float(np.log1p(len(words))), float(np.log1p(size / n)), *np.sqrt(shares).tolist()]


def document_features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key and ``features``, an array in the order of ``FEATURES``.

    A null text counts as an empty one, which has defined features too.
    """

    def run(batches):
        for b in batches:
            rows = [_features(t) for t in texts(b)]
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), pa.array(rows, pa.list_(pa.float64()))], names=["key", "features"]
            )

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, features array<double>").withColumnRenamed("key", key)


@dataclass
class Discriminant:
    """Means, Cholesky factors and log weights of the two classes; none where a class is absent."""

    prior: float
    means: list[np.ndarray] | None = None
    factors: list[np.ndarray] | None = None
    offsets: list[float] | None = None
    temperature: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of label 1 for each row of ``x``."""
        if self.means is None:
            return np.full(len(x), self.prior)
        logs = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            z = np.linalg.solve(factor, (x - mean).T)
            logs.append(offset - 0.5 * (z * z).sum(axis=0))
        gap = np.clip((logs[1] - logs[0]) / self.temperature, -700, 700)
        return 1.0 / (1.0 + np.exp(-gap))


def fit(
    labelled: DataFrame,
    label: str = "label",
    pooled_share: float = 0.05,
    diagonal_share: float = 0.05,
    ridge: float = 1e-4,
    temperature: float = 1.0,
) -> Discriminant:
    """Fit the discriminant on ``features`` and a 0/1 ``label`` column; rows with other labels are left out.

    One aggregation computes counts, sums and products of all labelled rows, so only
    two rows of fixed width reach the driver. Without both classes every score is the
    share of label 1 (0.5 without any row).
    """
    at = [F.col("features")[i] for i in range(_WIDTH)]
    pairs = [(i, j) for i in range(_WIDTH) for j in range(i, _WIDTH)]
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(at)]
    products = [F.sum(at[i] * at[j]).alias(f"p{i}_{j}") for i, j in pairs]
    rows = (
        labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()
    )
    by = {int(r["label"]): r for r in rows}
    total = sum(r["n"] for r in rows)
    if len(by) < 2:
        return Discriminant(prior=by[1]["n"] / total if 1 in by else 0.0 if total else 0.5)
    means, scatters = [], []
    for k in (0, 1):
        n = by[k]["n"]
        mean = np.array([by[k][f"s{i}"] for i in range(_WIDTH)]) / n
        second = np.zeros((_WIDTH, _WIDTH))
        for i, j in pairs:
            second[i, j] = second[j, i] = by[k][f"p{i}_{j}"] / n
        means.append(mean)
        scatters.append(second - np.outer(mean, mean))
    weights = [by[k]["n"] / total for k in (0, 1)]
    pooled = weights[0] * scatters[0] + weights[1] * scatters[1]
    factors, offsets = [], []
    for own, weight in zip(scatters, weights):
        cov = (1 - pooled_share) * own + pooled_share * pooled
        cov = (1 - diagonal_share) * cov + diagonal_share * np.diag(np.diag(cov))
        factor = np.linalg.cholesky(cov + ridge * np.eye(_WIDTH))
        factors.append(factor)
        offsets.append(float(np.log(weight) - np.log(np.diag(factor)).sum()))
    return Discriminant(weights[1], means, factors, offsets, temperature)


def score(features: DataFrame, model: Discriminant) -> DataFrame:
    """Replace ``features`` by ``score``, the posterior of label 1; other columns stay."""
    kept = [c for c in features.columns if c != "features"]

    def run(batches):
        for b in batches:
            flat = b.column("features").flatten().to_numpy(zero_copy_only=False)
            scores = model.score(flat.reshape(b.num_rows, _WIDTH))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(scores)], names=[*kept, "score"])

    fields = [f"`{c}` {features.schema[c].dataType.simpleString()}" for c in kept]
    return features.select(*kept, "features").mapInArrow(run, ", ".join([*fields, "score double"]))


def keep_good(docs: DataFrame, model: Discriminant, threshold: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""

    def run(batches):
        for b in batches:
            x = np.array([_features(t) for t in texts(b, text)]).reshape(b.num_rows, _WIDTH)
            yield b.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def classify(
    docs: DataFrame, labels: DataFrame, train_on, threshold: float = 0.7, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every document: ``key``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``).

    ``labels`` has ``key`` and a 0/1 ``label``; only rows for which the condition
    ``train_on`` (on ``key``) holds are learnt from. Texts are read once. Repeated
    documents each get a row; a repeated label counts once.
    """
    features = cut(document_features(docs, key, text))
    known = labels.where(train_on).select(key, "label").dropDuplicates()
    model = fit(features.join(known, key))
    return score(features, model).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
