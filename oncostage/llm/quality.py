"""Text quality scores from a Naive Bayes support vector machine.

A text is the set of its hashed byte n-grams.  Each n-gram is scaled by the log ratio of its
counts in good and bad texts, and a linear hinge-loss model over the scaled indicators is fitted
by dual coordinate descent.  Byte n-grams need no word list and serve every language; they show
shouting, table debris and symbol noise as well as odd vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of hash buckets for n-grams; the model is three arrays of this size.
BUCKETS = 1 << 17
ORDERS = (1, 2, 3, 4)
#: Most labelled texts that the model learns from, taken by a hash of their id.
TRAINING_ROWS = 6_000
_STEP = 1_000_000


def ngram_presence(text: str | None) -> np.ndarray:
    """Which buckets the byte n-grams of the whole text fall into."""
    present = np.zeros(BUCKETS, bool)
    data = np.frombuffer((text or "").encode(), np.uint8)
    for start in range(0, len(data), _STEP):
        part = data[start : start + _STEP + max(ORDERS) - 1].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            if len(part) < order:
                break
            code = code[: len(part) - order + 1] * np.uint32(257) + part[order - 1 :] + np.uint32(1)
            if order in ORDERS:
                present[(code * np.uint32(2654435769)) >> np.uint32(32 - 17)] = True
    return present


@dataclass
class Model:
    """``weights`` include the log-count ratios, whose squares scale a text to unit length."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, grams: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[g].sum() / max(self.squares[g].sum() ** 0.5, 1e-9) + self.bias for g in grams])

    def scores(self, grams: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(grams) + self.offset, -30, 30)))


def log_count_ratios(grams: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = [np.ones(BUCKETS), np.ones(BUCKETS)]
    for present, label in zip(grams, good):
        counts[int(label)][present] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_margin(grams: list[np.ndarray], good: np.ndarray, cost: float = 1.0, passes: int = 12) -> Model:
    """Dual coordinate descent for the hinge loss; each text has one bounded multiplier.  The
    rarer class gets as much weight in all as the other."""
    ratios = log_count_ratios(grams, good)
    signs = np.where(good, 1.0, -1.0)
    bounds = cost * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    rows = [ratios[g] / max(np.sqrt((ratios[g] ** 2).sum()), 1e-9) for g in grams]
    multipliers, weights, bias = np.zeros(len(grams)), np.zeros(BUCKETS), 0.0
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(grams)):
            gradient = signs[i] * (weights[grams[i]] @ rows[i] + bias) - 1
            # Rows have unit length, and the bias acts as one more indicator.
            new = min(max(multipliers[i] - gradient / 2, 0.0), bounds[i])
            change = (new - multipliers[i]) * signs[i]
            if change:
                multipliers[i] = new
                weights[grams[i]] += change * rows[i]
                bias += change
    return Model(weights * ratios, ratios**2, bias)


def fit(grams: list[np.ndarray], good: np.ndarray) -> Model:
    """Model with probabilities: a logistic curve through the margins that each half of the
    texts gets from a model of the other half."""
    model = fit_margin(grams, good)
    margins = np.zeros(len(grams))
    for half in (0, 1):
        here = np.arange(len(grams)) % 2 == half
        other = fit_margin([g for g, h in zip(grams, here) if not h], good[~here])
        margins[here] = other.margins([g for g, h in zip(grams, here) if h])
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        weight = p * (1 - p)
        design = np.stack([margins, np.ones(len(margins))])
        step = np.linalg.solve((design * weight) @ design.T + 1e-3 * np.eye(2), design @ (good - p) - 1e-3 * np.array([slope, offset]))
        slope, offset = slope + step[0], offset + step[1]
    model.slope, model.offset = slope, offset
    return model


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Model from ``labels`` (``doc_id, quality``; 1 is good, 0 bad) and the texts they name.

    At most ``rows`` labelled ids are used, chosen by a hash, so the driver holds about 8 kB
    for each of them and the join can broadcast them.  Ids with both labels, with others or
    with none are left out.  Without any usable row every score is 0.5."""
    agreed = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"), F.max("quality").alias("other"))
        .where("good = other")
        .select("doc_id", "good")
    )
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        return pa.array([np.flatnonzero(ngram_presence(t.as_py())).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = found.select("doc_id", "good", buckets("text").alias("grams")).toArrow().sort_by("doc_id")
    good = np.array(table["good"].to_pylist(), bool)
    if not len(good):
        return Model(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0)
    return fit([g.values.to_numpy(zero_copy_only=False) for g in table["grams"]], good)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the column ``quality_score`` (0 to 1, higher is better) of every
    whole text.  Null and empty texts have no n-grams and get the model's neutral score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(shared.value.scores([ngram_presence(t.as_py())])[0]) for t in batch], pa.float64())

    return documents.withColumn("quality_score", scores("text"))
