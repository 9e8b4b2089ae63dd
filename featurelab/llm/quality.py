"""Text quality from labelled examples: Naive Bayes features under a linear hinge-loss model.

A text is the set of its byte n-grams. Each n-gram is scaled by the log-ratio of its shares
in good and bad texts, and a hinge-loss model over the scaled features is fitted by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.ngrams import distinct_slots
from featurelab.sources.tables import read_table

NGRAMS, SLOT_BITS = (1, 2, 3), 16
#: Labelled texts the hinge-loss model is fitted on, at most about so many of each class.
#: N-gram statistics use every labelled text.
FIT_ROWS_PER_CLASS = 3000
#: The same for their distinct n-grams, which take two bytes each, so that long texts don't fill the driver's memory.
FIT_NGRAMS_PER_CLASS = 16_000_000
BROADCAST_LABELS = 2_000_000
#: Texts whose n-grams are in memory at once.
BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """weights: of each n-gram slot; a text's margin is their sum over the root of its number of slots."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.zeros(len(texts))
        for first in range(0, len(texts), BLOCK_ROWS):
            slots, offsets = distinct_slots(texts.slice(first, BLOCK_ROWS), NGRAMS, SLOT_BITS)
            sums = np.concatenate([[0.0], np.cumsum(self.weights[slots])])
            margins[first : first + BLOCK_ROWS] = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(np.diff(offsets), 1))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def hinge_fit(slots: np.ndarray, offsets: np.ndarray, scale: np.ndarray, y: np.ndarray, cost: np.ndarray,
              epochs: int = 12, seed: int = 1) -> np.ndarray:
    """Weights that minimise squared length over 2 plus cost times the hinge losses, by dual coordinate descent.

    y holds 1 and -1. Row i has the features scale[slots] over the root of its number of slots.
    """
    w, dual = np.zeros(len(scale)), np.zeros(len(y))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            row = slots[offsets[i] : offsets[i + 1]]
            values = scale[row] / np.sqrt(max(len(row), 1))
            square = values @ values
            if square > 0:
                gradient = y[i] * (w[row] @ values) - 1
                new = min(max(dual[i] - gradient / square, 0.0), cost[i])
                if new != dual[i]:
                    w[row] += (new - dual[i]) * y[i] * values
                    dual[i] = new
    return w


def row_margins(weights: np.ndarray, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the weights of each row's slots over the root of their number."""
    return np.array([weights[slots[a:b]].sum() / np.sqrt(max(b - a, 1)) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])


def sigmoid_fit(margin: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted outcomes y (0 or 1), with a slight pull to zero."""
    a, b = 1.0, 0.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -500, 500)))
        g, h = weight * (p - y), weight * p * (1 - p) + 1e-9
        hessian = np.array([[h @ margin**2 + 1e-3, h @ margin], [h @ margin, h.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [g @ margin + 1e-3 * a, g.sum() + 1e-3 * b])
        step /= max(1.0, np.abs(step).max())
        a, b = a - step[0], b - step[1]
    return float(a), float(b)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, BLOCK_ROWS) for batch in batches for first in range(0, batch.num_rows, BLOCK_ROWS))


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> QualityModel:
    """Fit on texts with labels 1 (good) and 0; rows with another label are left out.

    With one class only, or none, every score is near the share of good texts (0.5 without any).
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).cast("binary").alias("text"), F.col(label).cast("int").alias("good"))

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 1 << SLOT_BITS
        counts = np.zeros((2, n + 1), np.int64)  # the last entry counts texts
        for batch in _blocks(batches):
            slots, offsets = distinct_slots(batch.column("text"), NGRAMS, SLOT_BITS)
            good = batch.column("good").to_numpy()
            for c in (0, 1):
                counts[c, :n] += np.bincount(slots[np.repeat(good == c, np.diff(offsets))], minlength=n)
                counts[c, n] += (good == c).sum()
        used = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["slot", "bad", "good"])

    totals = rows.mapInArrow(count_slots, "slot long, bad long, good long").groupBy("slot").agg(F.sum("bad"), F.sum("good")).toPandas().to_numpy()
    counts = np.zeros((2, (1 << SLOT_BITS) + 1))
    counts[:, totals[:, 0].astype(int)] = totals[:, 1:].T
    texts = counts[:, -1]
    smoothed = counts[:, :-1] + 1
    ratio = np.log(smoothed[1] / smoothed[1].sum()) - np.log(smoothed[0] / smoothed[0].sum())
    if not texts.all():
        share = (texts[1] + 1) / (texts.sum() + 2)
        return QualityModel(np.zeros_like(ratio), 0.0, float(np.log(share / (1 - share))))

    share = np.minimum(1, np.minimum(FIT_ROWS_PER_CLASS / texts, FIT_NGRAMS_PER_CLASS / np.maximum(counts[:, :-1].sum(1), 1)))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = rows.where(draw < F.when(F.col("good") == 1, float(share[1])).otherwise(float(share[0])))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            slots, offsets = distinct_slots(batch.column("text"), NGRAMS, SLOT_BITS)
            packed = [slots[a:b].astype(np.uint16).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(packed, pa.binary())], ["good", "slots"])

    drawn = sample.mapInArrow(extract, "good int, slots binary").toPandas().sort_values(["good", "slots"])
    good = drawn["good"].to_numpy()
    offsets = np.concatenate([[0], np.cumsum([len(s) // 2 for s in drawn["slots"]])])
    slots = np.frombuffer(b"".join(drawn.pop("slots")), np.uint16)
    # The curve from margins to scores is fitted on every fourth text, with weights that haven't seen these.
    apart = np.arange(len(good)) % 4 == 3
    y, cost = 2.0 * good - 1, np.ones(len(good))
    curve = sigmoid_fit(row_margins(hinge_fit(slots, offsets, ratio, y, np.where(apart, 0.0, cost)) * ratio, slots, offsets)[apart],
                        good[apart].astype(float), np.where(good[apart] == 1, 1 / share[1], 1 / share[0]))
    return QualityModel(hinge_fit(slots, offsets, ratio, y, cost) * ratio, *curve)


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text, higher for good ones; a null text counts as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text.cast("binary"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Texts with their label, none of the held-out third. Of repeated labels the highest counts."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("quality"))
    if known.count() <= BROADCAST_LABELS:  # else Spark decides how to join
        known = F.broadcast(known)
    return docs.where(~held_out(3, 1)).select("doc_id", "text").join(known, "doc_id").select("text", "quality")


def held_out(parts: int, remainder: int, key: str = "doc_id") -> Column:
    """Whether a row belongs to the held-out part, by a checksum of its key; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == remainder


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(labelled_texts(docs, read_table(spark, data_dir, "labels"), "quality"))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
