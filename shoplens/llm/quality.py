"""Text quality from trusted good texts and unlabelled ones.

Positive-unlabelled learning: the unlabelled texts are a mixture of good and bad, and
the share of good ones is estimated beforehand.  The risk of calling bad texts good is
what the unlabelled texts show less what the good ones account for; it is kept from
falling below zero, which would be overfitting.  A linear model over the frequencies of
neighbouring character classes and of repeated words minimises it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 6000  # of good, of unlabelled and of calibration texts each
STEPS = 300
CUT = 0.3
ENOUGH_BYTES = 100.0  # a text of this length is half trusted to differ from the average
# each group of characters is one class; other letters, digits and bytes follow
SIGNS = [" ", "\t\n\r", ".", ",", "|", "!", "?", "'\"()[]{}<>", "-_", "#$%&*+=~^@", "/:;\\`"]
CLASSES = 16
FEATURES = CLASSES * CLASSES + 3


def _byte_classes() -> bytes:
    table = [len(SIGNS)] * 32 + [len(SIGNS) + 1] * 224
    for n, signs in enumerate(SIGNS):
        for sign in signs:
            table[ord(sign)] = n
    for first, last, n in (("a", "z", 2), ("A", "Z", 3), ("0", "9", 4)):
        table[ord(first) : ord(last) + 1] = [len(SIGNS) + n] * (ord(last) - ord(first) + 1)
    return bytes(table)


BYTE_CLASSES = _byte_classes()


def features(text: bytes) -> np.ndarray:
    """Shares of neighbouring character classes and of repeated words, then the trust in them.

    All zero for texts under two bytes.
    """
    row = np.zeros(FEATURES, np.float32)
    codes = np.frombuffer(text.translate(BYTE_CLASSES), np.uint8)
    if len(codes) > 1:
        words = text.split()
        row[:-3] = np.sqrt(np.bincount(codes[:-1] * np.uint8(CLASSES) + codes[1:], minlength=CLASSES**2) / (len(codes) - 1))
        row[-3] = sum(map(eq, words, words[1:])) / max(1, len(words))
        row[-2] = len(set(words)) / max(1, len(words)) ** 0.9
        row[-1] = len(codes) / (len(codes) + ENOUGH_BYTES)
    return row


@dataclass
class QualityModel:
    """Weights, intercept and the scaling that puts the best cut at ``CUT``."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scale: float
    shift: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return _design(rows, self.mean, self.spread) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.raw(rows) * self.scale + self.shift)


def _design(rows: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised features, drawn towards the average for short texts, and a constant."""
    rows = (rows[:, :-1] - mean) / spread * rows[:, -1:]
    return np.hstack([np.clip(rows, -8, 8), np.ones((len(rows), 1))])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> QualityModel:
    """Minimise the non-negative risk by full gradient steps with adaptive rates."""
    mean, spread = unlabelled[:, :-1].mean(axis=0), unlabelled[:, :-1].std(axis=0) + 1e-3
    good, unlabelled = (_design(x, mean, spread) for x in (good, unlabelled))
    w, m, v = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        g, u = _sigmoid(good @ w), _sigmoid(unlabelled @ w)
        # sigmoid loss: 1 - s for good texts called bad, s for bad texts called good
        called_good = u.mean() - prior * g.mean()
        slope_good = good.T @ (g * (1 - g)) / len(g)
        slope_bad = unlabelled.T @ (u * (1 - u)) / len(u) - prior * slope_good
        gradient = slope_bad - prior * slope_good if called_good >= 0 else -slope_bad
        gradient[:-1] += 1e-4 * w[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, spread, w, 1.0, 0.0)


def calibrate(raw: np.ndarray, label: np.ndarray) -> dict[str, float]:
    """Scale and shift of raw scores so that the cut with fewest errors lies at ``CUT``."""
    at_cut = np.log(CUT / (1 - CUT))
    if not len(raw) or label.min() == label.max():
        return {"shift": float(at_cut) + 1.0}
    order = np.argsort(raw, kind="stable")
    raw, label = raw[order], label[order]
    good_below, bad_below = np.cumsum(label), np.cumsum(1 - label)
    hits = np.concatenate([[0], bad_below - good_below])
    best = np.flatnonzero(hits == hits.max())
    edges = np.concatenate([[raw[0] - 1], raw, [raw[-1] + 1]])
    cut = (edges[best[0]] + edges[best[-1] + 1]) / 2
    scale = 4 / (raw.std() + 1e-9)
    return {"scale": float(scale), "shift": float(at_cut - cut * scale)}


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on bounded samples of ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    At most ``sample_rows`` rows each are drawn, in hash order of their ids: good
    texts, unlabelled texts (any text, its label unseen) and labelled texts for the
    prior and the cut.  Null labels are left out.  With no good or no unlabelled text
    every score is alike.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("q"))

    def draw(rows: DataFrame, kind: str, label: str) -> DataFrame:
        picked = rows.select("doc_id", F.expr(label).cast("int").alias("q")).distinct()
        picked = picked.orderBy(F.xxhash64("doc_id", F.lit(kind)), "doc_id").limit(sample_rows)
        return picked.withColumn("kind", F.lit(kind))

    picked = draw(known.where("q = 1"), "good", "1").union(draw(docs.where("doc_id is not null"), "any", "null"))
    picked = picked.union(draw(known, "labelled", "q"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py() or b"").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], ["kind", "q", "x"])

    # at most 3 * sample_rows small rows, so they may be sent to every task
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "doc_id")
    rows = rows.select("kind", "q", "text").mapInArrow(vectors, "kind string, q int, x binary").toArrow()
    kind, q = np.array(rows["kind"].to_pylist(), object), np.array(rows["q"].to_pylist(), object)
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, FEATURES).astype(np.float64)
    labelled = q[kind == "labelled"].astype(float)
    if not (kind == "good").any() or not (kind == "any").any():
        return QualityModel(np.zeros(FEATURES - 1), np.ones(FEATURES - 1), np.zeros(FEATURES), 1.0, 0.0)
    prior = float(np.clip(labelled.mean(), 0.05, 0.95)) if len(labelled) else 0.5
    model = fit(x[kind == "good"], x[kind == "any"], prior)
    return replace(model, **calibrate(model.raw(x[kind == "labelled"]), labelled))


def score_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row from its whole text, null and empty ones included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([features(t.as_py() or b"") for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(rows))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, score double")


def keep_good_texts(docs: DataFrame, model: QualityModel, cut: float = CUT) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``cut``, with their columns."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = columns.index("text")
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([features((t.as_py() or "").encode()) for t in batch.column(at)])
                yield batch.filter(pa.array(model.scores(rows) >= cut))

    return docs.mapInArrow(run, docs.schema)
