"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most toxic documents were never labelled, so a document without a label is not
a clean one. Training therefore uses the non-negative positive-unlabelled risk:
the loss of unlabelled texts taken as clean, less the part that toxic texts
among them cause at the known class prior, held at zero or above.

The classifier reads evidence. For each five-byte sequence (hashed, letters
A-Z in lower case) half of the training texts tell how much more often toxic
texts hold it than unlabelled ones. A small network, trained on the other half,
turns the strongest evidence in a text and its amount into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.labels import first_by_hash, fold, texts_of
from landfall.llm.texts import LOWER, mix, slices, utf8
from landfall.sources.tables import read_table

SEQUENCE = 5  # bytes of a feature
FEATURE_BITS = 20
LEVELS = (4, 5, 7)  # standard errors from which on evidence is counted
HIDDEN = 8


def features(data: np.ndarray) -> np.ndarray:
    """The feature that begins at each byte."""
    n = max(0, len(data) - SEQUENCE + 1)
    wide, hashed = LOWER[data].astype(np.uint64), np.zeros(n, np.uint64)
    for k in range(SEQUENCE):
        hashed = hashed << np.uint64(8) | wide[k:k + n]
    return (mix(hashed) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def feature_counts(column: pa.Array) -> np.ndarray:
    """In how many texts each feature occurs."""
    counts = np.zeros(1 << FEATURE_BITS)
    for part in slices([pa.RecordBatch.from_arrays([column], names=["text"])], "text"):
        data, bounds = utf8(part.column("text"))
        found = features(data)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            counts[np.unique(found[a:max(a, b - SEQUENCE + 1)])] += 1
    return counts


def weigh(toxic: np.ndarray, toxic_texts: int, other: np.ndarray, other_texts: int) -> np.ndarray:
    """The signed root of the likelihood ratio of each feature's presence: standard errors from no difference."""
    p, q = max(1, toxic_texts), max(1, other_texts)
    share = (toxic + other) / (p + q)

    def gain(k, n):
        return sum(x * np.log(np.maximum(x, 1e-9) / np.maximum(n * s, 1e-9)) for x, s in ((k, share), (n - k, 1 - share)))

    return (np.sign(toxic / p - other / q) * np.sqrt(np.maximum(0, 2 * (gain(toxic, p) + gain(other, q))))).astype(np.float32)


@dataclass
class ToxicityModel:
    evidence: np.ndarray  # by feature
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def pooled(self, column: pa.Array) -> np.ndarray:
        """For each text its strongest evidence, the amount from each level on, and its length."""
        data, bounds = utf8(column)
        # One value a byte; sequences that would reach into the next text count as none.
        found = np.zeros(len(data) + 1, np.float32)
        hashed = features(data)
        found[:len(hashed)] = self.evidence[hashed]
        for k in range(1, SEQUENCE):
            found[np.maximum(bounds[1:] - k, bounds[:-1])] = 0
        most = np.maximum.reduceat(found, bounds[:-1]) if len(bounds) > 1 else np.zeros(0)
        most = np.where(bounds[1:] > bounds[:-1], np.maximum(most, 0), 0)
        above = []
        for level in LEVELS:
            at = np.flatnonzero(found > level)
            above.append(np.log1p(np.diff(np.searchsorted(at, bounds))))
        return np.column_stack([np.log1p(most), *above, np.log1p(np.diff(bounds))])

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(inputs @ self.layers[0] + self.layers[1])
        return hidden, hidden @ self.layers[2] + self.layers[3]

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.forward((self.pooled(column) - self.center) / self.scale)[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def risk_slopes(toxic: np.ndarray, other: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the non-negative risk by the logits of the toxic and of the unlabelled texts.

    Where the estimated risk of clean texts is below zero, the step goes against it.
    """
    loss = lambda z: np.logaddexp(0, z).sum() / max(1, len(z))
    p, n = prior / max(1, len(toxic)), 1 / max(1, len(other))
    if loss(other) >= prior * loss(toxic):
        return -p * sigmoid(-toxic) - p * sigmoid(toxic), n * sigmoid(other)
    return p * sigmoid(toxic), -n * sigmoid(other)


def train(toxic: pa.Array, unlabelled: pa.Array, prior: float, *, steps: int = 800, rate: float = 0.03, seed: int = 1) -> ToxicityModel:
    """Gather evidence from even positions and fit the network on odd ones."""
    half = lambda x, k: x.take(pa.array(range(k, len(x), 2), pa.int64()))
    evidence = weigh(
        feature_counts(half(toxic, 0)), len(half(toxic, 0)), feature_counts(half(unlabelled, 0)), len(half(unlabelled, 0))
    )
    rng = np.random.default_rng(seed)
    width = len(LEVELS) + 2
    layers = [rng.normal(0, 0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.5, HIDDEN), np.zeros(1)]
    model = ToxicityModel(evidence, np.zeros(width), np.ones(width), layers)
    read = lambda x: np.concatenate([np.zeros((0, width)), *(
        model.pooled(s.column("t")) for s in slices([pa.RecordBatch.from_arrays([x], names=["t"])], "t"))])
    known, other = read(half(toxic, 1)), read(half(unlabelled, 1))
    if len(other):
        model.center, model.scale = other.mean(0), other.std(0) + 1e-6
    known, other = (known - model.center) / model.scale, (other - model.center) / model.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    for step in range(1, steps + 1):
        slopes = [np.zeros_like(w) for w in layers]
        (hk, zk), (ho, zo) = model.forward(known), model.forward(other)
        for inputs, hidden, d in zip((known, other), (hk, ho), risk_slopes(zk, zo, prior), strict=True):
            inner = d[:, None] * layers[2] * (1 - hidden * hidden)
            for total, g in zip(slopes, (inputs.T @ inner, inner.sum(0), hidden.T @ d, d.sum(keepdims=True)), strict=True):
                total += g
        pace = rate * (1 - step / (steps + 1))
        for w, g, (m, v) in zip(layers, slopes, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, toxic_rows: int = 3000, unlabelled_rows: int = 9000) -> ToxicityModel:
    """Train on bounded samples: confirmed toxic documents, and any documents that ``labels`` doesn't hold back.

    ``documents`` must hold no document whose label is held out. The class
    prior is the toxic share of all labelled rows. Without toxic examples
    every score is near 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    prior = known.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    read = lambda ids, rows: texts_of(documents, first_by_hash(ids.select("doc_id"), rows)).toArrow()["text"].combine_chunks()
    return train(read(known.where("toxic = 1"), toxic_rows), read(documents.where("doc_id IS NOT NULL"), unlabelled_rows), prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score`` (0 to 1) of every document, from its whole text; NULL counts as empty."""
    # Its size is fixed by FEATURE_BITS. Plain arrays can be read where the package isn't installed.
    shared = documents.sparkSession.sparkContext.broadcast([model.evidence, model.center, model.scale, model.layers])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(*shared.value)
        for part in slices(batches, "_text"):
            score = pa.array(model.probabilities(part.column("_text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), score], names=[*keep, "score"])

    schema = T.StructType([*(documents.schema[c] for c in keep), T.StructField("score", T.DoubleType())])
    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity; fold 0 of 5 is held out from training.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5 on).
    Neither language, source, id nor label is an input of the score.
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(documents.where(fold(5) != 0), labels.where(fold(5) != 0))
    return score_toxicity(documents, model, keep=["doc_id"]).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
