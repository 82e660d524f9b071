"""Document quality from a convolutional network over raw bytes, trained and run in numpy.

A text is covered from its first to its last byte by chunks that overlap by
one filter width less a byte. Every filter slides over every chunk, byte by
byte; its strongest response in a chunk is kept (max pooling). The chunks'
responses are combined into one probability that the text is worth training on.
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
from landfall.llm.texts import slices, utf8
from landfall.sources.tables import read_table

WIDTH = 6  # bytes that a filter sees
CHUNK = 256  # bytes by which chunks advance
FILTERS = 16
BLOCK = 48  # chunks worked on at once, so that their responses fit a CPU cache
THRESHOLD = 0.7


@dataclass
class ByteNetwork:
    """Filter weights by position and byte, filter biases, and the weights that combine pooled responses."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray  # FILTERS
    output: np.ndarray  # 2 * FILTERS: for the mean and for the maximum over chunks
    offset: np.ndarray  # 1

    @staticmethod
    def fresh(seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        return ByteNetwork(draw(WIDTH, 256, FILTERS), np.zeros(FILTERS, np.float32), draw(2 * FILTERS), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.output, self.offset]

    def pool(self, chunks: np.ndarray, where: bool = False):
        """Each chunk's strongest response to each filter, and at which byte it was."""
        response = self.filters[0][chunks[:, :CHUNK]]
        for k in range(1, WIDTH):
            response += self.filters[k][chunks[:, k:k + CHUNK]]
        if not where:
            return response.max(axis=1) + self.bias
        at = response.argmax(axis=1)
        return np.take_along_axis(response, at[:, None], axis=1)[:, 0] + self.bias, at


def chunked(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where chunks begin, and the number of chunks before each text; an empty text has one chunk."""
    counts = np.maximum(1, -(-np.diff(bounds) // CHUNK))
    first = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    return np.repeat(bounds[:-1], counts) + CHUNK * within, first


def read_chunks(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of each chunk; beyond the end of its text it reads zeros."""
    at = begins[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < ends[:, None]
    return np.where(inside, data[np.where(inside, at, 0)], 0) if len(data) else np.zeros(at.shape, np.uint8)


def combine(net: ByteNetwork, pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One probability per text from the pooled responses of its chunks."""
    active = np.maximum(pooled, 0)
    mean = np.add.reduceat(active, first[:-1], axis=0) / np.diff(first)[:, None]
    most = np.maximum.reduceat(active, first[:-1], axis=0)
    return 1 / (1 + np.exp(-np.clip(np.hstack([mean, most]) @ net.output + net.offset, -30, 30)))


def probabilities(net: ByteNetwork, column: pa.Array) -> np.ndarray:
    data, bounds = utf8(column)
    begins, first = chunked(data, bounds)
    ends = np.repeat(bounds[1:], np.diff(first))
    pooled = [
        net.pool(read_chunks(data, begins[i:i + BLOCK], ends[i:i + BLOCK])) for i in range(0, len(begins), BLOCK)
    ]
    return combine(net, np.concatenate(pooled), first)


def train(column: pa.Array, labels: np.ndarray, *, good_share: float = 0.8, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network by Adam. Pooling passes gradients to the strongest steps only.

    ``good_share`` is the weight of all texts labelled 1 together, whatever their number.
    """
    net = ByteNetwork.fresh(seed)
    data, bounds = utf8(column)
    rng = np.random.default_rng(seed)
    good = max(1, (labels == 1).sum())
    weight = np.where(labels == 1, good_share / good, (1 - good_share) / max(1, len(labels) - good)) * len(labels)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    step, steps = 0, epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            parts = [np.arange(bounds[r], max(bounds[r] + 1, bounds[r + 1]), CHUNK) for r in rows]
            first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            owner = np.repeat(np.arange(len(rows)), np.diff(first))
            chunks = read_chunks(data, np.concatenate(parts), bounds[rows + 1][owner])
            pooled, where = net.pool(chunks, where=True)
            p = combine(net, pooled, first)
            slope = ((p - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            active = np.maximum(pooled, 0)
            most = np.maximum.reduceat(active, first[:-1], axis=0)
            mean = np.add.reduceat(active, first[:-1], axis=0) / np.diff(first)[:, None]
            back = net.output[:FILTERS] / np.diff(first)[owner][:, None] + net.output[FILTERS:] * (active == most[owner])
            back = back * slope[owner][:, None] * (pooled > 0)
            filters = np.zeros_like(net.filters)
            for k in range(WIDTH):
                seen = np.take_along_axis(chunks, where + k, axis=1)
                np.add.at(filters[k], (seen, np.arange(FILTERS)[None, :]), back)
            slopes = [filters, back.sum(0), np.hstack([mean, most]).T @ slope, slope.sum(keepdims=True)]
            step += 1
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for w, g, (m, v) in zip(net.weights(), slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= pace * m / (np.sqrt(v) + 1e-8)
    return net


def fit_quality(documents: DataFrame, labels: DataFrame, *, rows: int = 6000) -> ByteNetwork:
    """Train on at most ``rows`` labelled documents, half of them per class where there are enough.

    Their texts are read whole. Labels or ids that are NULL are passed over.
    Without labelled documents, every document scores near 1.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    chosen = [first_by_hash(known.where(F.col("label") == k), rows // 2) for k in (0, 1)]
    sample = texts_of(documents, chosen[0].unionByName(chosen[1])).toArrow()
    if not sample.num_rows:
        net = ByteNetwork.fresh(0)
        return ByteNetwork(net.filters, net.bias, 0 * net.output, net.offset + 10)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_quality(documents: DataFrame, net: ByteNetwork, *, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score`` (0 to 1) of every document, from its whole text; NULL counts as empty."""
    fields = [documents.schema[c] for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            score = pa.array(probabilities(net, part.column("_text")).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), score], names=[*keep, "score"])

    return documents.select(*keep, F.col("text").alias("_text")).mapInArrow(run, T.StructType([*fields, T.StructField("score", T.DoubleType())]))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; fold 2 of 4 is held out from training.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7 on).
    Neither language, source, id nor label is an input of the score.
    """
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold(4) != 2)
    scored = score_quality(documents, fit_quality(documents, labels), keep=["doc_id"])
    return scored.select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
