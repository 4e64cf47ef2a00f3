"""Quality of documents by gradient-boosted trees over text statistics.

The trees are grown on histograms of a bounded sample of labelled documents
and stored as flat arrays, so that a task scores a batch of documents with a
few array operations for each level of the trees. Every document is scored on
its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderkpi.llm.texts import byte_values

#: Labelled documents that the trees are grown on, at most; those with the
#: smallest hashes of their id are taken.
SAMPLE_ROWS = 20_000
#: Number and depth of the trees, and how much each one corrects.
TREES, DEPTH, RATE = 60, 3, 0.2
#: Histogram bins of a statistic, and the least weight in a leaf.
BINS, LEAF_WEIGHT = 32, 1.0

_KINDS = np.full(256, 7)
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\r\x0b\x0c", b"\n", b".!?", b",;:"), 0):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 8


def statistics(text: bytes) -> list[float]:
    """Length, word and line shape, repetition and kinds of characters."""
    words, lines = text.split(), text.split(b"\n")
    n_words, n_bytes = max(1, len(words)), max(1, len(text))
    upper, _, digits, _, _, stops, commas, signs, foreign = np.bincount(
        _KINDS[np.frombuffer(text, np.uint8)], minlength=9).tolist()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [np.log1p(len(text)), np.log1p(len(words)), n_bytes / n_words, len(set(words)) / n_words ** 0.9,
            repeats / n_words, upper / n_words, digits / n_bytes, stops / n_words, commas / n_words,
            signs / n_words, foreign / n_bytes, n_words / len(lines), len(set(lines)) / len(lines)]


@dataclass
class Trees:
    """Complete binary trees: inner nodes compare a feature with a threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        node = np.zeros((len(rows), len(self.leaves)), np.int64)
        tree, row = np.arange(len(self.leaves)), np.arange(len(rows))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (rows[row, self.features[tree, node]] > self.thresholds[tree, node])
        return _logistic(self.start + self.leaves[tree, node - (2 ** DEPTH - 1)].sum(axis=1))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the log loss. Without labels of both kinds the trees
    stay empty and every score is the smoothed share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner = 2 ** DEPTH - 1
    trees = Trees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                  np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return trees
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    margin = np.full(len(rows), trees.start)
    for t in range(TREES):
        p = _logistic(margin)
        slope, weight = labels - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            feature, cut = _best_cuts(binned, node - first, width, slope, weight)
            own = slice(first, first + width)
            trees.features[t, own] = feature
            trees.thresholds[t, own] = np.where(cut < BINS - 1, edges[feature, np.minimum(cut, BINS - 2)], np.inf)
            at = node - first
            node = 2 * node + 1 + (binned[feature[at], np.arange(len(rows))] > cut[at])
        leaf = node - inner
        sums = [np.bincount(leaf, v, minlength=inner + 1) for v in (slope, weight)]
        trees.leaves[t] = RATE * sums[0] / (sums[1] + LEAF_WEIGHT)
        margin += trees.leaves[t][leaf]
    return trees


def _best_cuts(binned, node, width, slope, weight) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and bin whose split gains most."""
    gains = []
    for column in binned:
        g, h = (np.bincount(node * BINS + column, v, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
                for v in (slope, weight))
        g_all, h_all = g[:, -1:], h[:, -1:]
        gain = g ** 2 / (h + LEAF_WEIGHT) + (g_all - g) ** 2 / (h_all - h + LEAF_WEIGHT)
        gains.append(np.where((h >= LEAF_WEIGHT) & (h_all - h >= LEAF_WEIGHT), gain, -1.0))
    best = np.stack(gains, axis=1).reshape(width, -1)
    pick = best.argmax(axis=1)
    usable = best[np.arange(width), pick] >= 0
    return np.where(usable, pick // BINS, 0), np.where(usable, pick % BINS, BINS - 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> Trees:
    """Trees for ``labels.quality`` from documents that aren't held out.
    Labels that are null or have no document are left out."""
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(SAMPLE_ROWS))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in byte_values(texts)], pa.list_(pa.float64()))

    table = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select(measured(F.col("text").cast("binary")).alias("row"), F.col("quality").cast("double"), "doc_id")
             .toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    rows = np.array(table["row"].to_pylist(), float).reshape(-1, len(statistics(b"")))
    return grow(rows, table["quality"].to_numpy())


def scorer(trees: Trees):
    """A function of a text column giving the probability of good quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t) for t in byte_values(texts)]).reshape(len(texts), -1)
        return pa.array(trees.scores(rows) if len(rows) else np.zeros(0))

    return score


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.5) for
    every row; a null text counts as empty, and other columns are ignored."""
    score = scorer(train(documents, labels))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text").cast("binary")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be of good quality, with all their columns."""
    return documents.where(scorer(train(documents, labels))(documents["text"].cast("binary")) >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")))
