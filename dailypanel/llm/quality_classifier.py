"""Quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned features and flattened into arrays,
so that a batch of documents walks a tree level by level in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_columns, stored
from .text_statistics import COUNTS, text_statistics


@dataclass
class Trees:
    """Full binary trees of equal depth: the children of node ``i`` are
    ``2 i + 1`` and ``2 i + 2``; a row goes right where its feature exceeds
    the threshold. A node that was not split sends every row left."""

    start: float
    feature: np.ndarray  # [tree, inner node]
    threshold: np.ndarray  # [tree, inner node]
    value: np.ndarray  # [tree, leaf]

    def probability(self, features: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(features)), np.full(len(features), self.start)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def features_of(counts: np.ndarray) -> np.ndarray:
    """Shares and logarithms of the text statistics, one row per document."""
    c = dict(zip(COUNTS, np.asarray(counts, float).T))
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    letters = np.maximum(c["n_upper"] + c["n_lower"], 1)
    per_word = ("word_chars", "n_symbols", "n_repeat_words", "n_distinct_words", "n_short_words", "n_digits",
                "n_exclamations", "n_punctuation")
    return np.stack(
        [np.log1p(c["n_words"]), np.log1p(c["longest_word"]), words / lines, c["n_upper"] / letters,
         c["n_dup_lines"] / lines, c["n_ended_lines"] / lines, *(c[k] / words for k in per_word)],
        axis=1,
    )


def fit_trees(features: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.15, least: float = 5.0, ridge: float = 1.0) -> Trees:
    """Boost trees for the logistic loss. ``least`` is the smallest sum of
    second derivatives on either side of a split."""
    rows, width = features.shape
    mean = float(np.clip(labels.mean() if rows else 0.5, 1e-3, 1 - 1e-3))
    start, inner = float(np.log(mean / (1 - mean))), 2**depth - 1
    trees = Trees(start, np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf),
                  np.zeros((n_trees, inner + 1)))
    if not rows:
        return trees
    edges = np.quantile(features, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, k], features[:, k]) for k in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    total = np.full(rows, start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            sums = [
                np.bincount(at, np.repeat(x, width), n * width * bins).reshape(n, width, bins).cumsum(axis=2)
                for x in (slope, bend)
            ]
            (left_s, left_b), (all_s, all_b) = sums, [x[:, :, -1:] for x in sums]
            right_s, right_b = all_s - left_s, all_b - left_b
            gain = (left_s**2 / (left_b + ridge) + right_s**2 / (right_b + ridge) - all_s**2 / (all_b + ridge))
            gain[(left_b < least) | (right_b < least)] = 0
            best = gain.reshape(n, -1).argmax(axis=1)
            split = gain.reshape(n, -1)[np.arange(n), best] > 1e-9
            feature, cut = best // bins, np.minimum(best % bins, bins - 2)
            trees.feature[t, first : first + n] = feature
            trees.threshold[t, first : first + n] = np.where(split, edges[cut, feature], np.inf)
            right = features[np.arange(rows), trees.feature[t, node]] > trees.threshold[t, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        trees.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += trees.value[t][leaf]
    return trees


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the text statistics and ``score``, the probability of label
    1, for every document.

    ``labels`` (``doc_id`` and ``label_col`` of 0 or 1) names the rows to
    learn from. The trees are fitted on at most ``sample_rows`` of them,
    chosen by a hash of the id, so fitting takes the same memory for any
    corpus; every document is scored. NULL labels and ids do not train.
    Without any label every score is one half.
    """
    statistics = stored(text_statistics(docs, id_col, text_col), "text-statistics")
    known = labels.where(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).cast("double").alias("label"))
    sample = (
        statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "label", *COUNTS)
        .limit(sample_rows).select("label", *COUNTS).toPandas()
    )
    trees = fit_trees(features_of(sample[list(COUNTS)].to_numpy()), sample["label"].to_numpy(float))

    def scorer():
        def columns(ids: list, *counts: list) -> list:
            table = np.array(counts, np.int64).reshape(len(COUNTS), len(ids)).T
            return [ids, *table.T, trees.probability(features_of(table))]

        return columns

    id_type = statistics.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double"
    return map_columns(statistics, scorer, schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of
    the fit so that accuracy can be measured on it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_quality(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
