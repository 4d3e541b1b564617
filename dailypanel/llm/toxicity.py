"""Toxicity by nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors. The nearest examples vote, weighted by similarity, and the vote is
calibrated to a probability. The examples behind a score are returned as its
evidence. Vectors hold all words but the rarest and the most common ones.
Words whose presence in labelled texts differs between toxic and other texts
by more than chance count in full, all others by a tenth, so that a text is
near to those with the same insults, and then to those on the same subject.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import id_and_text, map_columns, plain_words, stored

#: What a word that says nothing about toxicity weighs beside one that does.
OTHER_WORDS = 0.1


def spans(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places ``first`` to ``first + count - 1`` of every pair, in a row."""
    return np.repeat(first - count.cumsum() + count, count) + np.arange(count.sum())


def places_of(vocabulary: pa.Array) -> dict[bytes, int]:
    """Each term's place in the vocabulary."""
    return {t: i for i, t in enumerate(vocabulary.to_pylist())}


class ExampleIndex:
    """Exact nearest examples by cosine, from an inverted index in blocks.

    ``vectors`` are pairs of terms and weights, each of length 1. Every term
    lists the entries that have it, cut into runs of the same block of
    ``block`` entries, with the largest weight of each run. The blocks' upper
    bounds rule out those that cannot hold one of the nearest ``k``. ``order``
    tells which vector each entry was. The vectors themselves are not kept:
    the index goes to every task.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], votes: np.ndarray, toxic: np.ndarray, names: list,
                 terms: int, k: int, block: int = 256):
        # Entries with the same heaviest term share blocks.
        order = sorted(range(len(vectors)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], -vectors[i][1].max()))
        self.order, self.votes, self.toxic, self.names = order, votes[order], toxic[order], [names[i] for i in order]
        self.k, self.blocks, self.block = k, -(-len(vectors) // block), block
        entry = np.repeat(np.arange(len(order), dtype=np.int32), [len(vectors[i][0]) for i in order])
        term = np.concatenate([vectors[i][0] for i in order] or [np.zeros(0, np.int32)])
        by_term = np.lexsort((entry, term))
        self.entry = entry[by_term]
        self.value = np.concatenate([vectors[i][1] for i in order] or [np.zeros(0)])[by_term]
        run = term[by_term].astype(np.int64) * self.blocks + self.entry // block
        first = np.flatnonzero(np.diff(run, prepend=-1))
        runs = run[first]
        self.start = np.append(first, len(run)).astype(np.int32)
        self.run_block = (runs % max(self.blocks, 1)).astype(np.int32)
        self.largest = np.maximum.reduceat(self.value, first) if len(runs) else np.zeros(0)
        self.first_run = np.searchsorted(runs, np.arange(terms + 1) * self.blocks)

    def _cosines(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the given runs add to each entry's cosine."""
        count = self.start[runs + 1] - self.start[runs]
        at = spans(self.start[runs], count)
        return np.bincount(self.entry[at], self.value[at] * np.repeat(weights, count), len(self.names))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar entries (index, cosine); ties go to the
        lower index. ``without`` leaves one entry out."""
        count = self.first_run[terms + 1] - self.first_run[terms]
        runs, weights = spans(self.first_run[terms], count), np.repeat(weights, count)
        block = self.run_block[runs]
        bounds = np.bincount(block, weights * self.largest[runs], self.blocks)
        few = 1 + 2 * self.k // self.block
        wanted = np.zeros(self.blocks, bool)
        wanted[np.argsort(-bounds, kind="stable")[:few]] = True
        cosines = np.zeros(len(self.names))
        for _ in range(2):
            some = wanted[block]
            cosines += self._cosines(runs[some], weights[some])
            if 0 <= without:
                cosines[without] = 0
            # Only blocks that could still hold one of the nearest are looked at in the second step.
            found = cosines[cosines > 0]
            least = np.partition(found, -self.k)[-self.k] if len(found) > self.k else 0
            wanted = ~wanted & (bounds > 0) & (bounds >= least - 1e-9)
        cosines = cosines.round(12)
        hits = np.flatnonzero((cosines > 0) & (cosines >= round(least, 12) - 1e-11))
        hits = hits[np.argsort(-cosines[hits], kind="stable")][: self.k]
        return hits, cosines[hits]


class ToxicityModel:
    """Examples, their index and the calibration of their votes.

    ``weights`` belong to the terms of ``vocabulary``; ``examples`` are pairs of
    places in it and the terms' counts. Terms are looked up in the tasks, which
    make Python objects of them; the model is fitted and sent without.
    """

    def __init__(self, vocabulary: pa.Array, weights: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray]],
                 toxic: np.ndarray, ids: list, k: int = 16):
        self.vocabulary, self.weights = vocabulary, weights
        self.share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        bare = np.array([not len(t) for t, _ in examples], bool)
        # With nothing to compare, a text gets the share of toxic ones among its like.
        self.bare_score = float((toxic[bare].sum() + self.share) / (bare.sum() + 1))
        # Equal examples are one entry with their numbers of votes.
        entries: dict[bytes, list[int]] = {}
        for i in np.flatnonzero(~bare).tolist():
            entries.setdefault(examples[i][0].tobytes() + examples[i][1].tobytes(), []).append(i)
        groups = list(entries.values())
        vectors = [self._unit(*examples[g[0]]) for g in groups]
        self.index = ExampleIndex(
            vectors, np.array([len(g) for g in groups], float),
            np.array([toxic[g].sum() for g in groups], float), [ids[g[0]] for g in groups], len(vocabulary), k,
        )
        self.slope, self.offset = 1.0, 0.0
        self._calibrate(vectors)

    @cached_property
    def places(self) -> dict[bytes, int]:
        return places_of(self.vocabulary)

    def _unit(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (np.log(counts) + 1) * self.weights[places]
        return places, weights / np.linalg.norm(weights)

    def _vote(self, at: np.ndarray, cosine: np.ndarray, own: tuple[float, float] = (0.0, 0.0)) -> float:
        """Log-odds of the weighted vote, with one vote of the overall share;
        ``own`` are votes (all, toxic) added with full weight."""
        weight = cosine**2
        all_, toxic = weight @ self.index.votes[at] + own[0], weight @ self.index.toxic[at] + own[1]
        share = (toxic + self.share) / (all_ + 1)
        return math.log(share / (1 - share))

    def _calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fit score = sigmoid(slope * vote + offset) on the examples, each
        judged without its own vote."""
        x, y, n = [], [], []
        for i, vector in enumerate(self.index.order):
            at, cosine = self.index.nearest(*vectors[vector], without=i)
            votes, toxic = self.index.votes[i], self.index.toxic[i]
            for label, count in ((1, toxic), (0, votes - toxic)):
                if count:
                    x.append(self._vote(at, cosine, (votes - 1, toxic - label)))
                    y.append(label)
                    n.append(count)
        x, y, n = np.array(x), np.array(y, float), np.array(n)
        w = np.array([1.0, 0.0])
        for _ in range(20 if len(x) else 0):
            p = 1 / (1 + np.exp(-(w[0] * x + w[1])))
            slope = np.array([(n * (y - p)) @ x, (n * (y - p)).sum()]) - (w - [1.0, 0.0])
            bend = n * p * (1 - p)
            w = w + np.linalg.solve(np.array([[bend @ x**2 + 1, bend @ x], [bend @ x, bend.sum() + 1]]), slope)
        self.slope, self.offset = max(float(w[0]), 0.1), float(w[1])

    def terms(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Places of a text's known terms, ascending, and their counts."""
        places = self.places
        known = sorted((places[t], n) for t, n in Counter(plain_words(text)).items() if t in places)
        return tuple(np.array(known, np.int64).reshape(-1, 2).T)

    def score(self, text: str | None) -> tuple[float, list, list[float]]:
        """Probability of being toxic, and the nearest examples' ids and
        similarities."""
        places, counts = self.terms(text)
        if not len(places):
            return self.bare_score, [], []
        at, cosine = self.index.nearest(*self._unit(places, counts))
        score = 1 / (1 + math.exp(-(self.slope * self._vote(at, cosine) + self.offset)))
        return score, [self.index.names[i] for i in at[:3]], cosine[:3].tolist()


def term_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """In how many documents each term occurs (``documents``), in how many
    labelled ones (``texts``) and in how many toxic ones (``toxic``). The empty
    term stands for the documents themselves."""

    def counter():
        def columns(texts: list, labels_: list) -> list:
            documents, known, toxic = Counter(), Counter(), Counter()
            for text, label in zip(texts, labels_):
                terms = {b"", *plain_words(text)}
                documents.update(terms)
                if label is not None:
                    known.update(terms)
                if label:
                    toxic.update(terms)
            return [list(documents), list(documents.values()), [known[t] for t in documents], [toxic[t] for t in documents]]

        return columns

    labelled = docs.join(labels, "doc_id", "left").select("text", "label")
    counts = map_columns(labelled, counter, "term binary, documents long, texts long, toxic long", rows=5_000)
    return counts.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("documents", "texts", "toxic")])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = 8_000,
                 least_documents: int = 3, most_share: float = 0.02, significance: float = 30.0) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, the examples, chosen by
    a hash of their id.

    The examples' words are counted over all documents. A word is a term if
    ``least_documents`` have it, and not more than ``most_share`` of all. It
    tells toxic texts apart, and counts in full, if five examples have it and
    its chi-square statistic against the label reaches ``significance``; such
    terms may be common.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    terms = stored(term_statistics(docs, chosen).where("texts > 0 OR length(term) = 0"), "term-statistics")
    total = terms.where(F.length("term") == 0).first() or {"documents": 0, "texts": 0, "toxic": 0}
    n, toxic = total["texts"], total["toxic"]
    a, b = F.col("toxic"), F.col("texts")
    chi = n * F.pow(a * F.lit(n) - b * F.lit(toxic), 2) / (b * (n - b) * F.lit(max(toxic * (n - toxic), 1)).cast("double"))
    telling = F.coalesce((b >= 5) & (b < n) & (F.when(b < n, chi) >= significance), F.lit(False))
    common = F.col("documents") > most_share * total["documents"]
    words = (
        terms.where(F.length("term") > 0).select("term", "documents", telling.alias("telling"), common.alias("common"))
        .where(F.col("telling") | (F.col("documents") >= least_documents) & ~F.col("common")).orderBy("term").toArrow()
    )
    idf = np.log((1 + total["documents"]) / (1 + words["documents"].to_numpy().astype(float))) + 1
    vocabulary = words["term"].combine_chunks()
    weights = idf * np.where(words["telling"].to_numpy(), 1.0, OTHER_WORDS)
    return ToxicityModel(vocabulary, weights, *_examples(docs.join(chosen, "doc_id"), vocabulary))


def _examples(labelled: DataFrame, vocabulary: pa.Array) -> tuple[list, np.ndarray, list]:
    """Term places and counts, labels and ids of the examples, by id."""

    def counter():
        places = places_of(vocabulary)

        def columns(ids: list, texts: list, labels: list) -> list:
            known = [sorted((places[t], n) for t, n in Counter(plain_words(x)).items() if t in places) for x in texts]
            return [ids, labels, [[p for p, _ in k] for k in known], [[n for _, n in k] for k in known]]

        return columns

    id_type = labelled.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, label int, places array<int>, counts array<int>"
    found = map_columns(labelled.select("doc_id", "text", "label"), counter, schema).toArrow()
    found = found.append_column("size", pc.list_value_length(found["places"]))
    found = found.take(pc.sort_indices(found, [("doc_id", "ascending"), ("size", "ascending")])).combine_chunks()
    ends = found["size"].to_numpy().cumsum()
    # Each example has its slice of the numbers of all.
    places, counts = (np.split(pc.list_flatten(found[c]).to_numpy(), ends)[:-1] for c in ("places", "counts"))
    return list(zip(places, counts)), found["label"].to_numpy().astype(float), found["doc_id"].to_pylist()


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                   id_col: str = "doc_id", text_col: str = "text", key_col: str | None = None) -> DataFrame:
    """``doc_id``, ``score`` and its evidence (``example_ids`` and
    ``similarities``) for every document.

    NULL and empty texts, and texts without a known term, get the share of
    toxic examples among such texts. Without labels every score is one half.
    Labels are found by ``id_col``; where ids don't tell rows apart, ``key_col``
    names a column whose values stand for them in the result's ``doc_id``.
    """
    rows = id_and_text(docs, id_col, text_col)
    model = fit_toxicity(rows, labels, label_col)
    keyed = id_and_text(docs, key_col or id_col, text_col)
    key_type, id_type = (t.schema["doc_id"].dataType.simpleString() for t in (keyed, rows))

    def scorer():
        def columns(ids: list, texts: list) -> list:
            return [ids, *(zip(*map(model.score, texts)) if ids else ([], [], []))]

        return columns

    return map_columns(keyed, scorer, f"doc_id {key_type}, score double, example_ids array<{id_type}>, similarities array<double>")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the
    examples so that accuracy can be measured on it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "example_ids", "similarities",
    )
