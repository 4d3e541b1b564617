"""Document quality by weak supervision.

Simple rules vote that a document is good, vote that it is bad, or abstain.
Expectation-maximisation estimates from the votes alone how often each rule
is right on good and on bad documents, and every document gets its posterior
probability of being good. One unlucky rule therefore no longer rejects a
document, as it does where all rules must pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored
from .text_statistics import text_statistics


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's conditions for a vote of good and of bad."""
    symbols, repeats = _share("n_symbols", "n_words"), _share("n_repeat_words", "n_words")
    upper = F.col("n_upper") / F.greatest(F.col("n_upper") + F.col("n_lower"), F.lit(1))
    mean_length, shouts = _share("word_chars", "n_words"), _share("n_exclamations", "n_words")
    marks = F.col("n_symbols") + F.col("n_punctuation") + F.col("n_digits")
    other_than_letters = marks / F.greatest(F.col("word_chars"), F.lit(1))
    ended, short = _share("n_ended_lines", "n_lines"), _share("n_short_words", "n_words")
    return {
        "symbols": (symbols < 0.05, symbols > 0.2),
        "letters": (other_than_letters < 0.07, other_than_letters > 0.1),
        "repeats": (repeats < 0.2, repeats > 0.5),
        "capitals": (upper < 0.2, upper > 0.4),
        "exclamations": (shouts < 0.05, shouts > 0.2),
        "word_length": (mean_length.between(3, 10), ~mean_length.between(2, 15)),
        "sentence_ends": (ended > 0.7, ended < 0.2),
        "function_words": (short > 0.15, short < 0.05),
        "repeated_lines": (F.col("n_dup_lines") == 0, _share("n_dup_lines", "n_lines") > 0.3),
    }


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Estimate from distinct vote patterns (rows of 1, -1 and 0) and their
    counts the share of good documents and each rule's accuracy.

    Returns the share and an array ``[rule, class]`` (good, bad) of the
    probability that the rule, when it votes, votes rightly on that class.
    The first guess takes a document for bad when any rule says so.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.95)
    share, accuracy = 0.5, np.full((votes.shape[1], 2), 0.7)
    total = max(counts.sum(), 1)
    for _ in range(rounds):
        share = float(np.clip((good * counts).sum() / total, 0.01, 0.99))
        for k, (weight, sign) in enumerate(((good * counts, 1), (counts - good * counts, -1))):
            right = weight @ (votes == sign)
            accuracy[:, k] = (right + 0.7e-3 * total) / (weight @ (votes != 0) + 1e-3 * total)
        accuracy = np.clip(accuracy, 0.001, 0.999)
        good = posterior(votes, share, accuracy)
    return share, accuracy


def posterior(votes: np.ndarray, share: float, accuracy: np.ndarray) -> np.ndarray:
    """Probability of being good given the votes."""
    up, down = votes > 0, votes < 0
    log_good = up @ np.log(accuracy[:, 0]) + down @ np.log(1 - accuracy[:, 0])
    log_bad = up @ np.log(1 - accuracy[:, 1]) + down @ np.log(accuracy[:, 1])
    return 1 / (1 + np.exp(log_bad - log_good) * (1 - share) / share)


def quality_posterior(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, votes and the posterior ``quality`` of every document.

    The estimate uses the votes of all documents. What reaches the driver is
    one row per distinct vote pattern, at most ``3 ** rules`` however large
    the corpus. An empty or NULL text gets the votes its zero counts give;
    repeated rows each count and each get a row; an empty table gives none.
    """
    table = rules()
    marks = [F.when(bad, -1).when(good, 1).otherwise(0).alias(f"vote_{name}") for name, (good, bad) in table.items()]
    voted = stored(text_statistics(docs, id_col, text_col), "text-statistics").select("*", *marks)
    names = [f"vote_{name}" for name in table]
    patterns = voted.groupBy(*names).count().orderBy(*names).collect()
    votes = np.array([r[: len(names)] for r in patterns], np.int64).reshape(-1, len(names))
    share, accuracy = fit_votes(votes, np.array([r["count"] for r in patterns], float))
    log_odds = F.lit(float(np.log(share / (1 - share))))
    for name, (good, bad) in zip(names, accuracy.tolist()):
        weight = F.when(F.col(name) > 0, float(np.log(good / (1 - bad)))).when(
            F.col(name) < 0, float(np.log((1 - good) / bad))
        )
        log_odds = log_odds + F.coalesce(weight, F.lit(0.0))
    return voted.withColumn("quality", 1 / (1 + F.exp(-log_odds)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: those long and varied enough whose posterior
    quality is at least one half."""
    scored = quality_posterior(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
