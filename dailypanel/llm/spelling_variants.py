"""Grouping of spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Their multisets of letters then differ in at most two letters. A
multiset is seen as a binary vector with one place per letter and repetition
(the second e is another place than the first), so near words are at most two
apart in Hamming distance.

The places are dealt to a few parts. Two vectors that are at most two apart
are equal outside of some two parts, so every vector is posted under a hash of
its content outside of each pair of parts, and equal postings are joined. No
vectors that are this close miss each other; their words are then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import LOWER, map_columns, stored

#: Parts that the places of a vector are dealt to.
PARTS = 8


def word_frequencies(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it stands in all texts: runs of the letters
    A to Z, in lower case, and U+00C0 to U+00FF, as they are. NULL and empty
    texts have none; repeated rows count each time."""

    def counter():
        runs = re.compile("[A-Za-zÀ-ÿ]+")

        def columns(texts: list) -> list:
            total: Counter = Counter()
            for text in texts:
                if text:
                    total.update(runs.findall(text.encode("utf-8").translate(LOWER).decode("utf-8")))
            return [list(total), list(total.values())]

        return columns

    counted = map_columns(docs.select(text_col), counter, "word string, times long")
    return counted.groupBy("word").agg(F.sum("times").alias("n"))


def letter_places(letters: str) -> list[str]:
    """The places of sorted letters: each letter with the number of equal ones before it."""
    return [f"{c}{k - letters.index(c)}" for k, c in enumerate(letters)]


def postings(places: list[str]) -> list[int]:
    """A hash of the places outside of each two parts."""
    parts = [0] * PARTS
    for place in places:
        h = int.from_bytes(blake2b(place.encode("utf-8"), digest_size=8).digest(), "little", signed=True)
        parts[h % PARTS] ^= h
    return [
        hash((a, b, *(part for k, part in enumerate(parts) if k not in (a, b)))) for a, b in combinations(range(PARTS), 2)
    ]


def posted_vectors(words: DataFrame) -> DataFrame:
    """``letters``, ``places`` and ``posting``: the vector of each set of words
    with the same letters, once under every posting."""

    def poster():
        def columns(letters: list) -> list:
            places = [letter_places(x) for x in letters]
            return [letters, places, [postings(p) for p in places]]

        return columns

    vectors = map_columns(
        words.select("letters").distinct(), poster, "letters string, places array<string>, postings array<long>"
    )
    return vectors.select("letters", "places", F.explode("postings").alias("posting"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of every two near words, in both orders.

    ``words`` holds distinct words of two letters or more and their ``n``.
    """
    words = stored(
        words.select("word", "n", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")), "words"
    )
    posted = stored(posted_vectors(words), "postings")
    other = posted.select("posting", F.col("letters").alias("letters2"), F.col("places").alias("places2"))
    close = posted.join(other, "posting").where(
        (F.col("letters") < F.col("letters2")) & (F.abs(F.size("places") - F.size("places2")) < 2)
        & (F.size(F.array_except("places", "places2")) + F.size(F.array_except("places2", "places")) <= 2)
    )
    pairs = stored(close.select("letters", "letters2").distinct(), "close-vectors")
    second = words.select(F.col("letters").alias("letters2"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    near = pairs.join(words, "letters").join(second, "letters2").where(
        # One changed letter leaves the first or the last letter alone.
        ((F.left("word", F.lit(1)) == F.left("near", F.lit(1))) | (F.right("word", F.lit(1)) == F.right("near", F.lit(1))))
        & (F.levenshtein("word", "near", 1) == 1)
    )
    near = stored(near.select("word", "n", "near", "near_n"), "near-words")
    return near.select("word", "near", "near_n").union(near.select("near", "word", "n"))


def group_variants(words: DataFrame, least_letters: int = 5, least_times: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``words`` holds distinct words and how often each occurs, ``n``. Words
    with fewer letters or occurrences than given are left out, also as forms.
    ``n_near`` is the number of near words. ``form`` is the most frequent of
    them, of equal ones the first in code-point order, if it occurs at least
    ``ratio`` (2 or more) times as often as the word, else NULL. ``root`` is
    where following the forms ends, the word itself if it has none. An empty
    table gives no rows.
    """
    kept = stored(words.where((F.length("word") >= least_letters) & (F.col("n") >= least_times)).select("word", "n"), "frequent-words")
    best = near_words(kept).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    frequent = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(
        kept.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n"),
        ), "forms",
    )
    # Occurrences at least double with every step to a form, which bounds the steps; each round doubles those taken.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = ((kept.agg(F.max("n")).first()[0] or 1) // least_times).bit_length()
    for _ in range(steps.bit_length()):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
