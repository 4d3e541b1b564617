"""Phrases whose words stand together more often than chance would have it.

Every word of a text leads one window: itself and the words that follow it in
the same piece of text, up to the longest phrase, padded with NULL. Only these
longest windows are counted. As each word leads exactly one, a phrase occurs
as often as all windows that begin with it, so Spark's ROLLUP over the
window's columns gives the counts of all shorter phrases.

Most windows are unique, but no phrase can be frequent that holds a rare pair
of words. Windows therefore end before the first rare pair, which leaves most
of them a single word long and quickly added up. A bit map of the frequent
pairs tells them apart. It can take a rare pair for frequent, which costs some
work and changes no count, but not the other way round.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import map_columns, stored
from .sequence_hashes import sequence_hashes

#: Lower-cases A to Z and turns what ends a piece of text into a byte that UTF-8 never uses.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 255 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
END = b"\xff"
#: Text that a task cuts into windows at a time; they take many times its memory.
WINDOWED_BYTES = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lead_words(texts: list[str | None]) -> list[bytes]:
    """The words of all texts in order, with an ``END`` behind each piece."""
    return b"\n".join(t.encode("utf-8") for t in texts if t).translate(PIECES).replace(END, b" \xff ").split() + [END]


def _pairs(words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word and of every two neighbours, 0 across the end of a
    piece. The hash of a pair depends on the language."""
    single = sequence_hashes(words, 1)
    end = single == single[-1]  # the last word is an END
    pair = single[:-1] * _FACTOR + single[1:] + sequence_hashes([b"lang", lang.encode("utf-8")], 2)
    pair ^= pair >> np.uint64(29)
    pair *= np.uint64(0xBF58476D1CE4E5B9)
    return single, np.where(end[:-1] | end[1:], 0, pair ^ (pair >> np.uint64(32)))


def _by_language(langs: list[str], texts: list) -> dict[str, list]:
    groups: dict[str, list] = {}
    for lang, text in zip(langs, texts):
        groups.setdefault(lang, []).append(text)
    return groups


def frequent_pairs(rows: DataFrame, least: int, most_bits: int) -> np.ndarray:
    """A bit map of the hashes of pairs that occur at least ``least`` times."""

    def counter():
        def columns(langs: list, texts: list) -> list:
            found = [_pairs(lead_words(group), lang)[1] for lang, group in _by_language(langs, texts).items()]
            pairs, times = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            return [pairs[pairs > 0].view(np.int64), times[pairs > 0]]

        return columns

    counted = map_columns(rows, counter, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    frequent = stored(counted.where(F.col("times") >= least).select("pair"), "frequent-pairs")
    # About 32 bits a pair, so that few others share one.
    bits = min(max((32 * frequent.count()).bit_length(), 10), most_bits)
    place = F.shiftrightunsigned("pair", 64 - bits)
    words = frequent.groupBy(F.shiftright(place, 5).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(pair, {64 - bits}) & 31 AS INT))")).alias("set")
    ).toPandas()
    seen = np.zeros(1 << bits - 5, np.uint32)
    seen[words["at"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64)
    return seen


def lead_windows(rows: DataFrame, longest: int, least: int, most_bits: int) -> DataFrame:
    """``lang``, the words ``w1`` to ``wn`` of the windows and their ``times``."""
    seen = rows.sparkSession.sparkContext.broadcast(frequent_pairs(rows, least, most_bits))

    def windower():
        known = seen.value
        shift = np.uint64(64 - (len(known) * 32 - 1).bit_length())

        def columns(langs: list, texts: list) -> list:
            out: list[list] = [[] for _ in range(longest + 2)]
            for lang, group in _by_language(langs, texts).items():
                words = lead_words(group)
                single, pair = _pairs(words, lang)
                place = pair >> shift
                frequent = known[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & 1
                joined = np.append((frequent == 1) & (pair > 0), np.zeros(longest, bool))
                length, reached = np.ones(len(words), np.int64), np.ones(len(words), bool)
                for k in range(longest - 1):
                    reached &= joined[k : k + len(words)]
                    length += reached
                length[single == single[-1]] = 0
                for n in range(1, longest + 1):
                    at = np.flatnonzero(length == n)
                    key = reduce(lambda h, k: h * _FACTOR + single[at + k], range(1, n), single[at])
                    _, first, times = np.unique(key, return_index=True, return_counts=True)
                    first = at[first].tolist()
                    out[0] += [lang] * len(first)
                    for k in range(longest):
                        out[k + 1] += [words[i + k].decode("utf-8") for i in first] if k < n else [None] * len(first)
                    out[-1] += times.tolist()
            return out

        return columns

    names = [f"w{k + 1}" for k in range(longest)]
    schema = ", ".join(["lang string", *(f"{name} string" for name in names), "times long"])
    return map_columns(rows, windower, schema, most_bytes=WINDOWED_BYTES).groupBy("lang", *names).agg(F.sum("times").alias("times"))


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, best: int = 2000, lang_col: str = "lang",
                 text_col: str = "text", most_bits: int = 28) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``
    of the ``best`` phrases of each language.

    Texts are split into pieces at ``.,;:!?`` and line ends and these into
    words at spaces and tabs; A to Z count as lower case. A phrase of 2 to
    ``longest`` words that occurs ``a`` times, at least ``least``, is cut where
    ``score``, 1000 * a * n / (l * r) rounded down, is lowest (first if equal);
    ``l`` and ``r`` count the two parts and ``n`` all words of the language.
    Phrases inside a longer one that is as frequent are left out. Equal scores
    are ordered by ``a``, then by phrase.

    A NULL language is called ``und``; NULL and empty texts have no words;
    repeated rows count each time. ``most_bits`` bounds the bit map of frequent
    pairs that every task gets (2 ** 28 bits are 32 MB); with more pairs,
    longer windows are counted, and the result is the same.
    """
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    names = [f"w{k + 1}" for k in range(longest)]
    windows = stored(lead_windows(rows, longest, least, most_bits), "windows")
    rolled = windows.rollup("lang", *names).agg(
        F.sum("times").alias("f"), F.grouping_id("lang", *names).alias("level")
    )
    # At a level of k words, windows that end earlier show a NULL and belong to another phrase.
    size = reduce(lambda c, k: c.when(F.col("level") == 2 ** (longest - k) - 1, k), range(1, longest + 1), F.when(F.lit(False), 0))
    counts = stored(
        rolled.withColumn("size", F.when(F.col("level") == 2**longest - 1, 0).otherwise(size))
        .where((F.col("size") == 0) | (F.col("f") >= least) & (F.size(F.array_compact(F.array(*names))) == F.col("size")))
        .select("lang", "size", F.array_compact(F.array(*names)).alias("words"), "f"), "phrase-counts",
    )
    phrases = counts.where("size > 0")
    found = phrases.where("size > 1")
    part = phrases.select("lang", "words", "f")
    cuts = found.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    cuts = cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
    # A table of its own, so that the planner sees how small it is.
    total = stored(counts.where("size = 0").select("lang", F.col("f").alias("n")), "words-per-language")
    # Products of three counts need more than 64 bits.
    score = F.expr("(1000 * CAST(a AS DECIMAL(38, 0)) * n) div (CAST(l AS DECIMAL(38, 0)) * r)")
    scored = cuts.join(total, "lang").withColumn("score", score).groupBy("lang", "words").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")
    ).select("lang", "words", "cut.*")
    inner = found.where("size > 2").select("lang", "words", "f", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("start"))
    inner = inner.select(
        "lang", "f", "size", "words", "start",
        F.explode(F.sequence(F.lit(2), F.least(F.col("size") - 1, F.col("size") - F.col("start") + 1))).alias("length"),
    )
    inner = inner.select("lang", F.slice("words", F.col("start"), F.col("length")).alias("words"), "f")
    covered = inner.groupBy("lang", "words").agg(F.max("f").alias("longer"))
    kept = scored.join(covered, ["lang", "words"], "left").where("longer IS NULL OR longer < a")
    ranked = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "n", "score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within parts of a language, so that no task sorts all phrases of one.
    some = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    ranked = ranked.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
