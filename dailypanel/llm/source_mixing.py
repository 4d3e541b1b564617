"""Mixing the sources of a corpus to target shares.

Every document gets a random key from a hash, so reruns draw the same
documents. Within a source, documents are taken in key order until their
running size meets the source's budget; a budget above the source's own size
repeats it in whole epochs first. The order is found by ranges: sizes are
summed per source and key range, a running total over the ranges finds the
one range in which the budget ends, and only that range's rows are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from .common import WORD, stored

#: Keys are whole numbers below 2 to this power, cut into ranges by their top bits.
KEY_BITS = 62
RANGE_BITS = 12


def word_count(text: str = "text") -> Column:
    """Number of words of a text; a NULL text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def random_key(*columns: str) -> Column:
    """A repeatable random key from the row's own values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def share_out(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, no share above ``most`` times its
    size; what a full source cannot take is shared among the others."""
    targets, unmet, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while unmet:
        total = sum(weights[i] for i in unmet)
        full = {i for i in unmet if left * weights[i] > most * sizes[i] * total}
        for i in full or unmet:
            targets[i] = most * sizes[i] if full else left * weights[i] / total
        left -= sum(targets[i] for i in full)
        unmet = unmet - full if full else set()
    return targets


def mix_sources(docs: DataFrame, size: str, key: str, source: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``docs`` with ``source_size`` and ``target`` (in units of ``size``) and
    ``copies``, how often the mix takes the document.

    The target mix is as large as the corpus. Sources, ordered by name with
    NULL last, take the ``weights`` in turn; none gets more than ``most``
    times its own size. What a source gives differs from its target by at most
    half of the document at which the budget ends. Rows with equal keys
    (repeated rows) are taken together; an empty table stays empty. Columns of
    ``docs`` named like the new ones are replaced. One row per source reaches
    the driver.
    """
    spark, ranged = docs.sparkSession, F.shiftright("k", KEY_BITS - RANGE_BITS)
    rows = docs.select(F.col(source).alias("s"), F.col(size).alias("n"), F.col(key).alias("k"))
    before = W.partitionBy("s").orderBy("r").rowsBetween(W.unboundedPreceding, W.currentRow)
    ranges = stored(
        rows.groupBy("s", ranged.alias("r")).agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(before)),
        "source-ranges",
    )
    sizes = {r["s"]: r["n"] for r in ranges.groupBy("s").agg(F.sum("n").alias("n")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_out([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))], most)
    epochs = [int(t // sizes[s]) if sizes[s] else 0 for s, t in zip(names, targets)]
    budget = spark.createDataFrame(
        [(s, sizes[s], t, e, t - e * sizes[s]) for s, t, e in zip(names, targets, epochs)],
        f"s {docs.schema[source].dataType.simpleString()}, source_size long, target double, epochs int, rest double",
    )
    # The range in which the rest of a source's budget ends, and the last key taken in it.
    ends = ranges.join(budget, ranges["s"].eqNullSafe(budget["s"])).where("rest < upto AND rest >= upto - n")
    ends = ends.select(ranges["s"].alias("end_s"), F.col("r").alias("end_r"), (F.col("upto") - F.col("n")).alias("base"), "rest")
    inside = rows.join(ends, F.col("s").eqNullSafe(F.col("end_s")) & (ranged == F.col("end_r")))
    by_key = inside.groupBy("s", "base", "rest", "k").agg(F.sum("n").alias("n"))
    upto = F.col("base") + F.sum("n").over(W.partitionBy("s").orderBy("k").rowsBetween(W.unboundedPreceding, W.currentRow))
    taken = by_key.withColumn("taken", upto - F.col("n") / 2 <= F.col("rest"))
    # Without a taken key in the range, the cut lies just before the range.
    cuts = {
        r["s"]: r["last"]
        for r in taken.groupBy("s").agg(
            F.coalesce(F.max(F.when(F.col("taken"), F.col("k"))), F.min("k") - 1).alias("last")
        ).collect()
    }
    plan = spark.createDataFrame(
        [(s, sizes[s], t, e, cuts.get(s, -1)) for s, t, e in zip(names, targets, epochs)],
        f"mix_s {docs.schema[source].dataType.simpleString()}, mix_size long, mix_target double, mix_epochs int, mix_cut long",
    )
    mixed = docs.join(plan, docs[source].eqNullSafe(plan["mix_s"]))
    return mixed.withColumns({
        "source_size": F.col("mix_size"),
        "target": F.col("mix_target"),
        "copies": F.col("mix_epochs") + (docs[key] <= F.col("mix_cut")).cast("int"),
    }).drop(*plan.columns)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = stored(
        docs.select("doc_id", "source", word_count().alias("size"), random_key("doc_id", "text").alias("key")), "text-sizes"
    )
    return mix_sources(sized, "size", "key").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
