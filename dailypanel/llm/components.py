"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id that can be reached) of
    every id in ``links``, a table of pairs ``a`` and ``b``.

    In every round each id moves to that of itself and its neighbours which a
    hash, another one each round, puts first, and the links move along until
    none is left. As the hash ignores how ids are ordered along a chain, most
    ids of any chain go in a few rounds, and the rounds grow with the
    logarithm of its length. Each round is written to shared storage.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    members, turn = None, 0
    while members is None or not links.isEmpty():
        both = links.union(links.select("b", "a").toDF("a", "b"))
        first = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("id"))
        moved = stored(both.groupBy("a").agg(F.min(first("b")).alias("next")).select(
            F.col("a").alias("id"), F.least(first("a"), F.col("next"))["id"].alias("to")
        ), "moves")
        if members is None:
            members = moved.withColumnRenamed("to", "group")
        else:
            last = moved.select(F.col("id").alias("group"), "to")
            members = stored(members.join(last, "group", "left").select("id", F.coalesce("to", "group").alias("group")), "components")
        ends = [moved.select(F.col("id").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab"]
        links = stored(
            links.join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
            .where("a <> b").distinct(), "links",
        )
        turn += 1
    smallest = members.groupBy("group").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "group").select("id", "component_id")
