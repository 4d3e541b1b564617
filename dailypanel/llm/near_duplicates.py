"""Near-duplicate documents by an inverted join of MinHash signatures.

Documents with the same set of shingles are one entry. Every entry is posted
under each coordinate of its signature with its value, and two entries
collide where they share a posting list. Entries with too few collisions to
reach the match threshold with anything leave early. The lists of the first
coordinates, the prefix, then bring the rest together; lists with the same
members are merged once. There, pairs above the match threshold are confirmed
on their full shingle sets, and confirmed links are joined into components.

A long list is cut into blocks, and only entries of a block are compared at
first. Near copies of one text mostly end up in one component that way. What
lies outside of a list's largest component is then compared with the whole
list, so no link between components is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.shipping import pickle_package_by_value
from .common import LOWER, map_columns, stored
from .components import connected_components
from .sequence_hashes import sequence_hashes

#: Signature coordinates, matches that a pair needs, and coordinates whose
#: lists bring pairs together. A pair of similarity 0.8 has fewer matches with
#: a chance of about 3e-6, and no common list in the prefix with one of 1e-7.
COORDINATES = 32
LEAST_MATCHES = 14
PREFIX = 10
#: Entries compared with each other at once; longer lists are cut into blocks.
BLOCK = 1024
_FACTORS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` lower-case words; a
    shorter text is one shingle, a text without words has none."""
    words = text.encode("utf-8").translate(LOWER).split() if text else []
    return np.unique(sequence_hashes(words, min(width, len(words)))) if words else np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> bytes | None:
    """A digest by which equal sets are found; none for an empty set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest hash under its own hash function, with
    the coordinate in the upper bits: each value names one posting list."""
    return np.array([k << 32 | int((shingles * f).min() >> np.uint64(32)) for k, f in enumerate(_FACTORS)], np.int64)


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # the others are in no intersection
    place, owner = (common.cumsum() - 1)[place[common[place]]], owner[common[place]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(common.sum()), columns):
        a, b = np.searchsorted(place, (first, first + columns))
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[a:b], place[a:b] - first] = 1
        total += part @ part.T
    return total.astype(np.int64)


def confirmed_links(ids: list, signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that join what is similar among the given entries: as few as
    needed, each between two entries whose sets reach ``percent``."""
    n = len(ids)
    matches = np.zeros((n, n), np.int16)
    for column in signatures.T:
        matches += column[:, None] == column
    near = np.triu(matches >= LEAST_MATCHES, 1)
    rows = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    if not len(rows):
        return []
    shared = shared_counts([sets[i] for i in rows])
    sizes = np.array([len(sets[i]) for i in rows])
    linked = near[np.ix_(rows, rows)] & (100 * shared >= percent * (sizes[:, None] + sizes - shared))
    group, out = np.arange(len(rows)), []
    for a, b in zip(*np.nonzero(linked)):
        if group[a] != group[b]:
            group[group == group[b]] = group[a]
            out.append((ids[rows[a]], ids[rows[b]]))
    return out


def _signer(width: int):
    def prepare():
        def columns(ids: list, texts: list) -> list:
            sets = [shingle_set(t, width) for t in texts]
            keys = [set_key(s) for s in sets]
            signatures = [signature(s).tolist() if len(s) else None for s in sets]
            return [ids, [len(s) for s in sets], keys, signatures]

        return columns

    return prepare


def _set_maker(width: int):
    def prepare():
        def columns(ids: list, texts: list) -> list:
            sets = [shingle_set(t, width) for t in texts]
            return [[set_key(s) for s in sets], [s.tobytes() for s in sets]]

        return columns

    return prepare


def _linker(percent: int):
    """Rows sorted by piece come in; each piece's links go out."""

    def run(batches):
        piece, rows = None, []

        def links():
            if len(rows) < 2:
                return pa.RecordBatch.from_pylist([], schema)
            ids, signatures, sets = zip(*rows)
            found = confirmed_links(
                ids, np.array(signatures, np.int64), [np.frombuffer(s, np.uint64) for s in sets], percent
            )
            return pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema)

        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if key != piece:
                    yield links()
                    piece, rows = key, []
                rows.append(row)
        yield links()

    return run


def _links(pieces: DataFrame, ready: DataFrame, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` between the entries of each ``piece``."""
    return (
        pieces.join(ready, "key").select("piece", "entry", "signature", "shingles")
        .repartition("piece").sortWithinPartitions("piece").mapInArrow(_linker(percent), "a long, b long")
    )


def _across_blocks(listed: DataFrame, ready: DataFrame, found: DataFrame) -> DataFrame:
    """Pieces that bring entries outside of a long list's largest component
    together with all entries of the list."""
    components = ready.select("key", "entry").join(found.withColumnRenamed("id", "entry"), "entry", "left").select(
        "key", F.coalesce("component_id", "entry").alias("component")
    )
    listed = stored(listed.where(F.col("n") > BLOCK).join(components, "key"), "long-lists")
    sizes = listed.groupBy("list", "component").count().groupBy("list").agg(
        F.max(F.struct("count", "component")).alias("most"), (F.sum("count") - F.max("count")).alias("rest")
    ).where("rest > 0")
    blocks = lambda c: F.ceil(F.col(c) / BLOCK).cast("int")
    # Every entry is in one row of a grid, which it fills; the rest also fill a column.
    placed = listed.join(sizes, "list").withColumns(
        {"row": F.pmod("key", blocks("n")).cast("int"), "column": F.pmod(F.hash("key"), blocks("rest")).cast("int")}
    )
    row = placed.select("key", "list", "row", F.explode(F.sequence(F.lit(0), blocks("rest") - 1)).alias("column"))
    column = placed.where("component <> most.component").select(
        "key", "list", F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("row"), "column"
    )
    return row.union(column).distinct().select("key", F.xxhash64("list", "row", "column").alias("piece"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that
    links of at least ``percent`` per cent similarity reach, for every document.

    Ids are whole numbers. Texts without words are linked with nothing; a row
    without an id is its own component, NULL. Repeated rows share a component
    and each get a row; different texts under one id count as linked when
    either is linked with something.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(
        map_columns(rows, _signer(width), "doc_id long, n_shingles long, set_key binary, signature array<long>"), "signatures"
    )
    # One entry per distinct set, named after its smallest document. Posts carry
    # a short key; sets that share one would only be compared once more.
    entries = stored(
        signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("entry"), F.first("signature").alias("signature"))
        .withColumn("key", F.xxhash64("set_key")), "entries",
    )
    posts = entries.select("key", F.explode("signature").alias("list"))
    shared = posts.groupBy("list").count().where("count > 1").drop("count")
    colliding = stored(
        posts.join(shared, "list").groupBy("key").count().where(F.col("count") >= LEAST_MATCHES)
        .drop("count").join(entries, "key"), "colliding",
    )
    posts = colliding.select("key", F.explode(F.slice("signature", 1, PREFIX)).alias("list"))
    # Lists with the same members (equal counts and sums of hashes) are merged once.
    members = posts.groupBy("list").agg(
        F.count("*").alias("n"), F.sum(F.col("key").cast("decimal(38,0)")).alias("members")
    ).where("n > 1")
    merged = stored(members.groupBy("n", "members").agg(F.min("list").alias("list")).select("list", "n"), "lists")
    listed = posts.join(merged, "list")
    pieces = listed.select("key", F.xxhash64("list", F.pmod("key", F.ceil(F.col("n") / BLOCK))).alias("piece"))
    # The full sets of the entries that are left, made again from their texts.
    # Their ids are stored first: the planner then knows how few they are and
    # leaves the texts where they lie, unless there are too many to broadcast.
    left = stored(colliding.select(F.col("entry").alias("doc_id")).distinct(), "colliding-ids")
    texts = rows.join(left, "doc_id", "left_semi")
    sets = map_columns(texts, _set_maker(width), "set_key binary, shingles binary").dropDuplicates(["set_key"])
    ready = stored(colliding.join(sets, "set_key"), "shingle-sets")
    pickle_package_by_value()
    found = connected_components(_links(pieces, ready, percent))
    if not merged.where(F.col("n") > BLOCK).isEmpty():
        further = _links(_across_blocks(listed, ready, found), ready, percent)
        found = connected_components(found.toDF("a", "b").union(further))
    found = found.withColumnRenamed("id", "entry")
    of_set = entries.join(found, "entry", "left").select("set_key", F.coalesce("component_id", "entry").alias("component_id"))
    return signed.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies (four-word shingles) and whether
    it is the one to keep."""
    grouped = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4)
    return grouped.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
