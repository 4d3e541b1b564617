"""Removal of passages that repeat across documents.

A passage is a window of so many consecutive words. It is removed from every
document but the one with the smallest id. Almost all windows are unique, so
a count-min sketch goes first: every task counts what its texts contain in a
few rows of small counters, and the merged sketch says which windows may be
repeated. It can say so wrongly, but never misses one. Only these windows are
then grouped exactly.

Windows are counted by representative: of the shorter runs of words inside a
window, the one with the smallest hash. Equal windows have equal
representatives, and neighbouring windows mostly share theirs, so the sketch
takes in one entry for about a dozen windows.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_columns, stored, words_of
from .sequence_hashes import sequence_hashes

#: Rows of the sketch; each uses other bits of an entry's hash.
DEPTH = 2
#: Counters of a row that travel together, as a power of 2.
SEGMENT_BITS = 20


def representatives(words: list[bytes], window: int) -> np.ndarray:
    """The smallest hash among the runs of half a window's words inside each
    window."""
    runs = sequence_hashes(words, window - window // 2)
    width, done = window // 2 + 1, 1
    n = len(runs) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    while done < width:  # runs[i] is the least of ``done`` hashes from i on
        shift = min(done, width - done)
        runs = np.minimum(runs[:-shift], runs[shift:])
        done += shift
    return runs


def cells(entries: np.ndarray, bits: int) -> np.ndarray:
    """Counter of each entry in every row of a sketch of ``2 ** bits`` a row."""
    rows = [entries * np.uint64(f) >> np.uint64(64 - bits) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[:DEPTH]]
    return np.stack([r.astype(np.int64) + (k << bits) for k, r in enumerate(rows)])


def _sketcher(window: int, bits: int):
    """Per batch of texts and touched segment, the counters that are at least
    1 and at least 2, as bits. A document counts once."""

    def prepare():
        def columns(texts: list) -> list:
            found = [np.unique(representatives(words_of(t), window)) for t in texts]
            places, times = np.unique(cells(np.concatenate(found), bits) if found else [], return_counts=True)
            out = []
            segments = places >> SEGMENT_BITS
            for segment in np.unique(segments).tolist():
                a, b = np.searchsorted(segments, (segment, segment + 1))
                once, twice = np.zeros((2, 1 << SEGMENT_BITS), bool)
                once[places[a:b] & ((1 << SEGMENT_BITS) - 1)] = True
                twice[places[a:b][times[a:b] > 1] & ((1 << SEGMENT_BITS) - 1)] = True
                out.append((segment, *(zlib.compress(np.packbits(x).tobytes(), 1) for x in (once, twice))))
            return list(zip(*out)) if out else [[]] * 3

        return columns

    return prepare


def _merge(batches):
    """Add up the sketches that reach a task, segment by segment."""
    import pyarrow as pa

    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, *planes in zip(*(c.to_pylist() for c in batch.columns)):
            one, two = (np.frombuffer(zlib.decompress(p), np.uint8) for p in planes)
            if segment in once:
                twice[segment] = twice[segment] | two | (once[segment] & one)
                once[segment] = once[segment] | one
            else:
                once[segment], twice[segment] = one, two
    pack = lambda planes: [zlib.compress(p.tobytes(), 1) for p in planes.values()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(once), pa.int64()), pa.array(pack(once), pa.binary()), pa.array(pack(twice), pa.binary())],
        names=["segment", "once", "twice"],
    )


def repeated_cells(rows: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch as bits: which counters reached 2."""
    schema = "segment long, once binary, twice binary"
    parts = map_columns(rows.select("text"), _sketcher(window, bits), schema, rows=10_000)
    # First among a few tasks a segment, then one task a segment.
    some = parts.repartition("segment", F.pmod(F.hash("once"), F.lit(16))).mapInArrow(_merge, schema)
    merged = some.repartition("segment").mapInArrow(_merge, schema).select("segment", "twice")
    sketch = np.zeros((DEPTH << bits) + 7 >> 3, np.uint8)
    for row in merged.toLocalIterator():
        at = row["segment"] << SEGMENT_BITS - 3
        plane = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
        sketch[at : at + len(plane)] = plane[: len(sketch) - at]
    return sketch


def _suspects(window: int, bits: int, sketch):
    """Hash and place of every window that the sketch takes for repeated."""

    def prepare():
        seen = sketch.value

        def columns(ids: list, keys: list, texts: list) -> list:
            out: list[list] = [[], [], [], []]
            for doc_id, key, text in zip(ids, keys, texts):
                words = words_of(text)
                entries = representatives(words, window)
                if doc_id is None or not len(entries):
                    continue
                at = cells(entries, bits)
                places = np.flatnonzero(((seen[at >> 3] >> (7 - (at & 7))) & 1).all(axis=0))
                if len(places):
                    hashes = sequence_hashes(words, window)[places].view(np.int64)
                    for column, value in zip(out, (doc_id, key, hashes, places)):
                        column.append(value if isinstance(value, np.ndarray) else np.full(len(places), value))
            return [np.concatenate(c) if c else [] for c in out]

        return columns

    return prepare


def _remover(window: int):
    def prepare():
        def columns(ids: list, texts: list, starts: list) -> list:
            out = []
            for doc_id, text, places in zip(ids, texts, starts):
                words = words_of(text)
                change = np.zeros(len(words) + 1, np.int64)
                if places:
                    at = np.unique(places)
                    change[at] += 1
                    change[at + window] -= 1
                    kept = [w for w, n in zip(words, change.cumsum().tolist()) if not n]
                else:
                    kept = words
                out.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            return list(zip(*out)) if out else [[]] * 4

        return columns

    return prepare


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             most_bits: int = 27) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    joined by spaces) of every document.

    A word is removed if a window that covers it also starts in a document
    with a smaller id; all windows are judged on the texts as given. Ids are
    whole numbers. A row without an id neither loses words nor makes others
    lose any; rows that share an id count as one document; NULL and empty texts
    have no words. ``most_bits`` bounds the sketch that is sent to every task
    (2 ** 27 counters a row are 32 MB); in a larger corpus more unique windows
    reach the exact grouping, and the result is the same.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(size // 16).bit_length(), SEGMENT_BITS), most_bits)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(rows, window, bits))
    suspects = stored(
        map_columns(rows, _suspects(window, bits, sketch), "doc_id long, text_key long, window long, place int"), "windows"
    )
    first = suspects.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = first.where("first_id < last_id").drop("last_id")
    starts = (
        suspects.join(first, "window").where("first_id < doc_id")
        .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("starts"))
    )
    marked = rows.join(stored(starts, "passages"), ["doc_id", "text_key"], "left").select("doc_id", "text", "starts")
    return map_columns(marked, _remover(window), "doc_id long, n_words long, n_removed long, kept_text string")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to repeated passages of 50 words,
    and a digest of what is left."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
