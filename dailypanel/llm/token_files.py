"""Token-id files: documents encoded in id order, in compressed blocks.

A file is a Parquet table of blocks. A block has the ids of whole documents,
coded by :mod:`token_coder`, with the documents' ids and lengths, and where it
starts among the ids of its shard. Shards follow one another in document
order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_columns, shared_path
from .token_coder import decode_ids, encode_ids
from .tokenizing import RunEncoder, default_tokenizer

#: About so many ids make a block; it ends with a document.
BLOCK_IDS = 1 << 20
#: Texts are encoded in parts of this size, which bounds a task's memory.
PART_BYTES = 8 << 20
#: Distinct runs whose ids a task remembers; beyond it keeps those of the last part.
REMEMBERED = 400_000


def _writer(tokenizer: str, end_id: int):
    def prepare():
        encoder, known, end = RunEncoder(tokenizer), {}, np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0

        def token_ids(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
            """The ids of all texts, one after another, and where each text's end."""
            nonlocal known
            runs, before = encoder.runs_of_all(texts)
            runs = runs.dictionary_encode()
            distinct = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
            known.update(encoder.encode([r for r in distinct if r not in known]))
            coded = [known[r] for r in distinct]
            if len(known) > REMEMBERED:
                known = dict(zip(distinct, coded))
            coded.append(end)
            sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
            order = np.insert(runs.indices.to_numpy(), before[1:], len(distinct))  # the end id follows each text
            own = sizes[order]
            ends = own.cumsum()
            places = np.repeat(sizes.cumsum()[order] - ends, own) + np.arange(ends[-1])
            return np.frombuffer(b"".join(coded), "<u4")[places], ends[before[1:] + np.arange(len(texts))]

        def columns(doc_ids: pa.Array, texts: pa.StringArray) -> list:
            nonlocal start
            ids, ends = token_ids(texts)
            names, lengths = doc_ids.to_pylist(), np.diff(ends, prepend=0)
            blocks = max(1, round(len(ids) / BLOCK_IDS))
            last = np.unique(ends.searchsorted(np.arange(1, blocks + 1) * len(ids) // blocks)) + 1
            out, first, at = [], 0, 0
            for after in last.tolist():
                to = int(ends[after - 1])
                out.append((shard, start + at, names[first:after], lengths[first:after], encode_ids(ids[at:to])))
                first, at = after, to
            start += len(ids)
            return list(zip(*out))

        return columns

    return prepare


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every document in ascending id order, ``end_id`` after each, and
    write the blocks to ``path``.

    Rows without an id come first; repeated ids are ordered by a hash of their
    texts. A NULL text is an empty one: ``end_id`` alone.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    ordered = rows.repartitionByRange(shards, "doc_id", "key").sortWithinPartitions("doc_id", "key").select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, start long, doc_ids array<{id_type}>, lengths array<long>, ids binary"
    map_columns(ordered, _writer(tokenizer, end_id), schema, 10_000, PART_BYTES, as_lists=False).write.parquet(path)


def _reader(with_ids: bool):
    def prepare():
        def columns(starts: list, doc_ids: list, lengths: list, blocks: list) -> list:
            out = []
            for start, names, sizes, block in zip(starts, doc_ids, lengths, blocks):
                data, at = decode_ids(block).tobytes(), 0
                for name, n in zip(names, sizes):
                    own = data[4 * at : 4 * (at + n)]
                    ids = np.frombuffer(own, "<u4") if with_ids else None
                    out.append((name, start + at, n, zlib.crc32(own), ids))
                    at += n
            return list(zip(*out)) if out else [[]] * 5

        return columns

    return prepare


def read_token_file(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token-id file: ``doc_id``, ``start`` (ids before it),
    ``n_tokens``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    integers) and, if asked for, the ``ids``."""
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before, offsets = 0, []
    for row in sizes.orderBy("shard").collect():  # one row per shard
        offsets.append((row["shard"], before))
        before += row["n"]
    shards = spark.createDataFrame(offsets, "shard int, before long")
    placed = blocks.join(shards, "shard").select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "ids")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    read = map_columns(
        placed, _reader(with_ids), f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long, ids array<long>"
    )
    return read if with_ids else read.drop("ids")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents to a new token-id file on shared storage and read
    it back."""
    path = shared_path(docs.sparkSession, "token-ids")
    write_token_file(docs, path, tokenizer)
    return read_token_file(docs.sparkSession, path)


def token_id_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, from the
    written files."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
