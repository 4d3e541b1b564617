"""Token counts without token ids.

A text's tokens are the tokens of its pre-tokens. Every distinct pre-token of
the corpus is encoded once, and its number of pieces is joined to the
documents' pre-token frequencies. The most frequent pre-tokens, a fixed
number of them, are sent to every task and summed in place; only the rest,
none of which is frequent, is shuffled for the join.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_columns, stored
from .tokenizing import RunEncoder, default_tokenizer


def piece_counts(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``run``, ``times`` (in the corpus) and ``pieces`` of every distinct
    pre-token run of the texts."""

    def splitter():
        encoder = RunEncoder(tokenizer)

        def columns(texts: list) -> list:
            counted: Counter = Counter()
            for text in texts:
                counted.update(encoder.runs(text))
            return [list(counted), list(counted.values())]

        return columns

    def counter():
        encoder = RunEncoder(tokenizer)

        def columns(runs: list, times: list) -> list:
            ids = encoder.encode(runs)
            return [runs, times, [len(ids[r]) // 4 for r in runs]]

        return columns

    distinct = map_columns(rows.select("text"), splitter, "run string, times long").groupBy("run").agg(F.sum("times").alias("times"))
    return map_columns(distinct, counter, "run string, times long, pieces long")


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = 600_000) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file that every
    executor can open. No begin or end token is counted; the strings of added
    tokens count as these. NULL and empty texts have 0 tokens; repeated rows
    each get a row. ``frequent`` bounds the table sent to every task.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    pieces = stored(piece_counts(rows, tokenizer), "pre-token-pieces")
    top = pieces.orderBy(F.desc("times"), "run").limit(frequent).where("times > 1").select("run", "pieces").toPandas()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(top["run"], top["pieces"].tolist())))

    def summer():
        encoder, here = RunEncoder(tokenizer), known.value

        def columns(ids: list, keys: list, texts: list) -> list:
            out = []
            for doc_id, key, text in zip(ids, keys, texts):
                total, rest = 0, []
                for run in encoder.runs(text):
                    n = here.get(run)
                    if n is None:
                        rest.append(run)
                    else:
                        total += n
                out.append((doc_id, key, None, total, len(text.encode("utf-8")) if text else 0))
                out += [(doc_id, key, run, n, 0) for run, n in Counter(rest).items()]
            return list(zip(*out)) if out else [[]] * 5

        return columns

    id_type = rows.schema["doc_id"].dataType.simpleString()
    # One row per document with the sum of its frequent runs, and one per other run with its frequency.
    parts = stored(
        map_columns(rows, summer, f"doc_id {id_type}, text_key long, run string, n long, n_bytes long"), "document-runs"
    )
    own, others = parts.where("run IS NULL"), parts.where("run IS NOT NULL")
    joined = others.join(pieces.select("run", "pieces"), "run").select(
        "doc_id", "text_key", (F.col("n") * F.col("pieces")).alias("n"), F.lit(0).alias("n_bytes"), F.lit(0).alias("copies")
    )
    total = own.select("doc_id", "text_key", "n", "n_bytes", F.lit(1).alias("copies")).union(joined).groupBy("doc_id", "text_key").agg(
        F.sum("n").alias("n"), F.max("n_bytes").alias("n_bytes"), F.sum("copies").cast("int").alias("copies")
    )
    # Repeated rows met in one group, each with all of its runs.
    return total.select(
        "doc_id", "n_bytes", (F.col("n") / F.col("copies")).cast("long").alias("n_tokens"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
