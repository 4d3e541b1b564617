"""The corpus pipeline: from raw documents to token-id files.

``STAGES`` lists the stages in order. Each takes the session, the documents
its predecessor kept and the data folder (for labels and benchmark items) and
returns the documents it keeps, with their columns; the last one returns where
each document's token ids lie in the files it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailypanel.llm.common import stored
from dailypanel.llm.decontamination import find_benchmark
from dailypanel.llm.near_duplicates import near_duplicates
from dailypanel.llm.source_mixing import mix_sources, random_key, word_count
from dailypanel.llm.token_files import encode_documents
from dailypanel.llm.tokenizing import default_tokenizer
from dailypanel.llm.toxicity import score_toxicity


#: Names a row by its id and text: ids may be missing, or shared by several texts.
KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key that only rows with the same id and text share."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not in the first column of ``rejected``."""
    keys = rejected.toDF(KEY).distinct()
    return _keyed(docs).join(keys, KEY, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely not toxic than toxic."""
    scored = score_toxicity(_keyed(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"), key_col=KEY)
    return _without(docs, stored(scored.where("score >= 0.5").select("doc_id"), "toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies,
    and one of the rows that repeat an id and text."""
    grouped = near_duplicates(_keyed(docs), id_col=KEY).withColumnRenamed("doc_id", KEY)
    copies = stored(
        grouped.groupBy(KEY).agg(F.min("component_id").alias("component"), F.count("*").alias("n"))
        .where((F.col("n") > 1) | (F.col(KEY) != F.col("component"))), "copies",
    )
    # Components are named after their smallest key; the smallest id is looked up for their members.
    moved = copies.where(F.col(KEY) != F.col("component")).select(KEY, "component")
    members = stored(moved.union(moved.select("component", "component").distinct()), "members")
    named = _keyed(docs).select(KEY, "doc_id").join(members, KEY)
    first = named.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY)).alias("first"))
    rejected = stored(members.join(first.select(f"first.{KEY}"), KEY, "left_anti").select(KEY), "near-copies")
    # Only rows that are repeated are shuffled with their texts.
    repeated = copies.where("n > 1").select(KEY)
    kept = _without(docs, rejected)
    once = _keyed(kept).join(repeated, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)
    return _without(kept, repeated).union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    leaks = find_benchmark(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=KEY)
    return _without(docs, stored(leaks.select("doc_id"), "leaks"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    keyed = docs.withColumns({"mix_words": word_count(), "mix_key": random_key("doc_id", "text")})
    mixed = mix_sources(keyed, "mix_words", "mix_key").where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the mix, written to files; where each document lies in them."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each on the stored
    result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
