"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..functions.shipping import pickle_package_by_value
from ..sources.storage import checkpoint_base

#: A word is a run of characters other than space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
#: Lower-cases A to Z and leaves every other byte of UTF-8 text alone.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: Lower-cases A to Z and turns ASCII punctuation and control characters into spaces.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: ``bytes.split`` parts at exactly the
    characters that ``WORD`` leaves out."""
    return text.encode("utf-8").split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of letters and digits, as UTF-8."""
    return text.encode("utf-8").translate(PLAIN).split() if text else []


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, named ``doc_id`` and ``text``."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def _parts(batch: pa.RecordBatch, rows: int, most_bytes: int | None) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        part = batch.slice(first, rows)
        if most_bytes and part.num_rows > 1 and part.nbytes > most_bytes:
            yield from _parts(part, (part.num_rows + 1) // 2, most_bytes)
        else:
            yield part


def map_columns(df: DataFrame, prepare: Callable[[], Callable], schema: str, rows: int = 1000,
                most_bytes: int | None = None, as_lists: bool = True) -> DataFrame:
    """Run a Python function over ``df`` in Arrow batches.

    ``prepare`` runs once per task and returns the function, which takes the
    batch's columns as lists and returns the output columns as lists or
    arrays in the order of ``schema``. It may return more or fewer rows than
    it was given. It sees at most ``rows`` rows at a time, which bounds the
    Python objects alive in a task. Where it makes many objects of a long text,
    ``most_bytes`` also bounds the rows' size, unless a single row exceeds it.
    Without ``as_lists`` it takes the columns as Arrow arrays.
    """
    pickle_package_by_value()
    out = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for part in _parts(batch, rows, most_bytes):
                columns = function(*(c.to_pylist() if as_lists else c for c in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, out)], schema=out)

    return df.mapInArrow(run, schema)


def shared_path(spark: SparkSession, label: str) -> str:
    """A new folder name on the storage that all executors share."""
    return f"{checkpoint_base(spark).rstrip('/')}/corpus/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files instead of the whole lineage, so a lost
    executor costs one step, and a table used twice is computed once.
    """
    path = shared_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
