"""Storage zones: the raw CSV zone, the Parquet tables, the CSV exports and
the audit that reads them all back.

Every write replaces its target (Spark's overwrite mode), so a rerun never
adds a second copy. Row counts of writes come from ``DataFrame.observe``
on the written rows themselves, not from a second scan.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import EXPORT_SUFFIX, FEED_SCHEMA, RAW_ZONE, STORED_TABLES

T_ = TypeVar("T_")

# CSV options that keep every text exactly: no trimming of surrounding
# spaces, NULL written as nothing and an empty text as "", quotes escaped
# by doubling, and records allowed to span lines when a text holds one.
CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
}
# Records may span lines, so a file is read by one task: zones of any size are
# written in files of at most so many rows.
ROWS_PER_FILE = 2_000_000
# Reading maps a bare empty field to NULL. A quoted empty field ("") first
# reads as EMPTY_MARK, a text no real value holds, and is turned back into
# the empty text right after the scan, so NULL and "" stay apart.
EMPTY_MARK = "\u0000"
CSV_READ = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "mode": "FAILFAST",
}


def _restore_empty(df: DataFrame) -> DataFrame:
    """Text columns with EMPTY_MARK replaced by the empty text."""
    cols = [
        F.when(column == F.lit(EMPTY_MARK), F.lit("")).otherwise(column).alias(f.name)
        if isinstance(f.dataType, T.StringType) else column
        for f, column in ((f, F.col("`" + f.name.replace("`", "``") + "`")) for f in df.schema.fields)
    ]
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headered CSV folder written with ``CSV_WRITE``, with ``schema`` or
    every column as text."""
    reader = spark.read.options(**CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    return _restore_empty(reader.csv(path))


def run_concurrently(tasks: dict[str, Callable[[], T_]], max_workers: int = 8) -> dict[str, T_]:
    """Run independent Spark actions from driver threads and return their
    results by name, in the order given.

    Each action is its own Spark job; submitted together, small jobs fill
    the executors side by side instead of one after another. The first
    exception raised by an action is raised here.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir``, or the checkpoint folder set on the
    context. On a cluster there is no fallback to a machine-local folder,
    since every executor must see the same storage; only a ``local[...]``
    session, whose executors share one machine, gets a fresh temporary
    folder, which is then also set as the context's checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared storage configured: set spark.checkpoint.dir to a folder all executors see"
            )
        base = tempfile.mkdtemp(prefix="dailypanel-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: the context's checkpoint folder
    is the session's shared folder (see :func:`checkpoint_base`)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_base(spark), "checkpoints"))


def storage_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Storage root of one job over one input folder: a sub-folder of the
    shared checkpoint folder, named after both, so that runs of other jobs or
    over other inputs never overwrite what a reader still needs."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_base(spark), "dailypanel", job, digest)


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_raw_zone(raw: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Replace the raw zone at ``path`` with headered CSV parts of ``raw``, at
    most ``rows_per_file`` rows each; returns the number of rows written."""
    counted, obs = _counted(raw, "raw_zone")
    counted.write.mode("overwrite").options(**CSV_WRITE, maxRecordsPerFile=rows_per_file).csv(path)
    return int(obs.get["rows"])


def append_csv(batch: DataFrame, zone: str, batch_id: str) -> int:
    """Store one delivered batch in the CSV zone ``zone`` and return the rows
    written.

    Each batch owns the folder ``zone/batch=<batch_id>``, which is
    replaced on a retry, so a batch retried after a stop or failure is
    stored once; the zone reads as one table with one header per part.
    """
    counted, obs = _counted(batch, f"batch_{batch_id}")
    target = os.path.join(zone, f"batch={batch_id}")
    counted.write.mode("overwrite").options(**CSV_WRITE, maxRecordsPerFile=ROWS_PER_FILE).csv(target)
    return int(obs.get["rows"])


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """The raw zone with the declared feed schema (no inference)."""
    df = read_csv(spark, path, FEED_SCHEMA)
    return df.select(*FEED_SCHEMA.fieldNames())


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """A delivered feed of headered CSV files with the declared schema.

    Columns are matched by name, in any order; further columns are ignored."""
    text = read_csv(spark, path)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV folder with every column as text."""
    return read_csv(spark, path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV folder with inferred types, for exploration only: the
    inference is an extra pass over the files."""
    return _restore_empty(spark.read.options(**CSV_READ).option("inferSchema", "true").csv(path))


def write_table(df: DataFrame, root: str, name: str) -> int:
    """Replace the Parquet table ``root/name``; returns the rows written."""
    counted, obs = _counted(df, f"table_{name}")
    counted.write.mode("overwrite").parquet(os.path.join(root, name))
    return int(obs.get["rows"])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, name))


def export_csv(df: DataFrame, path: str, order_by: Iterable[str] = (), single_part: bool = False) -> int:
    """Replace ``path`` with headered CSV parts of ``df``; returns rows.

    By default the parts keep the plan's own parallelism, so no task writes
    the whole table; the folder reads back as one table. ``single_part``
    writes one part, for tables whose size has a fixed bound (the stored
    tables of the refresh hold at most one row per country and day): the
    upstream plan keeps its parallelism and only the final exchange lands on
    one task. With ``order_by`` the rows are sorted first; with several parts
    the sort is range-partitioned and part files follow each other in order.
    """
    order = list(order_by)
    if single_part:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order) if order else out
    else:
        out = df.orderBy(*order) if order else df
    counted, obs = _counted(out, "export")
    counted.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return int(obs.get["rows"])


def _condition(err: AnalysisException) -> str:
    getter = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    return (getter() if getter else None) or ""


def _is_missing(err: Exception) -> bool:
    return isinstance(err, AnalysisException) and _condition(err) == "PATH_NOT_FOUND"


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def export_all(spark: SparkSession, root: str, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Export each stored table to ``root/<name>_csv`` as one headered CSV
    part and return the manifest ``table_name, status, row_count, error``.

    ``status`` is ``ok``, ``missing`` (no such table) or ``error``; one
    failure does not stop the rest. The manifest has one row per table.
    """
    def export_one(name: str) -> tuple:
        try:
            count = export_csv(read_table(spark, root, name), os.path.join(root, name + EXPORT_SUFFIX),
                               single_part=True)
            return (name, "ok", count, None)
        except Exception as err:  # reported in the manifest, never raised
            status = "missing" if _is_missing(err) else "error"
            return (name, status, None, f"{type(err).__name__}: {str(err).splitlines()[0][:500]}")

    names = list(dict.fromkeys(names))
    rows = list(run_concurrently({n: (lambda n=n: export_one(n)) for n in names}).values())
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def audit_storage(spark: SparkSession, root: str, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Read back every dataset of the run and count its rows: the raw zone,
    each Parquet table and each CSV export (headers excluded).

    Returns ``zone, table_name, status, row_count`` with status ``ok``,
    ``missing`` or ``error``; an unreadable dataset does not stop the rest.
    Counts are reported, not compared.
    """
    names = list(names)
    targets = [("raw", RAW_ZONE, lambda: read_raw_zone(spark, os.path.join(root, RAW_ZONE)))]
    targets += [("processed", n, (lambda n=n: read_table(spark, root, n))) for n in names]
    targets += [
        ("export", n + EXPORT_SUFFIX,
         (lambda n=n: read_csv_text(spark, os.path.join(root, n + EXPORT_SUFFIX))))
        for n in names
    ]
    def count_one(zone: str, name: str, reader: Callable[[], DataFrame]) -> tuple:
        try:
            return (zone, name, "ok", reader().count())
        except Exception as err:  # reported in the audit, never raised
            return (zone, name, "missing" if _is_missing(err) else "error", None)

    jobs = {f"{zone}/{name}": (lambda z=zone, n=name, r=reader: count_one(z, n, r))
            for zone, name, reader in targets}
    rows = list(run_concurrently(jobs).values())
    return spark.createDataFrame(rows, AUDIT_SCHEMA)
