"""Sinks read back exactly what was written: Parquet tables, CSV exports
and the CSV raw zone, with diacritics, NULLs, empty strings, reruns,
retried batches and missing tables."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from dailypanel.sources import storage

from .builders import feed_frame, feed_rows
from .compare import compare_frames

SCHEMA = T.StructType(
    [
        T.StructField("location_key", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("cfr_pct", T.DoubleType()),
    ]
)
# Made-up rows: names with diacritics, quotes, commas and line breaks.
ROWS = [
    ("VN", "Việt Nam", 10, 1.5),
    ("TH", "Thái Lan, \"Bangkok\"", None, 0.0),
    ("MY", "Ma-lai-xi-a\nline two", 7, None),
    ("ID", "", 0, 2.25),
    ("PH", None, -3, 100.0),
]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_parquet_table_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert storage.write_table(df, scratch, "t") == len(ROWS)
    assert storage.write_table(df, scratch, "t") == len(ROWS)
    assert not compare_frames(_rows(storage.read_table(spark, scratch, "t")), ROWS, df.columns)


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = os.path.join(scratch, "t_csv")
    assert storage.export_csv(df, path, order_by=["location_key"]) == len(ROWS)
    back = storage.read_csv(spark, path, SCHEMA)
    assert not compare_frames(_rows(back), ROWS, df.columns)
    assert [r.location_key for r in back.collect()] == sorted(r[0] for r in ROWS)


def test_export_and_audit_report_missing_tables(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    storage.write_table(df, scratch, "present")
    manifest = {r.table_name: r for r in storage.export_all(spark, scratch, ["present", "absent"]).collect()}
    assert manifest["present"].status == "ok" and manifest["present"].row_count == len(ROWS)
    assert manifest["absent"].status == "missing" and manifest["absent"].row_count is None
    parts = [f for f in os.listdir(os.path.join(scratch, "present_csv")) if f.startswith("part-")]
    assert len(parts) == 1
    audit = {(r.zone, r.table_name): r for r in storage.audit_storage(spark, scratch, ["present", "absent"]).collect()}
    assert audit[("processed", "present")].row_count == len(ROWS)
    assert audit[("export", "present_csv")].row_count == len(ROWS)
    assert audit[("processed", "absent")].status == "missing"
    assert audit[("export", "absent_csv")].status == "missing"
    assert audit[("raw", "raw")].status == "missing"


def test_raw_zone_keeps_empty_and_null_texts(spark, scratch):
    # Made-up feed rows whose day or key is an empty text or NULL.
    rows = [("", "AA", 1, 2, None, 4, 5, 6, 7, 8), (None, "AA", 1, 1, 1, 1, 1, 1, 1, 1),
            ("2021-01-04", "", 0, 0, 0, 0, 0, 0, 0, 0), ("2021-01-04", None, 3, 3, 3, 3, 3, 3, 3, 3)]
    zone = os.path.join(scratch, "raw")
    storage.write_raw_zone(feed_frame(spark, rows), zone)
    back = storage.read_raw_zone(spark, zone)
    assert not compare_frames(_rows(back), rows, back.columns)


def test_retried_batch_is_stored_once(spark, scratch):
    rows = feed_rows()
    half = len(rows) // 2
    zone = os.path.join(scratch, "raw")
    assert storage.append_csv(feed_frame(spark, rows[:half]), zone, "0") == half
    storage.append_csv(feed_frame(spark, rows[half:]), zone, "1")
    storage.append_csv(feed_frame(spark, rows[half:]), zone, "1")
    back = storage.read_raw_zone(spark, zone)
    assert not compare_frames(_rows(back), rows, back.columns)
