"""The refresh and its single stages: stored tables, CSV exports, reports,
and a feed delivered as CSV."""

from __future__ import annotations

import os

import pytest

from dailypanel.config import (
    CLEAN_TABLE, EXPORT_SUFFIX, FEED_COLUMNS, FEED_SCHEMA, RANKING_TABLE, STORED_TABLES, TOP_RANKED_EXPORT,
)
from dailypanel.plans import pipeline
from dailypanel.sources import storage
from dailypanel.sources.feed import Sources

from .builders import country_frame, feed_frame, feed_rows
from .compare import compare_frames


@pytest.fixture(scope="module")
def src(spark):
    return Sources(feed_frame(spark), country_frame(spark), None)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _parts(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


@pytest.mark.parametrize("name", list(pipeline.STAGES))
def test_stage_stores_exports_and_reports(src, scratch, name):
    want = _rows(pipeline.from_feed(src, name))
    for _ in range(2):  # a second run leaves the same
        stored = pipeline.deliver(src, scratch, name)
        assert stored.rows == len(want) > 0
        assert not compare_frames(_rows(stored.table), want, stored.table.columns)
    assert all(report.columns for report in stored.reports.values()) and stored.reports
    if name in pipeline.MARTS:
        export = os.path.join(scratch, TOP_RANKED_EXPORT if name == RANKING_TABLE else name + EXPORT_SUFFIX)
        assert len(_parts(export)) == 1


def test_csv_feed_gives_the_same_tables(spark, src, scratch):
    # Made-up delivery: columns in another order, one of them not of the feed.
    delivery = os.path.join(scratch, "delivery")
    shuffled = src.feed.selectExpr(*reversed(FEED_COLUMNS), "'x' AS remark").repartition(3)
    shuffled.write.options(**storage.CSV_WRITE).csv(delivery)
    from_csv = Sources(storage.read_csv_feed(spark, delivery), src.countries, None)
    assert not compare_frames(_rows(from_csv.feed), feed_rows(), FEED_COLUMNS)

    results = [pipeline.refresh(spark, s, os.path.join(scratch, n)) for n, s in (("a", src), ("b", from_csv))]
    for name in STORED_TABLES:
        one, other = (_rows(r.tables[name].table) for r in results)
        assert not compare_frames(other, one, results[0].tables[name].table.columns), name
    audit = results[1].audit.collect()
    assert len(audit) == 19 and {r.status for r in audit} == {"ok"}
    rows = {r.table_name: r.row_count for r in audit}
    assert rows["raw"] == results[1].raw_rows
    for name in STORED_TABLES:
        assert rows[name] == rows[name + EXPORT_SUFFIX] == results[1].tables[name].rows
    assert results[1].raw_preview.count() == min(10, results[1].raw_rows)
    (nulls,) = {tuple(r) for r in results[1].tables[CLEAN_TABLE].reports["check_not_null"].select("null_count").collect()}
    assert nulls == (0,)


def test_stage_counts_match_the_tables(src):
    want = {stage: pipeline.from_feed(src, name).count() for stage, name in (
        ("clean", CLEAN_TABLE), ("monthly", "2_monthly_aggregated"), ("yearly", "2_yearly_aggregated"), ("peak", "datamart_5_peak"))}
    got = dict(_rows(pipeline.stage_counts(src)))
    assert got.pop("raw") == pipeline.ingest_by_prefix(src.feed, src.countries).count()
    assert got == want


def test_raw_zone_is_cut_into_files(spark, src, scratch):
    zone = os.path.join(scratch, "raw")
    n = storage.write_raw_zone(src.feed.coalesce(1), zone, rows_per_file=3)
    assert len(_parts(zone)) == -(-n // 3)
    back = storage.read_raw_zone(spark, zone)
    assert not compare_frames(_rows(back), feed_rows(), back.columns)
    inferred = storage.read_csv_inferred(spark, zone)
    assert inferred.columns == FEED_SCHEMA.fieldNames() and dict(inferred.dtypes)["new_confirmed"] in ("int", "bigint")
