"""Incremental merges and streaming maintenance give exactly the tables a
single batch pass over all delivered rows gives, whatever the delivery
order, with a batch delivered twice, and across a stream restart."""

from __future__ import annotations

import os
import shutil

import pytest

from dailypanel.operators import cleaning, peaks, risk, rollups
from dailypanel.plans import incremental
from dailypanel.sources import storage
from dailypanel.sources.feed import ingest_by_prefix
from dailypanel.streaming import feed_streams

from .builders import country_frame, feed_frame, feed_rows
from .compare import compare_frames


def _same(got, want):
    assert got.columns == want.columns
    problems = compare_frames([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    assert not problems, "\n".join(problems)


def _batches(rows, parts=3):
    return [rows[i::parts] for i in range(parts)]


def test_merge_in_any_order_equals_single_pass(spark, scratch):
    rows = feed_rows()
    countries = country_frame(spark)
    batches = _batches(rows)
    for i in [2, 0, 1, 0]:
        incremental.merge_and_refresh(spark, feed_frame(spark, batches[i]), countries, scratch)
    clean = cleaning.clean_feed(feed_frame(spark, rows), countries)
    monthly = rollups.monthly_rollup(clean)
    _same(incremental.read_clean_table(spark, os.path.join(scratch, "clean")), clean)
    _same(incremental.read_monthly_table(spark, os.path.join(scratch, "monthly")), monthly)
    _same(spark.read.parquet(os.path.join(scratch, "mart_risk")), risk.risk_mart(monthly))
    _same(spark.read.parquet(os.path.join(scratch, "mart_peak")), peaks.peak_month(monthly))
    # Staging holds the last merge only, whatever the number of batches.
    assert sorted(os.listdir(os.path.join(scratch, "_staging"))) == ["clean", "monthly"]


def test_merge_reports_only_changed_months(spark, scratch):
    rows = feed_rows()
    countries = country_frame(spark)
    incremental.merge_and_refresh(spark, feed_frame(spark, rows), countries, scratch, marts=False)
    again = incremental.merge_and_refresh(spark, feed_frame(spark, rows), countries, scratch, marts=False)
    assert again.count() == 0
    # A made-up revision raising one day's count changes exactly its month.
    revision = [("2021-02-03", "AA", 10 ** 9, 0, 0, 0, 10 ** 9, 0, 0, 0)]
    changed = incremental.merge_and_refresh(spark, feed_frame(spark, revision), countries, scratch, marts=False)
    assert [tuple(r) for r in changed.collect()] == [("AA", 2021, 2)]


@pytest.mark.parametrize("stop_at", range(1, 8))
def test_merge_stopped_anywhere_and_run_again(spark, scratch, monkeypatch, stop_at):
    """Stop the second batch at its ``stop_at``-th write (staging, mark or
    replacement), after the old partitions are gone but before the new ones are
    in place; running the batch again gives the single-pass tables and alerts."""
    rows, countries = feed_rows(), country_frame(spark)
    batches = _batches(rows, 2)
    tables = [os.path.join(scratch, t) for t in ("clean", "monthly")]
    staging, alerts = os.path.join(scratch, "_staging"), os.path.join(scratch, "alerts")

    def merge(number):
        incremental.merge_clean_batch(spark, feed_frame(spark, batches[number]), countries, tables[0], staging)
        touched = incremental.touched_groups(spark, staging)
        incremental.refresh_monthly(spark, *tables, staging, touched)
        feed_streams.emit_alerts(spark, tables[1], alerts, number, touched, 50000)

    merge(0)
    writes = []

    def stopping(write, loses_partitions):
        def run(*args):
            writes.append(write)
            if len(writes) == stop_at:
                if loses_partitions:
                    for r in args[0].select("year", "month").distinct().collect():
                        shutil.rmtree(os.path.join(args[1], f"year={r[0]}", f"month={r[1]}"), ignore_errors=True)
                raise RuntimeError("stopped")
            return write(*args)

        return run

    with monkeypatch.context() as patch:
        for name in ("_set_pending", "_replace_partitions"):
            patch.setattr(incremental, name, stopping(getattr(incremental, name), name == "_replace_partitions"))
        if stop_at < 7:
            with pytest.raises(RuntimeError):
                merge(1)
        else:
            merge(1)  # stopped after its last write: everything is there, and runs again
    merge(1)
    clean = cleaning.clean_feed(feed_frame(spark, rows), countries)
    monthly = rollups.monthly_rollup(clean)
    _same(incremental.read_clean_table(spark, tables[0]), clean)
    _same(incremental.read_monthly_table(spark, tables[1]), monthly)
    alerted = feed_streams.read_alerts(spark, scratch).select("country_name", "year", "month")
    final = peaks.alert_months(monthly, 50000).select("country_name", "year", "month")
    assert alerted.count() == alerted.distinct().count() and final.subtract(alerted).count() == 0


def test_merge_reads_its_batch_once(spark, scratch, monkeypatch):
    feed_frame(spark, feed_rows()).write.parquet(f"{scratch}/delivered")
    staged = []
    monkeypatch.setattr(incremental, "_replace_staged", lambda spark, df, *_: staged.append(df) or df.write.parquet(f"{scratch}/staging/clean"))
    incremental.merge_clean_batch(spark, spark.read.parquet(f"{scratch}/delivered"), country_frame(spark),
                                  f"{scratch}/clean", f"{scratch}/staging")
    assert staged[0].inputFiles() and not [f for f in staged[0].inputFiles() if "/delivered/" in f]


def _deliver(spark, rows, source):
    feed_frame(spark, rows).write.mode("append").parquet(source)


def test_clean_stream_survives_restart(spark, scratch):
    rows = feed_rows()
    countries = country_frame(spark)
    batches = _batches(rows)
    source = os.path.join(scratch, "source")
    checkpoint = os.path.join(scratch, "checkpoint")
    _deliver(spark, batches[0], source)
    _deliver(spark, batches[1], source)
    for more in ([], [batches[2], batches[0]]):
        for b in more:
            _deliver(spark, b, source)
        stream = feed_streams.feed_stream(spark, source, files_per_trigger=1)
        feed_streams.start_clean_stream(stream, countries, scratch, checkpoint, alerts=True,
                                        min_cases=50000).awaitTermination()
    clean = cleaning.clean_feed(feed_frame(spark, rows), countries)
    monthly = rollups.monthly_rollup(clean)
    _same(incremental.read_clean_table(spark, os.path.join(scratch, "clean")), clean)
    _same(incremental.read_monthly_table(spark, os.path.join(scratch, "monthly")), monthly)
    _same(feed_streams.final_alert_months(spark, scratch, 50000), peaks.alert_months(monthly, 50000))
    # Every month that qualifies at the end was alerted exactly once.
    alerted = feed_streams.read_alerts(spark, scratch).select("country_name", "year", "month")
    assert alerted.count() == alerted.distinct().count()
    final = peaks.alert_months(monthly, 50000).select("country_name", "year", "month")
    assert final.subtract(alerted).count() == 0


def test_clean_stream_merges_only_country_rows(spark, scratch, monkeypatch):
    seen, merge = set(), incremental.merge_clean_batch

    def recorded(spark, batch, *rest):
        seen.update(r[0] for r in batch.select("location_key").distinct().collect())
        return merge(spark, batch, *rest)

    monkeypatch.setattr(incremental, "merge_clean_batch", recorded)
    countries = country_frame(spark)
    _deliver(spark, feed_rows() + [("2021-01-04", "AA_01", *[1] * 8), ("2021-01-04", None, *[1] * 8)], f"{scratch}/source")
    feed_streams.start_clean_stream(
        feed_streams.feed_stream(spark, f"{scratch}/source"), countries, scratch, f"{scratch}/checkpoint"
    ).awaitTermination()
    assert seen and seen <= {r["country_code"] for r in countries.where("in_region").collect()}


def test_raw_stream_is_exactly_once(spark, scratch):
    rows = feed_rows()
    countries = country_frame(spark)
    batches = _batches(rows)
    source = os.path.join(scratch, "source")
    checkpoint = os.path.join(scratch, "checkpoint")
    zone = os.path.join(scratch, "raw")
    _deliver(spark, batches[0], source)
    for more in ([], batches[1:]):
        for b in more:
            _deliver(spark, b, source)
        stream = feed_streams.feed_stream(spark, source)
        feed_streams.start_raw_ingest(stream, countries, zone, checkpoint).awaitTermination()
    got = storage.read_raw_zone(spark, zone)
    want = ingest_by_prefix(feed_frame(spark, rows), countries)
    _same(got.select(*want.columns), want)
