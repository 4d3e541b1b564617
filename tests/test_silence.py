"""Silence alerts from a stream: late and repeated reports, and restarts."""

from __future__ import annotations

import datetime as dt

from dailypanel.streaming import silence
from dailypanel.streaming.feed_streams import feed_stream
from dailypanel.streaming.silence import current_silences, start_silence_alerts

from .builders import START, country_frame, day, feed_frame
from .test_trend_breaks import location_frame


def test_each_silence_is_alerted_once(spark, scratch):
    # Made-up deliveries, each read by a run of its own.
    deliveries = [
        [("AA", 0), ("AA", 1), ("BB", 0), ("ZZ", 300), ("AA_09", 5)],  # ZZ is out of scope, AA_09 not listed
        [("BB", 28)],  # AA is silent for 27 days, BB was for 27
        [("BB", 29)],  # AA reaches 28
        [("BB", 60), ("BB", 60), ("AA", 61)],  # BB was silent for 30 days; AA's silence ends
        [("BB", 45), ("AA", 0), ("BB", 0)],  # a late report splits BB's silence into two short ones
        [("BB", 100)],  # AA and BB again
    ]
    alerts = []
    for n, delivery in enumerate(deliveries):
        rows = [(day(d).isoformat(), key, *[None] * 8) for key, d in delivery] + [("2021-02-30", "AA", *[None] * 8)]
        feed_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        query = start_silence_alerts(
            feed_stream(spark, f"{scratch}/feed"), country_frame(spark), location_frame(spark, ["AA", "BB", "ZZ"]),
            f"{scratch}/tables", f"{scratch}/checkpoint",
        )
        query.awaitTermination()
        log = spark.read.parquet(f"{scratch}/tables/alerts").where(f"batch = {n}")
        alerts.append(sorted((r["location_key"], (r["last_report"] - START).days) for r in log.collect()))
    assert alerts == [[], [], [("AA", 1)], [("BB", 29)], [], [("AA", 61), ("BB", 60)]]
    found = sorted(
        (r["location_key"], (r["last_report"] - START).days, r["next_report"], r["silent_days"])
        for r in current_silences(spark, f"{scratch}/tables").collect()
    )
    assert found == [("AA", 1, START + dt.timedelta(61), 59), ("AA", 61, None, 39), ("BB", 60, START + dt.timedelta(100), 39)]


def test_only_keys_and_days_are_scanned(spark, scratch, monkeypatch):
    columns, report_days = [], silence.report_days
    monkeypatch.setattr(silence, "report_days", lambda batch, *rest: columns.append(batch.columns) or report_days(batch, *rest))
    feed_frame(spark, [(day(0).isoformat(), "AA", *[None] * 8)]).write.parquet(f"{scratch}/feed")
    start_silence_alerts(
        feed_stream(spark, f"{scratch}/feed"), country_frame(spark), location_frame(spark, ["AA"]),
        f"{scratch}/tables", f"{scratch}/checkpoint",
    ).awaitTermination()
    assert columns == [["location_key", "date"]]
