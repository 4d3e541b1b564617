"""Feed validation against a brute-force classification of made-up rows:
every row gets the first reason that applies, valid rows are stored
unchanged, the quarantine holds exactly the rejected rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from dailypanel.config import LOCATION_SCHEMA
from dailypanel.operators import validation

from .builders import COUNTRY_ROWS, country_frame, feed_frame, feed_rows
from .compare import compare_frames

KNOWN = ["AA", "BB", "AA_01", "ZZ"]


def _locations(spark):
    return spark.createDataFrame([(k, k[:2], None, None, k.count("_"), k) for k in KNOWN], LOCATION_SCHEMA)


def _reason(row):
    date, key = row[0], row[1]
    codes = {c for c, _, in_region in COUNTRY_ROWS if in_region}
    if key is None:
        return "missing_key"
    if key[:2] not in codes:
        return "out_of_scope"
    if date is None:
        return "missing_date"
    try:
        ok = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date) and dt.date.fromisoformat(date)
    except ValueError:
        ok = False
    if not ok:
        return "bad_date"
    if key not in KNOWN:
        return "unknown_location"
    return "valid"


def test_classification_and_quarantine(spark, scratch):
    rows = feed_rows()
    feed, countries, locations = feed_frame(spark), country_frame(spark), _locations(spark)
    path = os.path.join(scratch, "validated")
    unknown = validation.orphan_locations(feed, countries, locations)
    counts = validation.store_classified(validation.classify_feed(feed, countries, unknown), path)
    stored = validation.read_classified(spark, path)

    want = [(*r, _reason(r)) for r in rows]
    in_scope = [w for w in want if w[-1] != "out_of_scope"]
    assert not compare_frames([tuple(r) for r in stored.collect()], in_scope, stored.columns)

    valid = [tuple(r) for r in validation.valid_rows(stored).collect()]
    assert not compare_frames(valid, [r for r in rows if _reason(r) == "valid"], feed.columns)

    held = [tuple(r) for r in validation.quarantine(stored).collect()]
    rejected = [w for w in want if w[-1] not in ("valid", "out_of_scope")]
    assert not compare_frames(held, rejected, stored.columns)
    assert {w[-1] for w in rejected} == {"missing_key", "missing_date", "bad_date", "unknown_location"}

    assert counts == Counter(w[-1] for w in want)
    assert sum(counts.values()) == len(rows)


def test_rows_are_stored_by_reason_without_sorting(spark, scratch, monkeypatch):
    writers = type(spark.range(0).write)
    during, write = [], writers.parquet

    def parquet(writer, *args, **options):
        during.append(int(spark.conf.get(validation.OPEN_FILES)))
        return write(writer, *args, **options)

    monkeypatch.setattr(writers, "parquet", parquet)
    before = spark.conf.get(validation.OPEN_FILES)
    reasons = ["valid", "bad_date", "valid", "out_of_scope"]
    rows = spark.createDataFrame([(r, n) for n, r in enumerate(reasons)], "reason string, n int")
    assert validation.store_classified(rows, f"{scratch}/feed") == {"bad_date": 1, "out_of_scope": 1, "valid": 2}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/feed").collect()} == {(0, "valid"), (1, "bad_date"), (2, "valid")}
    assert during == [len(validation.REASONS)] and spark.conf.get(validation.OPEN_FILES) == before
