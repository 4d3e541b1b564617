"""Repair of rejected rows, likely meanings of unknown keys, schema checks of
deliveries and the lag of deaths, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dailypanel.config import FEED_SCHEMA, LOCATION_SCHEMA, MEASURES
from dailypanel.operators.fatality_lag import fatality_lag
from dailypanel.operators.repair import orphan_location_matches, rejected_row_repair, repaired_date
from dailypanel.plans import jobs
from dailypanel.sources import storage
from dailypanel.sources.schema_check import check_schema

DATES = {
    "2021-03-04": "2021-03-04", " 2021-03-04 ": "2021-03-04", "2021-3-4": "2021-03-04", "2021/03/04": "2021-03-04",
    "04-03-2021": "2021-03-04", "4/3/2021": "2021-03-04", "20210304": "2021-03-04", "2021-03-04T00:00:00": "2021-03-04",
    "20210304T23:59:59 ": "2021-03-04", "2020-02-29": "2020-02-29", "2021-02-29": None, "31-04-2021": None, "2021-13-01": None,
    "20210230": None, "2021-03/04": None, "2021.03.04": None, "21-03-04": None, "2021-03-04 00:00:00": None, "": None,
    "2021-03-04T0:00:00": None, "\t2021-03-04": None, "2021-003-04": None, "2021304": None, None: None,
}


def test_each_way_to_write_a_date(spark):
    frame = spark.createDataFrame([(d,) for d in DATES], "given string")
    got = {r.given: r.day and r.day.isoformat() for r in frame.select("given", repaired_date(F.col("given")).alias("day")).collect()}
    assert got == DATES


def feed(spark, rows):
    return spark.createDataFrame([(d, k, n) + (None,) * (len(MEASURES) - 1) for n, (d, k) in enumerate(rows)], FEED_SCHEMA)


def index(spark, keys):
    return spark.createDataFrame([(k, k[:2], None, None, 0, None) for k in keys], LOCATION_SCHEMA)


def test_only_rejected_rows_are_repaired(spark):
    countries = spark.createDataFrame([("VN", "Việt Nam", True), ("ZZ", "Z", False)], "country_code string, country_name string, in_region boolean")
    locations = index(spark, ["VN", "VN_1", "vn_2", "VN_3_", "ZZ"])
    rows = [
        ("2021-01-01", "VN"), ("2021-1-1", "VN"), ("2021-1-1", "VN"), ("2021-01-01", " vn_1_ "), ("20210101", "vn_1__"),
        ("2021-01-01", "VN_3_"), ("2021-01-01", "vn_2"), ("2021-1-1", "vn_2"), ("2021-1-1", "ZZ"), ("2021-01-01", "VN_9"),
        ("2021-02-30", "vn"), (None, "vn"), ("2021-01-01", None), ("2021-1-1", "VN_3_"), ("2021-01-01", ""),
    ]
    got = rejected_row_repair(feed(spark, rows), countries, locations).collect()
    assert {r.new_confirmed: (r.location_key, r.given_date, r.given_key) for r in got} == {
        1: ("VN", "2021-1-1", "VN"), 2: ("VN", "2021-1-1", "VN"), 3: ("VN_1", "2021-01-01", " vn_1_ "),
        4: ("VN_1", "20210101", "vn_1__"), 13: ("VN_3_", "2021-1-1", "VN_3_"),
    }
    assert {r.date for r in got} == {dt.date(2021, 1, 1)}


def test_rows_stay_in_place_for_repair(spark, sf0001):
    plan = jobs.rejected_row_repair(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [given_key" not in plan and "BroadcastHashJoin [given_key" in plan


def test_unknown_keys_get_the_closest_listed_ones(spark):
    locations = index(spark, ["VN_44_704", "VN_44_705", "VN_4", "ÿé", "TH_1"])
    rows = [("d", k) for k in ("VN_44_70", "VN_44_70", "VN_44_706", "VN_47_04", "éé", "TH_1", "x" * 500, "", None, "TH1 ")]
    got = orphan_location_matches(feed(spark, rows), locations).collect()
    want = {
        ("VN_44_70", "VN_44_704", 1, 2, 2), ("VN_44_70", "VN_44_705", 1, 2, 2), ("VN_44_706", "VN_44_704", 1, 1, 2),
        ("VN_44_706", "VN_44_705", 1, 1, 2), ("VN_47_04", "VN_44_704", 2, 1, 1), ("éé", "ÿé", 1, 1, 1),
        ("x" * 500, None, None, 1, 0), ("", "ÿé", 2, 1, 1), ("TH1 ", "TH_1", 2, 1, 1),
    }
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert [r.candidates for r in orphan_location_matches(feed(spark, [("d", "A")]), locations.limit(0)).collect()] == [0]


def test_shortened_keys_are_not_broadcast(spark):
    found = orphan_location_matches(feed(spark, [("d", "VN_2")]), index(spark, ["VN_1"]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_hash" in plan and "BroadcastHashJoin [_hash" not in plan


def test_delivered_columns_are_checked(spark, scratch):
    rows = [
        ("2021-01-01", "VN", "5", "1", None, "9223372036854775807", "1.0", " 7", ""),
        ("2021-02-30", "", "-5", "x", None, "9223372036854775808", "2", "8", ""),
        (None, "VN_1", "", None, None, "1", "-3.25", "9", None),
    ]
    names = ["date", "location_key", *MEASURES[:6], "Date"]
    frame = spark.createDataFrame(rows, ", ".join(f"c{k} string" for k in range(9))).toDF(*names[:8], "a.b")
    frame.write.options(**storage.CSV_WRITE).csv(f"{scratch}/delivery")
    found = check_schema(storage.read_csv_text(spark, f"{scratch}/delivery").toDF(*names[:8], "Date"))
    assert {tuple(r) for r in found.columns.collect()} == {
        ("date", "date", "string", 1, "bad_values"), ("location_key", "string", "string", 0, "ok"),
        (MEASURES[0], "bigint", "bigint", 0, "ok"), (MEASURES[1], "bigint", "string", 1, "bad_values"),
        (MEASURES[2], "bigint", "string", 0, "ok"), (MEASURES[3], "bigint", "double", 1, "bad_values"),
        (MEASURES[4], "bigint", "double", 2, "bad_values"), (MEASURES[5], "bigint", "string", 1, "bad_values"),
        (MEASURES[6], "bigint", None, None, "missing"), (MEASURES[7], "bigint", None, None, "missing"),
        ("Date", None, "string", None, "extra"),
    }
    bad = found.bad_rows.collect()
    assert sorted(str(r[0]) for r in bad) == ["2021-01-01", "2021-02-30", "None"]
    assert " 7" in {r[MEASURES[5]] for r in bad} and found.bad_rows.columns == names


def test_deaths_trail_cases(spark):
    monday = dt.date(2021, 1, 4)
    week = lambda n: monday + dt.timedelta(days=7 * n)
    cases = [5, 9, 40, 100, 70, 30, 80, 200, 90, 20, 10, 5, 8, 60, 20, 3]
    rows = [("AA", "A", week(n), c, cases[n - 3] // 5 * (n > 2)) for n, c in enumerate(cases)]
    rows += [("BB", "B", week(n), 7, n) for n in range(20)]  # constant cases
    rows += [("CC", "C", week(n), n, n) for n in range(9)]  # too few pairs
    rows += [("DD", "D", week(n), (n % 3) * 10, n % 3) for n in range(0, 40, 2)]  # silent weeks, ties between lags
    rows += [("DD", "D", dt.date(2202, 1, 1), 10**6, 0)]
    clean = spark.createDataFrame(rows, "location_key string, country_name string, date date, new_confirmed long, new_deceased long")
    got = {r.location_key: r for r in fatality_lag(clean).collect()}
    assert got["AA"].lag_weeks == 3 and got["AA"].correlation == pytest.approx(1, abs=0.01)
    assert got["AA"].lagged_cfr_pct == pytest.approx(sum(c // 5 for c in cases[:13]) / sum(cases[:13]) * 100)
    assert got["DD"].lag_weeks == 0 and got["DD"].correlation == pytest.approx(1)
    assert all(tuple(got[k])[2:] == (None, None, None) for k in ("BB", "CC"))
