"""Small hand-built inputs for the operator tests.

Every series here is made up for the tests: a few keys with gaps, negative
corrections, falling running totals, single days and a silent stretch.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dailypanel.config import COUNTRY_SCHEMA, FEED_SCHEMA

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("location_key", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("new_confirmed", T.LongType()),
        T.StructField("cumulative_confirmed", T.LongType()),
    ]
)

START = dt.date(2021, 1, 4)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def _series(key: str, name: str, cases_by_day: dict[int, int], cumulative: dict[int, int] | None = None):
    rows, total = [], 0
    for n in sorted(cases_by_day):
        total += cases_by_day[n]
        cum = cumulative[n] if cumulative and n in cumulative else total
        rows.append((key, name, day(n), cases_by_day[n], cum))
    return rows


def clean_rows() -> list[tuple]:
    """Made-up clean country-by-day rows of four keys."""
    rows = []
    # AA: smooth rise and fall over 120 days, a backlog dump on day 60,
    # a negative correction on day 70, a 5-day silence before day 90.
    aa = {}
    for n in range(120):
        if 85 <= n < 90:
            continue
        base = 1000 - abs(n - 50) * 18
        aa[n] = max(base, 3)
    aa[60] = 40000
    aa[70] = -250
    aa[90] = 2500
    rows += _series("AA", "Alpha", aa, cumulative={40: 1, 41: 2})
    # BB: two separate waves with a long quiet stretch between them.
    bb = {}
    for n in range(200):
        if n < 30:
            bb[n] = 200 + n * 20
        elif n < 60:
            bb[n] = 800 - (n - 30) * 25
        elif n < 140:
            bb[n] = 1
        elif n < 170:
            bb[n] = 50 + (n - 140) * 40
        else:
            bb[n] = max(1250 - (n - 170) * 40, 0)
    rows += _series("BB", "Beta", bb)
    # CC: a single reported day.
    rows += _series("CC", "Gamma", {10: 7})
    # DD: only zeros, and a running total that goes down.
    rows += _series("DD", "Delta", {n: 0 for n in range(0, 40, 3)}, cumulative={9: 5, 12: 4, 15: 4})
    return rows


def clean_frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else clean_rows(), CLEAN_SCHEMA)


def half_up(x: float, places: int) -> float:
    """Round a double half-up on its shortest decimal text, as Spark's
    ``round`` does."""
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_UP))


def by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    out: dict[str, list[tuple]] = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    for k in out:
        out[k].sort(key=lambda r: r[2])
    return out


COUNTRY_ROWS = [("AA", "Alpha", True), ("BB", "Beta", True), ("ZZ", "Zeta", False)]


def feed_rows(seed: int = 11, days: int = 75) -> list[tuple]:
    """Made-up raw feed rows: two in-scope countries, an out-of-scope one,
    province keys, re-sent days with revised or missing counts, NULL keys,
    malformed and impossible dates."""
    rnd = random.Random(seed)
    rows = []
    for key in ("AA", "BB", "ZZ", "AA_01", "BB_02_3"):
        cum = 0
        for n in range(days):
            if rnd.random() < 0.08:
                continue
            new = rnd.randint(-5, 4000)
            cum += new
            d = (START + dt.timedelta(days=n)).isoformat()
            measures = [new, rnd.randint(0, 40), None, rnd.randint(0, 9000), cum, cum // 50, None, None]
            rows.append((d, key, *measures))
            if rnd.random() < 0.15:
                revised = list(measures)
                revised[0] = None if rnd.random() < 0.3 else new + rnd.randint(-3, 3)
                rows.append((d, key, *revised))
    rows.append((None, "AA", 1, 1, 1, 1, 1, 1, 1, 1))
    rows.append(("2021-01-10", None, 5, 0, 0, 0, 5, 0, 0, 0))
    rows.append(("2021-02-30", "AA", 9, 0, 0, 0, 9, 0, 0, 0))
    rows.append(("2021/01/12", "BB", 9, 0, 0, 0, 9, 0, 0, 0))
    rows.append(("2021-01-12 ", "BB", 9, 0, 0, 0, 9, 0, 0, 0))
    return rows


def feed_frame(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else feed_rows(), FEED_SCHEMA)


def country_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COUNTRY_ROWS, COUNTRY_SCHEMA)
