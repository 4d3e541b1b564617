"""When the growth of cases changed: each location's weekly series, cut into
stretches of steady growth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..config import DATE, KEY
from ..functions import valid_date
from ..functions.shipping import pickle_package_by_value
from ..sources.feed import ingest_by_prefix
from .cleaning import deduplicate
from .reporting import FIRST_DAY, LAST_DAY

#: Least weeks of a segment.
LEAST_WEEKS = 4
#: What one more segment must take off the squared distances.
PENALTY = 4.0


def weekly_cases(feed: DataFrame, countries: DataFrame, locations: DataFrame,
                 first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Cases per listed location of any level and week starting Monday; weeks
    without rows are left out. ``week`` numbers the calendar's weeks."""
    listed = ingest_by_prefix(feed, countries).join(locations.select(KEY).distinct(), KEY, "left_semi")
    dated = listed.withColumn(DATE, valid_date(DATE)).where(
        F.col(DATE).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    week = F.floor(F.datediff(DATE, F.lit("1970-01-05").cast("date")) / 7).cast("int")
    daily = deduplicate(dated.select(DATE, KEY, "new_confirmed"), measures=["new_confirmed"])
    return daily.groupBy(KEY, week.alias("week")).agg(
        F.sum(F.coalesce("new_confirmed", F.lit(0))).alias("cases")
    )


def line_errors(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``[i, j]``: squared distances of points ``i`` to ``j - 1`` from their own
    least-squares line, for every ``i < j``."""
    x, y = x - x.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(len(x)), x, y, x * x, x * y, y * y)]
    n, sx, sy, sxx, sxy, syy = (s[None, :] - s[:, None] for s in sums)
    n = np.maximum(n, 1)
    spread, both = sxx - sx * sx / n, sxy - sx * sy / n
    slope = np.divide(both, spread, out=np.zeros_like(both), where=spread > 1e-9)
    return np.maximum(syy - sy * sy / n - slope * both, 0)


def best_segments(x: np.ndarray, y: np.ndarray, least: int = LEAST_WEEKS, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """First and last place (exclusive) of the segments whose squared distances
    plus ``penalty`` per segment are smallest, each of at least ``least`` points;
    a series too short for two is one segment."""
    n = len(x)
    if n < 2 * least:
        return [(0, n)]
    errors = line_errors(x, y)
    total, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    total[0] = 0
    for end in range(least, n + 1):
        options = total[: end - least + 1] + errors[: end - least + 1, end]
        start[end] = options.argmin()
        total[end] = options[start[end]] + penalty
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return list(zip(cuts[:0:-1], cuts[-2::-1]))


SEGMENTS = T.StructType([
    T.StructField(KEY, T.StringType()),
    *[T.StructField(name, T.IntegerType()) for name in ("segment", "first", "last", "weeks")],
    T.StructField("slope", T.DoubleType()),
])


def _segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each location's ``weeks`` and ``cases``.

    A batch's numbers stay in Arrow's own arrays, of which each location takes
    its slice, so memory doesn't grow with the number of locations.
    """
    schema = to_arrow_schema(SEGMENTS)
    for batch in batches:
        keys, series = batch.columns
        ends = series.offsets.to_numpy()
        points = series.values
        weeks, cases = (points.field(name).to_numpy(zero_copy_only=False) for name in ("week", "cases"))
        place, rows = [], []
        for k, (begin, end) in enumerate(zip(ends[:-1], ends[1:])):
            x = weeks[begin:end].astype(float)
            y = np.log1p(np.maximum(cases[begin:end], 0))
            for number, (i, j) in enumerate(best_segments(x, y), 1):
                slope = float(np.polyfit(x[i:j] - x[i], y[i:j], 1)[0]) if j - i > 1 else None
                place.append(k)
                rows.append((number, int(x[i]), int(x[j - 1]), j - i, slope))
        columns = zip(*rows) if rows else [[]] * 5
        found = [keys.take(pa.array(place, pa.int64())), *columns]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(found, schema)], schema=schema)


def trend_breaks(feed: DataFrame, countries: DataFrame, locations: DataFrame) -> DataFrame:
    """A row per location and segment of steady growth, numbered in time order,
    with the growth per week on the segment's own line through the logarithms
    of its cases (negative sums count as 0); NULL for a segment of one week.

    A location's weeks, at most 157 in the period, are one array, so the
    segments of many locations are found in one Arrow batch.
    """
    pickle_package_by_value()
    series = weekly_cases(feed, countries, locations).groupBy(KEY).agg(
        F.sort_array(F.collect_list(F.struct("week", "cases"))).alias("weeks")
    )
    monday = lambda week: F.date_add(F.lit("1970-01-05").cast("date"), F.col(week) * 7)
    return series.mapInArrow(_segments_of, SEGMENTS).select(
        KEY, "segment", monday("first").alias("start_week"), monday("last").alias("end_week"),
        "weeks", F.round((F.exp("slope") - 1) * 100, 3).alias("weekly_growth_pct"),
    )
