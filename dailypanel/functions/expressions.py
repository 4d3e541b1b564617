"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python while a job runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_date(text: Column | str) -> Column:
    """The day named by ``text`` when it is exactly ``yyyy-MM-dd`` and a real
    calendar day, else NULL.

    Other orders, missing zero padding, time suffixes, surrounding spaces and
    impossible days such as ``2021-02-30`` all give NULL; the parser is strict.
    """
    text = F.col(text) if isinstance(text, str) else text
    exact = (F.length(text) == 10) & text.rlike(ISO_DAY)
    return F.when(exact, text.try_cast("date"))  # several times faster than a parser with a pattern


def key_parts(key: Column | str) -> Column:
    """Number of ``_``-separated parts of a location key; empty parts count."""
    key = F.col(key) if isinstance(key, str) else key
    return F.size(F.split(key, "_", -1))


def is_country_key(key: Column | str = "location_key") -> Column:
    """Country level: the key has exactly two characters."""
    key = F.col(key) if isinstance(key, str) else key
    return F.length(key) == 2


def is_province_key(key: Column | str = "location_key") -> Column:
    return key_parts(key) == 2


def is_district_key(key: Column | str = "location_key") -> Column:
    return key_parts(key) == 3


def country_prefix(key: Column | str = "location_key") -> Column:
    """First two characters of a key: the country code of a well-formed key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(key, 1, 2)


def rate_pct(num: Column | str, den: Column | str, places: int = 3) -> Column:
    """``num / den * 100`` rounded half-up, 0.0 unless ``den`` is positive.

    The division and the scaling run in doubles in that order, and the
    rounding acts on the decimal text of the double, as Spark's ``round`` does.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den > 0, F.round(num / den * 100, places)).otherwise(F.lit(0.0))


def unguarded_rate_pct(num: Column | str, den: Column | str, places: int = 3) -> Column:
    """``num / den * 100`` rounded half-up; NULL when ``den`` is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.round(F.try_divide(num, den) * 100, places)


def exact_mean(values: Column | str, places: int) -> Column:
    """Plain mean of values that already carry ``places`` decimals, computed in
    decimal arithmetic and rounded half-up to ``places``; a double.

    Summing doubles depends on the order rows arrive in; summing the decimal
    values does not, so the result is the same on any partitioning.
    """
    values = F.col(values) if isinstance(values, str) else values
    as_decimal = values.cast(f"decimal(30,{places})")
    return F.round(F.sum(as_decimal) / F.count(as_decimal), places).cast("double")


def exact_avg(values: Column | str) -> Column:
    """Mean of integers: an exact decimal sum, converted once and divided in
    doubles, so the result does not depend on the order rows are summed in."""
    values = F.col(values) if isinstance(values, str) else values
    return F.sum(values.cast("decimal(38,0)")).cast("double") / F.count(values)


def band(value: Column | str, bands: Sequence[tuple[float, str]], default: str,
         inclusive: bool = True) -> Column:
    """Label of the first band whose lower bound ``value`` reaches.

    ``bands`` lists ``(lower bound, label)`` from the highest bound down;
    ``inclusive`` chooses ``>=`` or ``>``. Values below every bound, and
    NULL, get ``default``.
    """
    value = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in bands:
        test = value >= bound if inclusive else value > bound
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def best_row(measures: Sequence[str]) -> Column:
    """Aggregate choosing, among rows of a group, the one that comes first when
    ordered by ``measures`` each descending with NULLs last.

    Spark orders structs field by field with NULL lowest, so the maximum of
    the struct is exactly that row. Being an ordinary aggregate it is
    combined map-side before the shuffle, so a key that is re-sent
    thousands of times ships one row per map task, not every copy.
    """
    return F.max(F.struct(*[F.col(m) for m in measures]))
