"""Comparison of a delivered CSV feed with the declared schema.

A delivery is read as text, so nothing is lost or cast on the way: the check
says which columns are missing, new or written in another type, and returns
the rows that would not load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import FEED_SCHEMA
from ..functions import valid_date

#: Declared types of a delivery: the feed's own, with real dates.
DELIVERY_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType) for f in FEED_SCHEMA.fields]
)
#: Types that can be told from texts, narrowest first; every text is a string.
TYPES = ("bigint", "double", "date", "string")


def fits(text: Column, type_name: str) -> Column:
    """Whether a text is written as a value of the type, without white space,
    exponents or a leading ``+``."""
    if type_name == "bigint":
        return text.rlike(r"^-?[0-9]+\z") & text.try_cast("bigint").isNotNull()
    if type_name == "double":
        return text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    if type_name == "date":
        return valid_date(text).isNotNull()
    if type_name == "string":
        return F.lit(True)
    raise ValueError(f"type {type_name} can't be told from text")


@dataclass(frozen=True)
class SchemaCheck:
    """``columns`` has a row per declared or delivered column, ``bad_rows`` the
    delivered rows with a value that doesn't fit, their texts unchanged."""

    columns: DataFrame
    bad_rows: DataFrame


def check_schema(delivery: DataFrame, declared: T.StructType = DELIVERY_SCHEMA) -> SchemaCheck:
    """Compare a delivery, all of whose columns are texts, with a schema.

    Names are matched exactly; NULL and empty texts are no values. A column's
    ``inferred_type`` is the first of ``TYPES`` that all of its values fit,
    ``string`` if it has none. ``bad_values`` counts the values that don't fit
    the declared type. ``status`` is ``missing``, ``extra``, ``bad_values`` or
    ``ok``. All columns are checked in one pass over the delivery.
    """
    types = {f.name: f.dataType.simpleString() for f in declared.fields}
    # Delivered names may differ in case only or hold dots, so columns are told apart by position.
    texts = delivery.toDF(*[f"c{k}" for k in range(len(delivery.columns))])
    value = {name: F.when(F.col(f"c{k}") != "", F.col(f"c{k}")) for k, name in enumerate(delivery.columns)}
    misfits = lambda name, kind: F.count_if(value[name].isNotNull() & ~fits(value[name], kind))
    counts = {(name, kind): f"n{k}_{kind}" for k, name in enumerate(value) for kind in TYPES[:-1]}
    checked = texts.agg(
        *[misfits(name, kind).alias(column) for (name, kind), column in counts.items()],
        *[F.count(v).alias(f"v{k}") for k, v in enumerate(value.values())],
    )

    def row(name: str) -> Column:
        inferred, bad = F.lit(None).cast("string"), F.lit(None).cast("long")
        if name in value:
            inferred = F.when(F.col(f"v{list(value).index(name)}") == 0, "string")
            for kind in TYPES[:-1]:
                inferred = inferred.when(F.col(counts[name, kind]) == 0, kind)
            inferred = inferred.otherwise("string")
            if name in types:
                bad = F.col(counts[name, types[name]]) if types[name] != "string" else F.lit(0).cast("long")
        status = "missing" if name not in value else "extra" if name not in types else None
        return F.struct(
            F.lit(name).alias("column_name"), F.lit(types.get(name)).cast("string").alias("declared_type"),
            inferred.alias("inferred_type"), bad.alias("bad_values"),
            (F.lit(status) if status else F.when(bad > 0, "bad_values").otherwise("ok")).alias("status"),
        )

    names = [*types, *(name for name in value if name not in types)]
    columns = checked.select(F.inline(F.array(*[row(name) for name in names])))
    bad = F.lit(False)
    for name in value:
        if name in types:
            bad = bad | (value[name].isNotNull() & ~fits(value[name], types[name]))
    return SchemaCheck(columns, texts.where(bad).toDF(*delivery.columns))
