"""Helpers that spell the library's rules as DuckDB SQL text.

The operators keep a plain-SQL statement of what several queries return,
runnable in DuckDB over the same input tables; the tests compare the Spark
result with it. These helpers keep the shared rules written once.
"""

from __future__ import annotations


def half_up(expr: str, places: int) -> str:
    """Round a double half-up on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def valid_day(text: str) -> str:
    """The day of a ``yyyy-MM-dd`` text naming a real calendar day, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"
    )


def ratio_pct(num: str, den: str, places: int = 3) -> str:
    """``num / den * 100`` in doubles, rounded half-up, 0.0 unless den > 0."""
    return (
        f"CASE WHEN ({den}) > 0 THEN "
        f"{half_up(f'CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100', places)} "
        f"ELSE 0.0 END"
    )


def exact_mean(expr: str, places: int) -> str:
    """Mean of values with ``places`` decimals, exact, rounded half-up."""
    scale = 10**places
    units = f"sum(CAST(CAST({expr} AS DECIMAL(30,{places})) * {scale} AS HUGEINT))"
    n = f"count({expr})"
    return (
        f"CAST(sign({units}) * ((2 * abs({units}) + {n}) // (2 * {n})) AS DOUBLE) / {scale}"
    )


def with_ctes(*parts: str) -> str:
    """``WITH`` clause joining CTE definitions; the last part is the body."""
    *ctes, body = parts
    return "WITH " + ",\n".join(ctes) + "\n" + body
