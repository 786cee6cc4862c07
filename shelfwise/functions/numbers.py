"""Column expressions for reading exported numbers and rounding money.

Everything here builds a Spark ``Column`` from built-in functions, so it runs
inside whole-stage code generation with no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the stock export writes it: optional sign, digits with an
# optional point (or a point and digits), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# 2**27 + 1, the splitting constant of Dekker's exact product.
_SPLIT = 134217729.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c: str | Column) -> Column:
    """Text read as a decimal number; null, empty, ``NaN`` and junk become null.

    Surrounding spaces are ignored. Only plain decimal text is accepted, so
    ``1,234.50``, ``NA`` or ``#N/A`` are missing rather than an error, as is
    a number too large for a double (``1e999``).
    """
    t = F.trim(_col(c).cast("string"))
    value = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def num_or(c: str | Column, default: float) -> Column:
    """``num`` with a default for missing values."""
    return F.coalesce(num(c), F.lit(float(default)))


def or_default(c: str | Column, default: float) -> Column:
    """A typed double column with nulls replaced by ``default``."""
    return F.coalesce(_col(c), F.lit(float(default)))


def nan_to_null(c: str | Column) -> Column:
    """Double column with ``NaN`` turned into SQL null."""
    x = _col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def is_bad_number(c: str | Column) -> Column:
    """True when text is present and non-blank, yet ``num`` finds no number in it."""
    t = F.trim(_col(c).cast("string"))
    return t.isNotNull() & (t != "") & num(t).isNull()


def round_half_even_2(x: str | Column) -> Column:
    """Round to two decimals as ``rint(x * 100) / 100``: ties to even on the scaled product.

    This is the rounding used for KVI scores.
    """
    return F.rint(_col(x) * 100.0) / 100.0


def cents(x: str | Column) -> Column:
    """Round a double to the nearest cent judged on its exact binary value.

    ``x * 100`` is rounded once in floating point, so a product that lands on
    exactly ``k + 0.5`` may hide a true value just above or below it. Dekker's
    exact product recovers the rounding error ``e`` of ``x * 100``; on an
    apparent tie its sign decides the direction, and a true tie (``e == 0``)
    goes to the even cent. Results equal Python's ``round(x, 2)``.
    """
    x = _col(x)
    y = x * 100.0
    t = x * _SPLIT
    hi = t - (t - x)
    err = (hi * 100.0 - y) + (x - hi) * 100.0
    fl = F.floor(y).cast("double")
    tie = (y - fl) == 0.5
    r = (
        F.when(tie & (err > 0), fl + 1.0)
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(y))
    )
    return r / 100.0


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """Clamp a double column into ``[lo, hi]``."""
    return F.least(F.greatest(_col(x), F.lit(float(lo))), F.lit(float(hi)))


# DuckDB spellings of the same expressions, used by reference SQL that states
# what a query returns. Literals carry ``e0`` so DuckDB treats them as doubles.
SQL_DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_num(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '{SQL_DECIMAL_TEXT}') "
        f"THEN CAST(trim({c}) AS DOUBLE) END)"
    )


def sql_num_or(c: str, default: float) -> str:
    return f"coalesce({sql_num(c)}, {float(default)!r}e0)".replace(".0e0", "e0")


def sql_bad(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND trim({c}) <> '' AND "
        f"NOT regexp_full_match(trim({c}), '{SQL_DECIMAL_TEXT}'))"
    )


def sql_cents(x: str) -> str:
    """Cent rounding in DuckDB; ``x`` must be a column name, not an expression."""
    y = f"({x} * 100e0)"
    t = f"({x} * 134217729e0)"
    hi = f"({t} - ({t} - {x}))"
    err = f"(({hi} * 100e0 - {y}) + ({x} - {hi}) * 100e0)"
    fl = f"floor({y})"
    return (
        f"((CASE WHEN {y} - {fl} = 0.5e0 AND {err} > 0 THEN {fl} + 1e0 "
        f"WHEN {y} - {fl} = 0.5e0 AND {err} < 0 THEN {fl} "
        f"ELSE round_even({y}, 0) END) / 100e0)"
    )
