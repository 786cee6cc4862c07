"""Column expressions that turn the feeds' text flags into booleans and codes.

The feeds send the same flag in several spellings; each function states
exactly which spellings count, so a mismatch is a deliberate choice rather
than an accident of casing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "perishable" after trimming spaces.
PERISHABLE_TRUE = ["1", "Y", "True", "true", "TRUE"]
# Lower-cased provision statuses that mean the item is being discontinued (not trimmed).
DISCONTINUED = ["discontinue", "discontinued"]
# Store formats and their clustering codes; anything else, including null, is 1.
FORMAT_CODES = {"HYPERMARKET": 0, "SUPERMARKET": 1, "MINI SUPERMARKET": 2}
FORMAT_CODE_OTHER = 1
# The loyalty-card value of cc_flag, compared exactly.
LOYALTY_FLAG = "cc"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_perishable(c: str | Column) -> Column:
    """Trimmed flag is one of the accepted spellings; null is false."""
    return F.coalesce(F.trim(_col(c)).isin(PERISHABLE_TRUE), F.lit(False))


def is_discontinued(c: str | Column) -> Column:
    """Lower-cased status is ``discontinue`` or ``discontinued``; spaces are not trimmed."""
    return F.coalesce(F.lower(_col(c)).isin(DISCONTINUED), F.lit(False))


def is_legacy_kvi(c: str | Column) -> Column:
    """Legacy list flag: upper-cased text equals ``Y`` exactly (`` Y`` and null are false)."""
    return F.coalesce(F.upper(_col(c)) == "Y", F.lit(False))


def is_loyalty(c: str | Column) -> Column:
    """``cc_flag`` is exactly ``cc``; case, spaces and null do not match."""
    return F.coalesce(_col(c) == LOYALTY_FLAG, F.lit(False))


def format_code(c: str | Column) -> Column:
    """Clustering code of a store format; case and spaces matter."""
    c = _col(c)
    expr = None
    for name, code in FORMAT_CODES.items():
        expr = (F.when(c == name, F.lit(code)) if expr is None
                else expr.when(c == name, F.lit(code)))
    return expr.otherwise(F.lit(FORMAT_CODE_OTHER)).cast("int")


def to_int(b: Column) -> Column:
    """Boolean as 0/1 integer."""
    return b.cast("int")
