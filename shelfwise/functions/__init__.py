"""Scalar column functions: lenient numbers, money rounding and flag spellings."""

from shelfwise.functions.flags import (
    format_code,
    is_discontinued,
    is_legacy_kvi,
    is_loyalty,
    is_perishable,
)
from shelfwise.functions.numbers import (
    cents,
    clip,
    is_bad_number,
    nan_to_null,
    num,
    num_or,
    or_default,
    round_half_even_2,
)

__all__ = [
    "cents", "clip", "format_code", "is_bad_number", "is_discontinued",
    "is_legacy_kvi", "is_loyalty", "is_perishable", "nan_to_null", "num",
    "num_or", "or_default", "round_half_even_2",
]
