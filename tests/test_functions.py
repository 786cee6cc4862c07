"""Lenient number parsing, cent rounding and flag spellings."""

from __future__ import annotations

import math
import random

import pytest

from pyspark.sql import functions as F

from shelfwise.functions import (
    cents, format_code, is_bad_number, is_discontinued, is_legacy_kvi, is_loyalty,
    is_perishable, num, round_half_even_2,
)


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_num_reads_decimal_text_and_rejects_junk(spark):
    values = ["12.5", " 3 ", "-0.5", "1e3", ".5", "5.", "+7", "", "NA", "n/a", "#N/A",
              "-", "?", "null", "1,234.50", "NaN", None, "1.5d", "0x10"]
    got = _eval(spark, values, num)
    assert got[:7] == [12.5, 3.0, -0.5, 1000.0, 0.5, 5.0, 7.0]
    assert got[7:] == [None] * 12


def test_bad_number_flags_nan_and_junk_but_not_blank(spark):
    got = _eval(spark, ["NaN", "NA", "", "  ", None, "4", "1,2"], is_bad_number)
    assert got == [True, True, False, False, False, False, True]


CENT_CASES = [2.675, 2.665, 0.125, 46.625, 11.425, 0.005, 1.005, 100.0, 7.15]


def test_cents_matches_python_round_on_known_ties(spark):
    assert _eval(spark, CENT_CASES, cents, "double") == [round(x, 2) for x in CENT_CASES]


def test_cents_matches_python_round_on_products(spark):
    rng = random.Random(7)
    xs = []
    for _ in range(3000):
        p = rng.randint(1, 99999) / 100
        xs.append(p * (1 + rng.randint(0, 100) / 100 * 0.15))
        xs.append(p * (1 - rng.randint(0, 100) / 100 * 0.30))
        xs.append(rng.uniform(0, 1000))
    got = _eval(spark, xs, cents, "double")
    bad = [(x, g, round(x, 2)) for x, g in zip(xs, got) if g != round(x, 2)]
    assert not bad, bad[:5]


def test_score_rounding_is_half_even_on_the_scaled_product(spark):
    xs = [2.675, 2.665, 0.125, 27.245, 50.0]
    got = _eval(spark, xs, round_half_even_2, "double")
    assert got == [float(round(x * 100)) / 100 for x in xs]
    assert not any(math.isnan(g) for g in got)


@pytest.mark.parametrize("fn,values,expected", [
    (is_perishable, ["1", "Y", "True", "true", "TRUE", " Y", "0", "N", "False", "y", None],
     [True, True, True, True, True, True, False, False, False, False, False]),
    (is_discontinued, ["Discontinue", "DISCONTINUED", "discontinued", "Discontinue ",
                       "Current", None],
     [True, True, True, False, False, False]),
    (is_legacy_kvi, ["Y", "y", " Y", "N", None], [True, True, False, False, False]),
    (is_loyalty, ["cc", "CC", "cc ", "non_cc", "", None], [True, False, False, False, False,
                                                          False]),
])
def test_flag_spellings(spark, fn, values, expected):
    assert _eval(spark, values, fn) == expected


def test_format_codes_are_case_and_space_sensitive(spark):
    got = _eval(spark, ["HYPERMARKET", "SUPERMARKET", "MINI SUPERMARKET", "EXPRESS",
                        "Hypermarket ", None], format_code)
    assert got == [0, 1, 2, 1, 1, 1]
