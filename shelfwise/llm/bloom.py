"""A blocked Bloom filter as a small table: which keys may be in a large set.

Each key sets a few bits of one 64-bit block. The table has one row per block
and a fixed greatest size, so it can always be broadcast. A set too large for
it only lets more keys through; an exact join must follow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
BITS_SET = 4
# 2^19 blocks are 8 MB of rows.
MAX_BLOCKS = 1 << 19


class Bloom(NamedTuple):
    rows: DataFrame
    blocks: int


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("bloom_block")


def _mask(key: str) -> Column:
    """The bits that a key sets in its block."""
    one = f"shiftleft(1L, cast(shiftright(xxhash64(`{key}`, 1), {{0}}) & 63 as int))"
    return F.expr(" | ".join(one.format(12 * i) for i in range(BITS_SET))).alias("bloom_mask")


def build(keys: DataFrame, key: str) -> Bloom:
    """The filter of a column without nulls; counts its rows first."""
    wanted = max(1, keys.count() * BITS_PER_KEY // 64)
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    rows = keys.select(_block(key, blocks), _mask(key)).groupBy("bloom_block").agg(
        F.bit_or("bloom_mask").alias("bloom_bits"))
    return Bloom(rows, blocks)


def probe(df: DataFrame, key: str, bloom: Bloom) -> DataFrame:
    """``df`` with ``maybe``: false where the key is surely not in the set."""
    found = df.withColumns({"bloom_block": _block(key, bloom.blocks), "bloom_mask": _mask(key)}).join(
        F.broadcast(bloom.rows), "bloom_block", "left")
    hit = F.col("bloom_bits").bitwiseAND(F.col("bloom_mask")) == F.col("bloom_mask")
    return found.withColumn("maybe", F.coalesce(hit, F.lit(False))).drop("bloom_block", "bloom_mask", "bloom_bits")
