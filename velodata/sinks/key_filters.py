"""Bloom filters over the keys of a table's parts, built and probed as DataFrames.

A part's filter is cut into blocks of four 64-bit words. A key's hash picks
one block and two bits in each of its words, so one grouped aggregate builds
the filters, one join probes them, and none is ever held whole. With eight
keys a block on average, a key that a part lacks passes about once in 30,000
times and a key that it holds always passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velodata.functions.joins import join_small

WORDS = 4
KEYS_PER_BLOCK = 8
FILTER_SCHEMA = "blocks bigint, block bigint, " + ", ".join(f"word{n} bigint" for n in range(WORDS))


def blocks_for(keys: int) -> int:
    """Blocks of a filter for so many keys: a power of two, so parts of like size share their block numbers."""
    return 1 << max(0, -(-keys // KEYS_PER_BLOCK) - 1).bit_length()


def _block(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(F.col("blocks") - 1)


def _bits(key: str) -> list[Column]:
    """For each word of its block, the two bits of the key."""
    chosen = f"xxhash64({key}, 'bits')"
    return [F.expr(" | ".join(f"shiftleft(1L, cast(shiftrightunsigned({chosen}, {shift}) & 63 AS int))"
                              for shift in (12 * n, 12 * n + 6))) for n in range(WORDS)]


def build(keys: DataFrame, part: str, key: str) -> DataFrame:
    """The filter blocks of each ``part``; ``keys`` also says in ``blocks`` how many its part has."""
    return (keys.select(part, "blocks", _block(key).alias("block"),
                        *[bits.alias(f"word{n}") for n, bits in enumerate(_bits(key))])
            .groupBy(part, "blocks", "block").agg(*[F.bit_or(f"word{n}").alias(f"word{n}") for n in range(WORDS)]))


def passing(filters: DataFrame, part: str, keys: DataFrame, key: str, sizes: set[int]) -> DataFrame:
    """(part, key) for every part whose filter lets the key pass; ``sizes`` are the block counts in use."""
    probes = (keys.select(key, F.explode(F.array(*[F.lit(n).cast("bigint") for n in sorted(sizes)])).alias("blocks"))
              .select(key, "blocks", _block(key).alias("block")))
    found = join_small(filters, probes, ["blocks", "block"])
    for n, bits in enumerate(_bits(key)):
        found = found.where(F.col(f"word{n}").bitwiseAND(bits) == bits)
    return found.select(part, key)
