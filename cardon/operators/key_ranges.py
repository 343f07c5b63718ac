"""Finding keys that disappeared from a table, by checksums over ranges of keys.

Only the key column of the two tables is summed up. Whole key lists are compared in the few ranges whose sums differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges read through a filter that the source evaluates itself; more are found by a join.
PUSHED_RANGES = 200


def range_of(key: str, bits: int) -> Column:
    """The range of ``2 ** bits`` neighbouring keys that holds a key."""
    return F.shiftright(key, bits)


def range_sums(rows: DataFrame, key: str, bits: int) -> DataFrame:
    """``_range, _n, _sum``: how many different keys each range holds, and a checksum of them."""
    return (rows.select(key).distinct().groupBy(range_of(key, bits).alias("_range"))
            .agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64(key)).alias("_sum")))


def differing_ranges(held: DataFrame, source: DataFrame, key: str, bits: int) -> DataFrame:
    """``_range`` of every range of ``held`` whose keys aren't the same in ``source``."""
    there = range_sums(source, key, bits).withColumnsRenamed({"_n": "_sn", "_sum": "_ss"})
    return (range_sums(held, key, bits).join(there, "_range", "left")
            .where(~(F.col("_n").eqNullSafe(F.col("_sn")) & F.col("_sum").eqNullSafe(F.col("_ss")))).select("_range"))


def within(rows: DataFrame, key: str, bits: int, ranges: DataFrame) -> DataFrame:
    """The rows whose key lies in one of ``ranges``; for few ranges the source needn't read the others."""
    few = [r["_range"] for r in ranges.limit(PUSHED_RANGES + 1).collect()]
    if len(few) > PUSHED_RANGES:
        return rows.join(ranges, range_of(key, bits) == ranges["_range"], "left_semi")
    bounds = [F.col(key).between(r << bits, ((r + 1) << bits) - 1) for r in few]
    return rows.where(reduce(lambda a, b: a | b, bounds, F.lit(False)))
