"""Stable surrogate keys for dimension members.

New members are numbered after the largest existing key, in ascending
natural-key order, without gaps. A single global ``row_number`` would run in
one task, so the new keys are cut into contiguous ranges of similar size;
each range is numbered in its own window partition and shifted by the count
of all earlier ranges. The range boundaries only balance the work: any
boundaries give the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys numbered per range (one window partition each).
KEYS_PER_RANGE = 1_000_000
MAX_RANGES = 4096
# Keys sampled per range to place range boundaries.
SAMPLES_PER_RANGE = 20


def _range_of(key: Column, bounds: list) -> Column:
    """0 for keys below bounds[0], i for keys in [bounds[i-1], bounds[i]), ..."""
    if not bounds:
        return F.lit(0)
    expr = F.when(key < F.lit(bounds[0]), F.lit(0))
    for i, b in enumerate(bounds[1:], start=1):
        expr = expr.when(key < F.lit(b), F.lit(i))
    return expr.otherwise(F.lit(len(bounds)))


def _bounds(keys: DataFrame, key: str, n_ranges: int, n_keys: int) -> list:
    if n_ranges <= 1:
        return []
    dtype = keys.schema[key].dataType
    if isinstance(dtype, T.NumericType):
        probs = [i / n_ranges for i in range(1, n_ranges)]
        cuts = keys.approxQuantile(key, probs, 1.0 / (4 * n_ranges))
        return sorted(set(cuts))
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(n_keys, 1))
    sample = sorted(r[0] for r in keys.sample(False, fraction, seed=17).collect())
    step = max(1, len(sample) // n_ranges)
    return sorted(set(sample[step::step]))


def number_new_keys(new_keys: DataFrame, key: str, sk: str, base: int,
                    keys_per_range: int = KEYS_PER_RANGE) -> DataFrame:
    """(key, sk) for distinct ``new_keys``, numbered base + 1, base + 2, ... by key."""
    n = new_keys.count()
    if n == 0:
        return new_keys.select(key, F.lit(None).cast("long").alias(sk)).limit(0)
    n_ranges = min(MAX_RANGES, max(1, math.ceil(n / keys_per_range)))
    if n_ranges == 1:
        # At most keys_per_range rows: one task numbers them.
        return new_keys.select(key, (F.lit(base) + F.row_number().over(Window.orderBy(key))).cast("long").alias(sk))
    bounds = _bounds(new_keys, key, n_ranges, n)
    ranged = new_keys.withColumn("_range", _range_of(F.col(key), bounds))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    # One row per range: a window over it is small however large the data.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(key)
    return (ranged.join(F.broadcast(offsets), "_range")
            .select(key, (F.lit(base) + F.col("_offset") + F.row_number().over(within)).cast("long").alias(sk)))


def assign_keys(incoming: DataFrame, existing: DataFrame | None, key: str, sk: str) -> DataFrame:
    """One row per natural key of ``incoming`` and ``existing``: (key, sk, is_new).

    Existing keys are kept; new keys are numbered after the largest existing
    one in ascending key order, each once however often it arrives.
    """
    distinct_in = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    if existing is None:
        new = distinct_in
        base = 0
        kept = None
    else:
        kept = existing.select(key, sk)
        new = distinct_in.join(kept.select(key), key, "left_anti")
        base = kept.agg(F.coalesce(F.max(sk), F.lit(0))).first()[0]
    numbered = number_new_keys(new, key, sk, int(base)).withColumn("is_new", F.lit(True))
    if kept is None:
        return numbered
    return kept.withColumn("is_new", F.lit(False)).unionByName(numbered)
