"""Exact order statistics per group without gathering a group in one task.

The k-th smallest value of a group is found in two passes. First every value
falls into a logarithmic range; a per-(group, range) histogram (partially
aggregated in every task) tells which range holds the k-th value. Then only
the rows of that one range are counted per distinct value to pick the exact
value. Both windows run over histograms, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges per doubling of |value|: 32 gives ranges about 2% wide.
RANGES_PER_DOUBLING = 32


def value_range(value: Column) -> Column:
    """A coarse range index, non-decreasing in ``value``."""
    v = value.cast("double")
    mag = F.floor(F.log2(F.abs(v) + F.lit(1.0)) * F.lit(RANGES_PER_DOUBLING))
    return F.when(v < 0, -mag).otherwise(mag).cast("long")


def kth_smallest(df: DataFrame, group: list[str], value: str, ks: DataFrame, out: str) -> DataFrame:
    """(group..., out): the k-th smallest ``value`` of each group, k taken from ``ks`` (group..., k)."""
    ranged = df.select(*group, value, value_range(F.col(value)).alias("_r"))
    hist = ranged.groupBy(*group, "_r").agg(F.count("*").alias("_n"))
    upto = Window.partitionBy(*group).orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(upto))
    target = (hist.join(ks, group)
              .where((F.col("_cum") - F.col("_n") < F.col("k")) & (F.col("k") <= F.col("_cum")))
              .select(*group, "_r", (F.col("k") - (F.col("_cum") - F.col("_n"))).alias("_k")))
    values = (ranged.join(target, [*group, "_r"])
              .groupBy(*group, value, "_k").agg(F.count("*").alias("_n")))
    upto_v = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_cum", F.sum("_n").over(upto_v))
    return (values.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
            .select(*group, F.col(value).alias(out)))
