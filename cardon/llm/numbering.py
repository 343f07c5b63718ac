"""Gapless numbers within groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Every group is dealt into so many bins, so a group holding most rows is still numbered by many tasks.
BINS = 1024


def number_rows(df: DataFrame, group: str, spread: Column, order: list[Column], out: str) -> DataFrame:
    """Adds ``out``: 0, 1, 2, ... within each value of ``group`` (never NULL), without gaps.

    ``spread`` deals the rows of a group evenly into bins. Rows are numbered inside their bin after
    ``order`` and shifted by the number of rows in the group's earlier bins. ``df`` is read twice, so
    it should be a stored table or cheap to compute.
    """
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(spread), F.lit(BINS)))
    earlier = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (binned.groupBy(group, "_bin").agg(F.count(F.lit(1)).alias("_n"))
              .select(group, "_bin", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_shift")))
    inside = Window.partitionBy(group, "_bin").orderBy(*order)
    return (binned.join(shifts, [group, "_bin"])
            .withColumn(out, F.col("_shift") + F.row_number().over(inside) - 1)
            .drop("_bin", "_shift"))
