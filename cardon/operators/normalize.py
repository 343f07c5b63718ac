"""Rescaling of the raw vulnerability score to an index in [0.00, 1.00]."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INDEX = DecimalType(3, 2)

# Fixed bounds of the raw score: per-batch bounds would make a row's index
# depend on the batch it arrived in.
RAW_LO = Decimal("0")
RAW_HI = Decimal("1000")


def vulnerability_index(raw: Column, lo: Decimal | int | str = RAW_LO, hi: Decimal | int | str = RAW_HI) -> Column:
    """(min(max(raw, lo), hi) - lo) / (hi - lo), exact, rounded half up to 2 places.

    NULL stays NULL; values outside [lo, hi] are clamped.
    """
    lo_d, hi_d = Decimal(str(lo)), Decimal(str(hi))
    if lo_d >= hi_d:
        raise ValueError(f"vulnerability bounds need lo < hi, got lo={lo_d}, hi={hi_d}")
    lo_c = F.lit(lo_d)
    hi_c = F.lit(hi_d)
    clamped = F.least(F.greatest(raw, lo_c), hi_c)
    scaled = (clamped - lo_c) / (hi_c - lo_c)
    return F.when(raw.isNotNull(), F.round(scaled, 2).cast(INDEX))
