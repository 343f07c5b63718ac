"""Current versions and exact duplicates of extracted rows.

The latest version per key is a ``row_number`` over a window partitioned by
the natural key; Spark plans it with a partial per-key limit before the
shuffle, so at most one row per key and task crosses the network. Keys have
few versions, so no window partition is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardon.functions.cursor import Cursor, up_to

# Tie-break order of grant versions: change time, extraction time, then the
# remaining columns in table order. NULL sorts lowest; strings by code point.
GRANT_VERSION_ORDER = ["updated_at", "extracted_at", "beneficiary_id", "programme_code", "amount",
                       "granted_at", "status", "payment_channel", "entered_by", "notes"]

# Tie-break order of beneficiary versions.
BENEFICIARY_VERSION_ORDER = ["updated_at", "document_number", "full_name", "birth_date", "sex",
                             "locality_id", "household_size", "vulnerability_raw", "registered_at"]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (descending, NULL lowest)."""
    keys = [key] if isinstance(key, str) else key
    cols = [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_grant_version(assistance: DataFrame, bound: Cursor | None = None) -> DataFrame:
    """The current version of each grant, optionally among rows up to ``bound``."""
    rows = assistance.where(up_to(F.col("updated_at"), F.col("assistance_id"), bound))
    return latest_per_key(rows, "assistance_id", GRANT_VERSION_ORDER)


def latest_beneficiary_version(beneficiaries: DataFrame) -> DataFrame:
    """The current version of each beneficiary of the registry extract."""
    return latest_per_key(beneficiaries, "beneficiary_id", BENEFICIARY_VERSION_ORDER)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Rows read more than once kept once; every distinct version stays."""
    return df.distinct()
