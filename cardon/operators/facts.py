"""Shaping accepted grants into facts and resolving their surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardon.operators.dimensions import date_sk
from cardon.operators.normalize import RAW_HI, RAW_LO, vulnerability_index
from cardon.operators.routing import ACCEPTED

FACT_COLUMNS = ["assistance_id", "beneficiary_sk", "locality_sk", "programme_sk", "date_sk",
                "beneficiary_id", "locality_id", "programme_code", "amount", "vulnerability_index",
                "status", "updated_at", "year", "batch_id"]

# Where the fact's version came from when it was a landed file line; NULL for
# rows of the transactional extract. Versions order by (updated_at, these).
VERSION_COLUMNS = ["feed_landed_at", "feed_file_name", "feed_line_no"]


def with_version_columns(df: DataFrame) -> DataFrame:
    """Adds NULL feed-version columns to rows of the transactional extract."""
    for c, t in zip(VERSION_COLUMNS, ["timestamp_ntz", "string", "int"]):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


def accepted_facts(routed: DataFrame, lo=RAW_LO, hi=RAW_HI) -> DataFrame:
    """Accepted grants at grant grain with every attribute reports group by.

    Columns: assistance_id, beneficiary_id, locality_id, programme_code
    (canonical), category, amount, granted_at, updated_at, status,
    vulnerability_index, year, grant_date, month, locality_name and
    department (cleaned), birth_date, entered_by (when the source has it).
    """
    entered_by = F.col("entered_by") if "entered_by" in routed.columns else F.lit(None).cast("string")
    return (routed.where(F.col("outcome") == ACCEPTED)
            .select("assistance_id", "beneficiary_id", "locality_id",
                    F.col("programme_canonical").alias("programme_code"), "category", "amount",
                    "granted_at", "updated_at", "status",
                    vulnerability_index(F.col("vulnerability_raw"), lo, hi).alias("vulnerability_index"),
                    F.year("granted_at").cast("int").alias("year"),
                    F.to_date("granted_at").alias("grant_date"),
                    F.trunc(F.to_date("granted_at"), "month").alias("month"),
                    "locality_name", "department",
                    "birth_date", entered_by.alias("entered_by")))


def with_keys(grants: DataFrame, dim_beneficiary: DataFrame | None, dim_locality: DataFrame,
              dim_programme: DataFrame, dim_date: DataFrame | None) -> DataFrame:
    """Grants with the surrogate keys of their dimensions and ``_resolved``, whether all four were found.

    ``grants`` needs assistance_id, beneficiary_id, locality_id, programme_canonical and granted_at.
    The beneficiary dimension grows with the registry and is joined by
    shuffle (adaptive execution broadcasts it when it measures small); without it the grants carry
    ``beneficiary_sk`` already. Without ``dim_date`` every day counts as found. The other three are catalogue-sized and fall under Spark's broadcast
    threshold by their size estimate.
    """
    loc = dim_locality.select("locality_id", "locality_sk")
    prog = dim_programme.select(F.col("programme_code").alias("programme_canonical"), "programme_sk")
    if dim_beneficiary is not None:
        grants = grants.join(dim_beneficiary.select("beneficiary_id", "beneficiary_sk"), "beneficiary_id", "left")
    joined = (grants.withColumn("date_sk", date_sk(F.col("granted_at")))
              .join(loc, "locality_id", "left")
              .join(prog, "programme_canonical", "left"))
    if dim_date is None:
        joined = joined.withColumn("_day", F.col("date_sk"))
    else:
        joined = joined.join(dim_date.select("date_sk", F.lit(True).alias("_day")), "date_sk", "left")
    ok = (F.col("beneficiary_sk").isNotNull() & F.col("locality_sk").isNotNull()
          & F.col("programme_sk").isNotNull() & F.col("_day").isNotNull())
    return joined.withColumn("_resolved", ok).drop("_day")


def resolve_keys(accepted: DataFrame, dim_beneficiary: DataFrame, dim_locality: DataFrame,
                 dim_programme: DataFrame, dim_date: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace natural keys by surrogate keys (see ``with_keys``): (resolved, unresolved).

    A grant missing any key is unresolved.
    """
    joined = with_keys(accepted, dim_beneficiary, dim_locality, dim_programme, dim_date)
    return joined.where("_resolved").drop("_resolved"), joined.where("NOT _resolved").drop("_resolved")


def shape_facts(resolved: DataFrame, batch_id: str | Column, *carried: str, lo=RAW_LO, hi=RAW_HI) -> DataFrame:
    """Fact rows (FACT_COLUMNS plus version columns and those ``carried``) from resolved accepted grants."""
    resolved = with_version_columns(resolved)
    return resolved.select(
        "assistance_id", "beneficiary_sk", "locality_sk", "programme_sk", "date_sk",
        "beneficiary_id", "locality_id", F.col("programme_canonical").alias("programme_code"), "amount",
        vulnerability_index(F.col("vulnerability_raw"), lo, hi).alias("vulnerability_index"),
        "status", "updated_at", F.year("granted_at").cast("int").alias("year"),
        F.lit(batch_id).alias("batch_id"), *VERSION_COLUMNS, *carried)


def conform_fact_daily(accepted: DataFrame) -> DataFrame:
    """Facts at (locality, programme, day) grain: grants, distinct beneficiaries, exact money."""
    return (accepted.groupBy("locality_id", "programme_code", "grant_date")
            .agg(F.count("*").alias("n_grants"),
                 F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
                 F.sum("amount").cast("decimal(38,4)").alias("total_amount")))
