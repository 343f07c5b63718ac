"""Routing of current grants to exactly one outcome.

First match wins: an orphan beneficiary, a beneficiary without locality, an
unknown locality, an unknown province, another province (out of scope), an
unknown programme, an invalid amount; otherwise the grant is accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardon.functions.text import clean_text
from cardon.operators.homologate import canonical_programme

ACCEPTED = "ACCEPTED"
OUT_OF_SCOPE = "OUT_OF_SCOPE"
ORPHAN_BENEFICIARY = "ORPHAN_BENEFICIARY"
MISSING_LOCALITY = "MISSING_LOCALITY"
ORPHAN_LOCALITY = "ORPHAN_LOCALITY"
UNKNOWN_PROVINCE = "UNKNOWN_PROVINCE"
UNKNOWN_PROGRAMME = "UNKNOWN_PROGRAMME"
INVALID_AMOUNT = "INVALID_AMOUNT"
UNRESOLVED_KEY = "UNRESOLVED_KEY"

CURATION_REASONS = (ORPHAN_BENEFICIARY, MISSING_LOCALITY, ORPHAN_LOCALITY, UNKNOWN_PROVINCE,
                    UNKNOWN_PROGRAMME, INVALID_AMOUNT, UNRESOLVED_KEY)

SALTA = 1


def is_curated(outcome: Column) -> Column:
    return outcome.isin(*CURATION_REASONS)


def scope_localities(localities_homologated: DataFrame) -> DataFrame:
    """Localities reduced to what routing needs, keyed by locality_id, with their names cleaned.

    Names are cleaned here, once per locality, rather than once per grant.
    """
    return localities_homologated.select(
        F.col("locality_id").alias("_loc_id"), F.lit(True).alias("_loc_found"),
        "province_code", "province_name",
        clean_text(F.col("locality_name")).alias("locality_name"), clean_text(F.col("department")).alias("department"))


def route_grants(grants: DataFrame, beneficiaries_latest: DataFrame, localities_homologated: DataFrame,
                 programmes: DataFrame, allowed_provinces: tuple[int, ...] = (SALTA,),
                 carried: tuple[str, ...] = (), grouped_by: str | None = None) -> DataFrame:
    """Every grant with its outcome and the attributes resolved on the way.

    Adds: ``locality_id``, ``birth_date``, ``vulnerability_raw`` (from the
    beneficiary's current version), ``province_code``, ``province_name``,
    ``locality_name``, ``department`` (cleaned), ``programme_canonical``,
    ``category``, ``max_amount``, ``starts_on``, ``ends_on`` and ``outcome``, and the columns of the
    beneficiary named by ``carried``.
    The beneficiary join is a shuffle join on beneficiary_id; adaptive
    execution splits a hot beneficiary across tasks. The programme catalogue
    is broadcast behind a row-count check.
    Where the grants already lie in the tasks by a column that names each of them once and is never NULL, ``grouped_by`` says
    which: then only the ids travel to the beneficiaries and back, not the whole records.
    """
    ben = beneficiaries_latest.select(
        F.col("beneficiary_id").alias("_ben_id"), F.lit(True).alias("_ben_found"),
        "locality_id", "birth_date", "vulnerability_raw", *carried)
    # Catalogue-sized: Spark broadcasts it by its size estimate (adaptive
    # execution by its measured size) and shuffles beyond the threshold.
    loc = scope_localities(localities_homologated)
    if grouped_by is None:
        known = grants.join(ben, grants["beneficiary_id"] == ben["_ben_id"], "left")
    else:
        people = grants.select(grouped_by, F.col("beneficiary_id").alias("_ben_id")).join(ben, "_ben_id")
        known = grants.join(people, grouped_by, "left")
    routed = known.join(loc, F.col("locality_id") == loc["_loc_id"], "left")
    routed = canonical_programme(routed, programmes, "programme_code",
                                 keep=("category", "max_amount", "starts_on", "ends_on"))
    allowed = F.col("province_code").isin(*allowed_provinces)
    outcome = (F.when(F.col("_ben_found").isNull(), F.lit(ORPHAN_BENEFICIARY))
               .when(F.col("locality_id").isNull(), F.lit(MISSING_LOCALITY))
               .when(F.col("_loc_found").isNull(), F.lit(ORPHAN_LOCALITY))
               .when(F.col("province_code").isNull(), F.lit(UNKNOWN_PROVINCE))
               .when(~allowed, F.lit(OUT_OF_SCOPE))
               .when(F.col("programme_canonical").isNull(), F.lit(UNKNOWN_PROGRAMME))
               .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit(INVALID_AMOUNT))
               .otherwise(F.lit(ACCEPTED)))
    return routed.withColumn("outcome", outcome).drop("_ben_id", "_ben_found", "_loc_id", "_loc_found")


def route_curation_view(routed: DataFrame) -> DataFrame:
    """(assistance_id, outcome, province_code, programme_code) of routed grants."""
    return routed.select("assistance_id", "outcome", "province_code",
                         F.col("programme_canonical").alias("programme_code"))
