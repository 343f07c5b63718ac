"""Reconciling a mart with its source: dropped, doubled and dangling fact rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardon.functions.cursor import Cursor
from cardon.operators.routing import ACCEPTED, OUT_OF_SCOPE
from cardon.plans.mart import FACT_TABLE, Mart
from cardon.plans.model import routed_grants
from cardon.session import written
from cardon.sources.tables import Sources

CHECKS = ["MISSING_FACT", "EXTRA_FACT", "DUPLICATE_FACT_KEY", "DANGLING_KEY", "AMOUNT_MISMATCH", "COUNT_BALANCE"]

DIMENSION_KEYS = {"dim_beneficiary": "beneficiary_sk", "dim_locality": "locality_sk",
                  "dim_programme": "programme_sk", "dim_date": "date_sk"}


def reconcile(facts: DataFrame, dims: dict[str, DataFrame], curation: DataFrame, routed: DataFrame) -> DataFrame:
    """One row per check with its number of violations (zeros included).

    ``routed`` is the source's current grants routed to their outcome, at the
    mart's cursor. Every check is a join or an aggregate; only the six
    counts reach the driver's result.
    """
    accepted = routed.where(F.col("outcome") == ACCEPTED).select("assistance_id", F.col("amount").alias("_src_amount"))
    fact_keys = facts.select("assistance_id").distinct()
    missing = accepted.join(fact_keys, "assistance_id", "left_anti").agg(F.count("*").alias("n"))
    extra = fact_keys.join(accepted, "assistance_id", "left_anti").agg(F.count("*").alias("n"))
    doubled = (facts.groupBy("assistance_id").agg(F.count("*").alias("_rows")).where("_rows > 1")
               .agg(F.count("*").alias("n")))
    flagged = facts.select("assistance_id", *DIMENSION_KEYS.values())
    for table, sk in DIMENSION_KEYS.items():
        present = dims[table].select(sk).distinct().withColumn(f"_has_{sk}", F.lit(True))
        flagged = flagged.join(present, sk, "left")
    dangling = flagged.where(" OR ".join(f"_has_{sk} IS NULL" for sk in DIMENSION_KEYS.values())) \
        .agg(F.count("*").alias("n"))
    mismatch = (facts.select("assistance_id", "amount").join(accepted, "assistance_id")
                .where(~F.col("amount").eqNullSafe(F.col("_src_amount"))).agg(F.count("*").alias("n")))
    # Routed grants and curation rows in one aggregate: grants = accepted + out of scope + curated.
    tagged = (routed.select(F.col("outcome"), F.lit(False).alias("_curation"))
              .unionByName(curation.select(F.lit(None).cast("string").alias("outcome"), F.lit(True).alias("_curation"))))
    counts = tagged.agg(F.count_if(~F.col("_curation")).alias("grants"),
                        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
                        F.count_if(F.col("outcome") == OUT_OF_SCOPE).alias("out_of_scope"),
                        F.count_if(F.col("_curation")).alias("curated"))
    balance = counts.select(F.when(F.col("grants") != F.col("accepted") + F.col("out_of_scope") + F.col("curated"), 1)
                            .otherwise(0).cast("long").alias("n"))
    parts = [missing, extra, doubled, dangling, mismatch, balance]
    return reduce(DataFrame.unionByName, [p.select(F.lit(name).alias("check"), F.col("n").cast("long")
                                                   .alias("n_violations"))
                                          for name, p in zip(CHECKS, parts)])


def reconcile_mart(mart: Mart, src: Sources, facts: DataFrame | None = None) -> DataFrame:
    """Reconcile the committed mart (or ``facts`` in place of its fact table) with the source."""
    commit = mart.last_commit()
    bound = Cursor(commit["cursor_ts"], int(commit["cursor_id"])) if commit["cursor_ts"] is not None else None
    facts = mart.read(FACT_TABLE, commit) if facts is None else facts
    dims = {t: mart.read(t, commit) for t in DIMENSION_KEYS}
    # Four checks need the source's grants: they are routed once.
    routed = written(routed_grants(src, bound).select("assistance_id", "outcome", "amount"), "reconcile")
    return reconcile(facts, dims, mart.read("curation", commit), routed)
