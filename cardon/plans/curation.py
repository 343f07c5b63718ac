"""Routing, anomalies, orphans, contract checks and curation workload reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.operators import quality as Q
from cardon.operators.homologate import canonical_programme
from cardon.operators.routing import ACCEPTED, OUT_OF_SCOPE, is_curated, route_curation_view
from cardon.operators.versions import latest_grant_version
from cardon.plans.model import (LATEST_BENEFICIARIES_SQL, LATEST_GRANTS_SQL, ROUTED_GRANTS_SQL, beneficiaries_latest,
                                routed_grants)
from cardon.session import fresh_folder, written
from cardon.sources.tables import ASSISTANCE, Sources, check_files, table_path

TOTAL = "decimal(38,4)"


# Reference SQL (DuckDB): one outcome per current grant.
ROUTE_CURATION_SQL = ROUTED_GRANTS_SQL + """
SELECT assistance_id, outcome, CASE WHEN outcome IN ('ORPHAN_BENEFICIARY', 'MISSING_LOCALITY', 'ORPHAN_LOCALITY',
       'UNKNOWN_PROVINCE') THEN NULL ELSE province_code END AS province_code, programme_canonical AS programme_code
FROM r"""


def route_curation(spark: SparkSession, source_dir: str, side_dir: str | None = None,
                   batch_id: str = "first") -> DataFrame:
    """Exactly one outcome per current grant: accepted, out of scope, or a curation reason.

    The grants for the curation team go to ``side_dir``/curation with their reason and batch, and the number
    of grants out of scope to ``side_dir``/out_of_scope. Without ``side_dir`` a new work folder is used.
    """
    side_dir = side_dir or fresh_folder(spark, "route-curation")
    kept = [f.name for f in ASSISTANCE.fields]
    # Three outputs read the routing; it is computed once.
    routed = written(routed_grants(Sources(spark, source_dir)).select(*kept, "outcome", "province_code", "programme_canonical"), "routed")
    (routed.where(is_curated(F.col("outcome"))).select(*kept, F.col("outcome").alias("reason"), F.lit(batch_id).alias("batch_id"))
     .write.parquet(os.path.join(side_dir, "curation")))
    (routed.agg(F.count_if(F.col("outcome") == OUT_OF_SCOPE).alias("n_grants")).withColumn("batch_id", F.lit(batch_id))
     .write.parquet(os.path.join(side_dir, "out_of_scope")))
    return route_curation_view(routed)


# Reference SQL (DuckDB): names of the broken rules of every current grant that breaks one.
FLAG_ANOMALIES_SQL = ROUTED_GRANTS_SQL + """,
d AS (SELECT r.*, CAST(granted_at AS DATE) AS day, q.starts_on, q.ends_on
      FROM r LEFT JOIN programmes q ON r.programme_canonical = q.programme_code),
x AS (SELECT assistance_id, list_filter([
        CASE WHEN amount < 0 THEN 'AMOUNT_NEGATIVE' END, CASE WHEN amount IS NULL THEN 'AMOUNT_MISSING' END,
        CASE WHEN amount = 0 THEN 'AMOUNT_ZERO' END, CASE WHEN amount > max_amount THEN 'OVER_CAP' END,
        CASE WHEN day < starts_on OR day > ends_on THEN 'OUTSIDE_PROGRAMME_DATES' END,
        CASE WHEN updated_at < granted_at THEN 'UPDATED_BEFORE_GRANTED' END,
        CASE WHEN status IS NULL THEN 'STATUS_MISSING' END], lambda rule: rule IS NOT NULL) AS broken FROM d)
SELECT assistance_id, list_sort(broken) AS rules FROM x WHERE len(broken) > 0"""


def flag_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current grants breaking named business rules, with every rule they break."""
    src = Sources(spark, source_dir)
    grants = canonical_programme(latest_grant_version(src.assistance()), src.programmes(), "programme_code",
                                 keep=("max_amount", "starts_on", "ends_on"))
    return Q.flag_anomalies(grants)


FIND_ORPHANS_SQL = f"""
WITH g AS ({LATEST_GRANTS_SQL}), b AS ({LATEST_BENEFICIARIES_SQL})
SELECT 'grant' AS entity, assistance_id AS id, beneficiary_id AS ref, 'NULL_BENEFICIARY' AS reason
FROM g WHERE beneficiary_id IS NULL
UNION ALL
SELECT 'grant', assistance_id, beneficiary_id, 'NO_BENEFICIARY'
FROM g WHERE beneficiary_id IS NOT NULL AND beneficiary_id NOT IN (SELECT beneficiary_id FROM b)
UNION ALL
SELECT 'beneficiary', beneficiary_id, CAST(locality_id AS BIGINT), 'NULL_LOCALITY' FROM b WHERE locality_id IS NULL
UNION ALL
SELECT 'beneficiary', beneficiary_id, CAST(locality_id AS BIGINT), 'NO_LOCALITY'
FROM b WHERE locality_id IS NOT NULL AND locality_id NOT IN (SELECT locality_id FROM localities)"""


def find_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants without a registered beneficiary and beneficiaries without a known locality."""
    src = Sources(spark, source_dir)
    grants = latest_grant_version(src.assistance())
    people = beneficiaries_latest(src)
    grant_orphans = Q.find_orphans(grants, people, "assistance_id", "beneficiary_id", "beneficiary_id",
                                   "grant", "NULL_BENEFICIARY", "NO_BENEFICIARY")
    people_orphans = Q.find_orphans(people, src.localities(), "beneficiary_id", "locality_id", "locality_id",
                                    "beneficiary", "NULL_LOCALITY", "NO_LOCALITY")
    return grant_orphans.unionByName(people_orphans)


def validate_extract(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(summary, violating rows) of the grant extract against its contract."""
    path = table_path(source_dir, "assistance")
    check_files(spark, path, ASSISTANCE, "assistance")
    stored = spark.read.parquet(path)
    return Q.validate_contract(stored, ASSISTANCE, "assistance_id", "updated_at", name="assistance")


def validate_contract(spark: SparkSession, source_dir: str, side_dir: str | None = None) -> DataFrame:
    """Rule counts of the grant extract's contract (schema, required values, ranges, keys).

    The violating rows go to ``side_dir``/violations with the rules they break. Without ``side_dir`` a
    new work folder is used.
    """
    summary, violations = validate_extract(spark, source_dir)
    violations.write.parquet(os.path.join(side_dir or fresh_folder(spark, "validate-contract"), "violations"))
    return summary


def curation_by_reason(routed: DataFrame) -> DataFrame:
    curated = routed.where(~F.col("outcome").isin(ACCEPTED, OUT_OF_SCOPE))
    return (curated.groupBy(F.col("outcome").alias("reason"), "locality_id",
                            F.year("granted_at").cast("int").alias("year"))
            .agg(F.count("*").alias("n_grants"), F.countDistinct("beneficiary_id").alias("n_beneficiaries")))


CURATION_BY_REASON_LOCALITY_SQL = ROUTED_GRANTS_SQL + """
SELECT outcome AS reason, locality_id, CAST(year(granted_at) AS INTEGER) AS year, COUNT(*) AS n_grants,
       COUNT(DISTINCT beneficiary_id) AS n_beneficiaries
FROM r WHERE outcome NOT IN ('ACCEPTED', 'OUT_OF_SCOPE') GROUP BY 1, 2, 3"""


def curation_by_reason_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curation workload: curated grants by reason, locality and year."""
    return curation_by_reason(routed_grants(Sources(spark, source_dir)))


def entry_quality(routed: DataFrame) -> DataFrame:
    per = routed.groupBy("entered_by", "outcome").agg(F.count("*").alias("n_grants"))
    total = F.sum("n_grants").over(Window.partitionBy("entered_by"))
    return per.withColumn("share", F.col("n_grants").cast("double") / total.cast("double"))


OPERATOR_ENTRY_QUALITY_SQL = ROUTED_GRANTS_SQL + """
SELECT entered_by, outcome, COUNT(*) AS n_grants,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY entered_by) AS share
FROM r GROUP BY entered_by, outcome"""


def operator_entry_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each operator's current grants per outcome."""
    return entry_quality(routed_grants(Sources(spark, source_dir)))


def out_of_scope_totals(routed: DataFrame) -> DataFrame:
    return (routed.where(F.col("outcome") == OUT_OF_SCOPE)
            .groupBy("province_code", F.year("granted_at").cast("int").alias("year"))
            .agg(F.first("province_name").alias("province_name"), F.count("*").alias("n_grants"),
                 F.sum("amount").cast(TOTAL).alias("total_amount"))
            .select("province_code", "province_name", "year", "n_grants", "total_amount"))


OUT_OF_SCOPE_BY_PROVINCE_SQL = ROUTED_GRANTS_SQL + """
SELECT province_code, any_value(province_name) AS province_name, CAST(year(granted_at) AS INTEGER) AS year,
       COUNT(*) AS n_grants, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount
FROM r WHERE outcome = 'OUT_OF_SCOPE' GROUP BY province_code, 3"""


def out_of_scope_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grants dropped because their beneficiary lives in another province, per province and year."""
    return out_of_scope_totals(routed_grants(Sources(spark, source_dir)))


def cap_breaches(routed: DataFrame) -> DataFrame:
    return (routed.where((F.col("outcome") == ACCEPTED) & F.col("max_amount").isNotNull()
                         & (F.col("amount") > F.col("max_amount")))
            .select("assistance_id", F.col("programme_canonical").alias("programme_code"), "amount", "max_amount",
                    (F.col("amount") - F.col("max_amount")).cast("decimal(20,4)").alias("excess")))


PROGRAMME_CAP_BREACHES_SQL = ROUTED_GRANTS_SQL + """
SELECT assistance_id, programme_canonical AS programme_code, amount, max_amount,
       CAST(amount - max_amount AS DECIMAL(20,4)) AS excess
FROM r WHERE outcome = 'ACCEPTED' AND max_amount IS NOT NULL AND amount > max_amount"""


def programme_cap_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted grants whose amount exceeds the cap of their programme."""
    return cap_breaches(routed_grants(Sources(spark, source_dir)))
