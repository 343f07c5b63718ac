"""Cleaning, homologation, scope and normalisation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardon.functions.text import clean_document, clean_text, document_key
from cardon.operators.dimensions import in_scope_beneficiaries
from cardon.operators.homologate import homologate_programme as programme_matches
from cardon.operators.normalize import RAW_HI, RAW_LO, vulnerability_index
from cardon.operators.routing import SALTA
from cardon.plans.model import (LATEST_BENEFICIARIES_SQL, LOCALITIES_HOMOLOGATED_SQL, _WS, _clean_sql, _programme_key_sql,
                                 beneficiaries_latest, localities_homologated)
from cardon.sources.tables import Sources


def clean_beneficiary_text(beneficiaries: DataFrame) -> DataFrame:
    """Names with white space collapsed, trimmed and NFC; document numbers without spaces or dots."""
    return beneficiaries.select("beneficiary_id", "updated_at",
                                clean_text(F.col("full_name")).alias("full_name"),
                                clean_document(F.col("document_number")).alias("document_number"))


CLEAN_TEXT_FIELDS_SQL = f"""
SELECT beneficiary_id, updated_at, {_clean_sql('full_name')} AS full_name,
       NULLIF(regexp_replace(document_number, '[{_WS[1:-1]}.]', '', 'g'), '') AS document_number
FROM beneficiaries"""


def clean_text_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised beneficiary names and document numbers, one row per input row."""
    return clean_beneficiary_text(Sources(spark, source_dir).beneficiaries())


HOMOLOGATE_PROVINCE_SQL = f"""
SELECT locality_id, province AS province_raw, province_code, province_name FROM ({LOCALITIES_HOMOLOGATED_SQL})"""


def homologate_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each locality's free-text province mapped to a canonical province."""
    return localities_homologated(Sources(spark, source_dir)).select(
        "locality_id", "province_raw", "province_code", "province_name")


HOMOLOGATE_PROGRAMME_SQL = f"""
SELECT a.raw_code, p.programme_code, p.category, a.n_rows
FROM (SELECT programme_code AS raw_code, COUNT(*) AS n_rows FROM assistance
      WHERE programme_code IS NOT NULL GROUP BY programme_code) a
LEFT JOIN programmes p ON {_programme_key_sql('a.raw_code')} = {_programme_key_sql('p.programme_code')}"""


def homologate_programme(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw programme code typed in grants mapped to its canonical programme."""
    src = Sources(spark, source_dir)
    return programme_matches(src.assistance(), src.programmes())


def filter_scope(spark: SparkSession, source_dir: str, allowed: tuple[int, ...] = (SALTA,)) -> DataFrame:
    src = Sources(spark, source_dir)
    members = in_scope_beneficiaries(beneficiaries_latest(src), localities_homologated(src), allowed)
    return members.select("beneficiary_id", "locality_id", F.col("scope_locality_name").alias("locality_name"))


FILTER_SCOPE_SALTA_SQL = f"""
WITH b AS ({LATEST_BENEFICIARIES_SQL}), l AS ({LOCALITIES_HOMOLOGATED_SQL})
SELECT b.beneficiary_id, b.locality_id, l.locality_name
FROM b JOIN l ON b.locality_id = l.locality_id WHERE l.province_code = 1"""


def filter_scope_salta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current beneficiaries whose locality lies in the province of Salta."""
    return filter_scope(spark, source_dir)


# Exact in integers: cents clamped to [0, 100000], rounded half up to thousandths of the range.
NORMALIZE_VULNERABILITY_SQL = f"""
SELECT beneficiary_id, vulnerability_raw,
       CASE WHEN vulnerability_raw IS NOT NULL THEN
         CAST(CAST((LEAST(GREATEST(CAST(vulnerability_raw * 100 AS BIGINT), 0), 100000) + 500) // 1000
                   AS DECIMAL(5,0)) * 0.01 AS DECIMAL(3,2)) END AS vulnerability_index
FROM ({LATEST_BENEFICIARIES_SQL})"""


def normalize_vulnerability(spark: SparkSession, source_dir: str, lo=RAW_LO, hi=RAW_HI) -> DataFrame:
    """Each current beneficiary's raw score rescaled to an index in [0.00, 1.00]."""
    latest = beneficiaries_latest(Sources(spark, source_dir))
    return latest.select("beneficiary_id", "vulnerability_raw",
                         vulnerability_index(F.col("vulnerability_raw"), lo, hi).alias("vulnerability_index"))


def shared_documents(beneficiaries_latest_df: DataFrame) -> DataFrame:
    """Document keys shared by two or more distinct beneficiary ids, with the sorted ids.

    Pairs are made distinct before grouping, so each group holds one entry
    per id; NULL and empty keys never form a group.
    """
    pairs = (beneficiaries_latest_df.select(document_key(F.col("document_number")).alias("doc_key"),
                                            "beneficiary_id")
             .where(F.col("doc_key").isNotNull()).distinct())
    return (pairs.groupBy("doc_key")
            .agg(F.count("*").cast("int").alias("n_ids"), F.array_sort(F.collect_list("beneficiary_id")).alias("ids"))
            .where(F.col("n_ids") >= 2))


DUPLICATE_DOCUMENT_NUMBERS_SQL = f"""
WITH b AS ({LATEST_BENEFICIARIES_SQL}),
k AS (SELECT DISTINCT NULLIF(regexp_replace(document_number, '[{_WS[1:-1]}.\\-\\x{{2010}}\\x{{2011}}]', '', 'g'), '')
               AS doc_key, beneficiary_id
      FROM b)
SELECT doc_key, CAST(COUNT(*) AS INTEGER) AS n_ids, list_sort(list(beneficiary_id)) AS ids
FROM k WHERE doc_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2"""


def duplicate_document_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """People registered under different ids with the same national document number."""
    return shared_documents(beneficiaries_latest(Sources(spark, source_dir)))
