"""Jobs compared row for row with DuckDB reference SQL written beside them."""

import pytest

from cardon.plans import cleaning, curation, extraction, feeds, loads, reports, runlog
from helpers import assert_same_rows

CASES = [
    ("route_curation", curation.route_curation, curation.ROUTE_CURATION_SQL),
    ("locality_year_assistance", reports.locality_year_assistance, reports.LOCALITY_YEAR_ASSISTANCE_SQL),
    ("grant_frequency_histogram", reports.grant_frequency_histogram, reports.GRANT_FREQUENCY_HISTOGRAM_SQL),
    ("top_beneficiaries_per_year", reports.top_beneficiaries_per_year, reports.TOP_BENEFICIARIES_PER_YEAR_SQL),
    ("latest_grant_version", extraction.latest_grant_version, extraction.LATEST_GRANT_VERSION_SQL),
    ("homologate_province", cleaning.homologate_province, cleaning.HOMOLOGATE_PROVINCE_SQL),
    ("homologate_programme", cleaning.homologate_programme, cleaning.HOMOLOGATE_PROGRAMME_SQL),
    ("normalize_vulnerability", cleaning.normalize_vulnerability, cleaning.NORMALIZE_VULNERABILITY_SQL),
    ("programme_month_totals", reports.programme_month_totals, reports.PROGRAMME_MONTH_TOTALS_SQL),
    ("assistance_rollup", reports.assistance_rollup, reports.ASSISTANCE_ROLLUP_SQL),
    ("department_share_of_total", reports.department_share_of_total, reports.DEPARTMENT_SHARE_OF_TOTAL_SQL),
    ("conform_fact_daily", reports.conform_fact_daily, reports.CONFORM_FACT_DAILY_SQL),
    ("double_registration_payments", reports.double_registration_payments, reports.DOUBLE_REGISTRATION_PAYMENTS_SQL),
    ("vulnerability_band_summary", reports.vulnerability_band_summary, reports.VULNERABILITY_BAND_SUMMARY_SQL),
    ("first_grant_cohorts", reports.first_grant_cohorts, reports.FIRST_GRANT_COHORTS_SQL),
    ("programme_running_totals", reports.programme_running_totals, reports.PROGRAMME_RUNNING_TOTALS_SQL),
    ("locality_month_change", reports.locality_month_change, reports.LOCALITY_MONTH_CHANGE_SQL),
    ("curation_by_reason_locality", curation.curation_by_reason_locality, curation.CURATION_BY_REASON_LOCALITY_SQL),
    ("out_of_scope_by_province", curation.out_of_scope_by_province, curation.OUT_OF_SCOPE_BY_PROVINCE_SQL),
    ("programme_cap_breaches", curation.programme_cap_breaches, curation.PROGRAMME_CAP_BREACHES_SQL),
    ("operator_entry_quality", curation.operator_entry_quality, curation.OPERATOR_ENTRY_QUALITY_SQL),
    ("extract_paged", extraction.extract_paged, extraction.EXTRACT_PAGED_SQL),
    ("drop_exact_duplicates", extraction.drop_exact_duplicates, extraction.DROP_EXACT_DUPLICATES_SQL),
    ("latest_beneficiary_version", extraction.latest_beneficiary_version, extraction.LATEST_BENEFICIARY_VERSION_SQL),
    ("dim_programme", loads.dim_programme, loads.DIM_PROGRAMME_SQL),
    ("age_group_by_category", reports.age_group_by_category, reports.AGE_GROUP_BY_CATEGORY_SQL),
    ("uncovered_vulnerable_beneficiaries", reports.uncovered_vulnerable_beneficiaries,
     reports.UNCOVERED_VULNERABLE_BENEFICIARIES_SQL),
    ("vulnerable_coverage_by_locality", reports.vulnerable_coverage_by_locality,
     reports.VULNERABLE_COVERAGE_BY_LOCALITY_SQL),
    ("multi_programme_same_month", reports.multi_programme_same_month, reports.MULTI_PROGRAMME_SAME_MONTH_SQL),
    ("clean_text_fields", cleaning.clean_text_fields, cleaning.CLEAN_TEXT_FIELDS_SQL),
    ("filter_scope_salta", cleaning.filter_scope_salta, cleaning.FILTER_SCOPE_SALTA_SQL),
    ("duplicate_document_numbers", cleaning.duplicate_document_numbers, cleaning.DUPLICATE_DOCUMENT_NUMBERS_SQL),
    ("dim_locality", loads.dim_locality, loads.DIM_LOCALITY_SQL),
    ("dim_date", loads.dim_date, loads.DIM_DATE_SQL),
    ("amount_outliers_by_programme", reports.amount_outliers_by_programme,
     reports.AMOUNT_OUTLIERS_BY_PROGRAMME_SQL),
    ("extract_historical", extraction.extract_historical, extraction.EXTRACT_HISTORICAL_SQL),
    ("extract_incremental", extraction.extract_incremental, extraction.EXTRACT_INCREMENTAL_SQL),
    ("next_cursor", extraction.next_cursor, extraction.NEXT_CURSOR_SQL),
    ("late_extracted_rows", extraction.late_extracted_rows, extraction.LATE_EXTRACTED_ROWS_SQL),
    ("full_load_mart", loads.full_load_mart, loads.FULL_LOAD_MART_SQL),
    ("rerun_committed_batch", loads.rerun_committed_batch, loads.FULL_LOAD_MART_SQL),
    ("write_fact_partitioned", loads.write_fact_partitioned, loads.WRITE_FACT_PARTITIONED_SQL),
    ("dim_beneficiary", loads.dim_beneficiary, loads.DIM_BENEFICIARY_SQL),
    ("last_committed_cursor", runlog.last_committed_cursor, runlog.LAST_COMMITTED_CURSOR_SQL),
    ("assistance_episodes", reports.assistance_episodes, reports.ASSISTANCE_EPISODES_SQL),
    ("read_source_typed", extraction.read_source_typed, extraction.READ_SOURCE_TYPED_SQL),
    ("find_orphans", curation.find_orphans, curation.FIND_ORPHANS_SQL),
    ("parse_feed_amounts", feeds.parse_feed_amounts, feeds.PARSE_FEED_AMOUNTS_SQL),
    ("parse_feed_timestamps", feeds.parse_feed_timestamps, feeds.PARSE_FEED_TIMESTAMPS_SQL),
    ("run_attempts_report", runlog.run_attempts_report, runlog.RUN_ATTEMPTS_REPORT_SQL),
    ("flag_anomalies", curation.flag_anomalies, curation.FLAG_ANOMALIES_SQL),
    ("read_mart_committed", runlog.read_mart_committed, runlog.READ_MART_COMMITTED_SQL),
    ("surrogate_keys_across_batches", loads.surrogate_keys_across_batches, loads.SURROGATE_KEYS_ACROSS_BATCHES_SQL),
    ("upsert_fact", loads.upsert_fact, loads.UPSERT_FACT_SQL),
    ("resolve_fact_keys", loads.resolve_fact_keys, loads.RESOLVE_FACT_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


ODD_CASES = CASES


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_dir, name, job, sql):
    odd = f"{data_dir}/odd"
    assert_same_rows(job(spark, odd), odd, sql)
