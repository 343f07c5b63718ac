"""The mart's logical model over a set of source tables, as lazy DataFrames.

These views are what every load and report starts from: current versions,
homologated localities, routed grants and accepted facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardon.functions.cursor import Cursor
from cardon.operators.facts import accepted_facts
from cardon.operators.homologate import homologate_province
from cardon.operators.routing import route_grants
from cardon.operators.versions import latest_beneficiary_version, latest_grant_version
from cardon.sources.tables import Sources


def localities_homologated(src: Sources) -> DataFrame:
    return homologate_province(src.localities(), src.province_aliases(), src.provinces())


def beneficiaries_latest(src: Sources) -> DataFrame:
    return latest_beneficiary_version(src.beneficiaries())


def routed_grants(src: Sources, bound: Cursor | None = None, grants: DataFrame | None = None) -> DataFrame:
    """Current grant versions (up to ``bound``) routed to their outcome."""
    current = grants if grants is not None else latest_grant_version(src.assistance(), bound)
    return route_grants(current, beneficiaries_latest(src), localities_homologated(src), src.programmes())


def current_facts(src: Sources, bound: Cursor | None = None) -> DataFrame:
    """Every accepted current grant with the attributes reports use."""
    return accepted_facts(routed_grants(src, bound))


# --- reference SQL (DuckDB) for the same model, used to test the jobs above -------------------
# Unicode White_Space as an RE2 class, and the matching keys of provinces and programmes.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _clean_sql(x: str) -> str:
    return f"NULLIF(nfc_normalize(trim(regexp_replace({x}, '{_WS}+', ' ', 'g'))), '')"


def _fold_sql(x: str) -> str:
    return (f"NULLIF(translate(upper(nfc_normalize(trim(regexp_replace({x}, '{_WS}+', ' ', 'g')))), "
            f"'ÁÉÍÓÚÜ', 'AEIOUU'), '')")


def _programme_key_sql(x: str) -> str:
    return f"upper(regexp_replace({x}, '[{_WS[1:-1]}\\-\\x{{2010}}\\x{{2011}}]', '', 'g'))"


def latest_grants_sql(where: str = "") -> str:
    """Current grant versions, optionally among the rows matching ``where``."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY assistance_id ORDER BY updated_at DESC, extracted_at DESC,
    beneficiary_id DESC NULLS LAST, programme_code DESC NULLS LAST, amount DESC NULLS LAST,
    granted_at DESC NULLS LAST, status DESC NULLS LAST, payment_channel DESC NULLS LAST,
    entered_by DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM assistance {where}) WHERE rn = 1"""


LATEST_GRANTS_SQL = latest_grants_sql()

LATEST_BENEFICIARIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY updated_at DESC,
    document_number DESC NULLS LAST, full_name DESC NULLS LAST, birth_date DESC NULLS LAST, sex DESC NULLS LAST,
    locality_id DESC NULLS LAST, household_size DESC NULLS LAST, vulnerability_raw DESC NULLS LAST,
    registered_at DESC NULLS LAST) AS rn
  FROM beneficiaries) WHERE rn = 1"""

LOCALITIES_HOMOLOGATED_SQL = f"""
SELECT l.*, a.province_code, p.province_name
FROM localities l
LEFT JOIN (SELECT {_fold_sql('alias')} AS k, province_code FROM province_aliases) a ON {_fold_sql('l.province')} = a.k
LEFT JOIN provinces p ON a.province_code = p.province_code"""

def routed_grants_sql(where: str = "") -> str:
    """Every current grant (among rows matching ``where``) with its outcome: the CTEs reference queries start from."""
    return f"""
WITH g AS ({latest_grants_sql(where)}),
b AS ({LATEST_BENEFICIARIES_SQL}),
l AS ({LOCALITIES_HOMOLOGATED_SQL}),
p AS (SELECT programme_code AS code, {_programme_key_sql('programme_code')} AS k, category, max_amount
      FROM programmes),
r AS (
  SELECT g.*, b.locality_id, b.vulnerability_raw, b.birth_date, l.province_code, l.province_name, l.locality_name,
         l.department,
         p.code AS programme_canonical, p.category, p.max_amount,
         CASE WHEN b.beneficiary_id IS NULL THEN 'ORPHAN_BENEFICIARY'
              WHEN b.locality_id IS NULL THEN 'MISSING_LOCALITY'
              WHEN l.locality_id IS NULL THEN 'ORPHAN_LOCALITY'
              WHEN l.province_code IS NULL THEN 'UNKNOWN_PROVINCE'
              WHEN l.province_code <> 1 THEN 'OUT_OF_SCOPE'
              WHEN p.code IS NULL THEN 'UNKNOWN_PROGRAMME'
              WHEN g.amount IS NULL OR g.amount < 0 THEN 'INVALID_AMOUNT'
              ELSE 'ACCEPTED' END AS outcome
  FROM g LEFT JOIN b ON g.beneficiary_id = b.beneficiary_id
         LEFT JOIN l ON b.locality_id = l.locality_id
         LEFT JOIN p ON {_programme_key_sql('g.programme_code')} = p.k),
f AS (SELECT *, CAST(year(granted_at) AS INTEGER) AS year FROM r WHERE outcome = 'ACCEPTED')"""


ROUTED_GRANTS_SQL = routed_grants_sql()

# The vulnerability index of a raw score, exact in integers (clamped, rounded half up).
VULNERABILITY_INDEX_SQL = ("CAST(CAST((LEAST(GREATEST(CAST(vulnerability_raw * 100 AS BIGINT), 0), 100000) + 500) // 1000 "
                           "AS DECIMAL(5,0)) * 0.01 AS DECIMAL(3,2))")

# In-scope current beneficiaries with their index: the members of the beneficiary dimension.
MEMBERS_SQL = f"""
SELECT b.beneficiary_id, b.locality_id,
       CASE WHEN b.vulnerability_raw IS NOT NULL THEN {VULNERABILITY_INDEX_SQL} END AS vulnerability_index
FROM b JOIN l ON b.locality_id = l.locality_id WHERE l.province_code = 1"""
