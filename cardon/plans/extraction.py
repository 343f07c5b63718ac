"""Extraction jobs over the grant extract: typed read, cursors, pages, versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardon.functions.cursor import Cursor
from cardon.operators import extract as X
from cardon.operators.versions import drop_exact_duplicates as distinct_rows
from cardon.operators.versions import latest_beneficiary_version as latest_beneficiaries
from cardon.operators.versions import latest_grant_version as latest_grants
from cardon.plans.model import LATEST_BENEFICIARIES_SQL, LATEST_GRANTS_SQL
from cardon.plans.runlog import committed_cursor
from cardon.sources.tables import ASSISTANCE, Sources, read_typed, table_path

# Default bound of the first load: the end of June 2025, every id.
HISTORICAL_BOUND = Cursor(dt.datetime(2025, 6, 30, 23, 59, 59))


READ_SOURCE_TYPED_SQL = "SELECT * FROM assistance"


def read_source_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grant extract read with its declared schema; a mismatch or a NULL in a required column fails."""
    return read_typed(spark, table_path(source_dir, "assistance"), ASSISTANCE, "assistance", check_nulls=True)


EXTRACT_HISTORICAL_SQL = """
SELECT * FROM assistance
WHERE updated_at < TIMESTAMP '2025-06-30 23:59:59'
   OR (updated_at = TIMESTAMP '2025-06-30 23:59:59' AND assistance_id <= 9223372036854775807)"""

# Reference SQL (DuckDB): the committed cursor, the greatest pair present, and the rows between.
_INCREMENTAL_CTES = """
WITH c AS (SELECT cursor_ts, cursor_id FROM run_history WHERE status = 'SUCCEEDED' ORDER BY run_seq DESC LIMIT 1),
u AS (SELECT updated_at AS u_ts, assistance_id AS u_id FROM assistance
      ORDER BY updated_at DESC, assistance_id DESC LIMIT 1),
batch AS (
  SELECT a.* FROM assistance a
  WHERE ((SELECT cursor_ts FROM c) IS NULL OR a.updated_at > (SELECT cursor_ts FROM c)
         OR (a.updated_at = (SELECT cursor_ts FROM c) AND a.assistance_id > (SELECT cursor_id FROM c)))
    AND (a.updated_at < (SELECT u_ts FROM u)
         OR (a.updated_at = (SELECT u_ts FROM u) AND a.assistance_id <= (SELECT u_id FROM u))))"""

EXTRACT_INCREMENTAL_SQL = _INCREMENTAL_CTES + "\nSELECT * FROM batch"

NEXT_CURSOR_SQL = _INCREMENTAL_CTES + """,
top AS (SELECT updated_at, assistance_id FROM batch ORDER BY updated_at DESC, assistance_id DESC LIMIT 1)
SELECT CASE WHEN EXISTS (SELECT 1 FROM top) THEN (SELECT updated_at FROM top) ELSE (SELECT cursor_ts FROM c) END
         AS cursor_ts,
       CASE WHEN EXISTS (SELECT 1 FROM top) THEN (SELECT assistance_id FROM top) ELSE (SELECT cursor_id FROM c) END
         AS cursor_id"""


def extract_historical(spark: SparkSession, source_dir: str, bound: Cursor = HISTORICAL_BOUND) -> DataFrame:
    """All grant rows up to a fixed bound on (updated_at, assistance_id)."""
    return X.extract_historical(Sources(spark, source_dir).assistance(), bound)


def incremental_range(src: Sources, cursor: Cursor | None = None,
                      bound: Cursor | None = None) -> tuple[Cursor | None, Cursor | None]:
    """Defaults: the committed cursor of the run log, and the greatest pair present."""
    if cursor is None:
        cursor = committed_cursor(src.run_history())
    if bound is None:
        bound = X.greatest_cursor(src.assistance())
    return cursor, bound


def extract_incremental(spark: SparkSession, source_dir: str, cursor: Cursor | None = None,
                        bound: Cursor | None = None, look_back: dt.timedelta | None = None) -> DataFrame:
    """Grant rows changed after the last committed cursor, up to a fixed bound."""
    src = Sources(spark, source_dir)
    cursor, bound = incremental_range(src, cursor, bound)
    if look_back is not None and cursor is not None:
        cursor = cursor.minus(look_back)
    return X.extract_incremental(src.assistance(), cursor, bound)


def next_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-water mark of the default incremental batch, or the previous cursor when it is empty."""
    src = Sources(spark, source_dir)
    previous, bound = incremental_range(src)
    batch = X.extract_incremental(src.assistance(), previous, bound)
    nxt = X.next_cursor(batch, previous)
    row = [(nxt.ts, nxt.id)] if nxt is not None else [(None, None)]
    return spark.createDataFrame(row, "cursor_ts timestamp_ntz, cursor_id bigint")


PAGE_WIDTH = 100_000
MAX_PARALLEL = 4


EXTRACT_PAGED_SQL = """
SELECT (assistance_id - ((assistance_id % 100000) + 100000) % 100000) // 100000 AS page, COUNT(*) AS n_rows, MIN(assistance_id) AS first_id,
       MAX(assistance_id) AS last_id
FROM assistance GROUP BY 1"""


def extract_paged(spark: SparkSession, source_dir: str, page_width: int = PAGE_WIDTH,
                  max_parallel: int = MAX_PARALLEL) -> DataFrame:
    """Disjoint key-range pages of the grant extract, read by at most ``max_parallel`` tasks."""
    return X.pages(Sources(spark, source_dir).assistance(), "assistance_id", page_width, max_parallel)


LATE_EXTRACTED_ROWS_SQL = """
WITH runs AS (SELECT extracted_at, MAX(updated_at) AS m FROM assistance GROUP BY 1),
marks AS (SELECT extracted_at,
                 MAX(m) OVER (ORDER BY extracted_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
          FROM runs),
dr AS (SELECT DISTINCT assistance_id, updated_at, extracted_at FROM assistance)
SELECT dr.assistance_id, dr.updated_at, dr.extracted_at, marks.watermark,
       CAST(floor(date_diff('second', dr.updated_at, dr.extracted_at) / 86400.0) AS INTEGER) AS lag_days
FROM dr JOIN marks ON dr.extracted_at = marks.extracted_at
WHERE dr.updated_at <= marks.watermark"""


def late_extracted_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grant versions that reached the extract after the cursor had passed their change time."""
    return X.late_rows(Sources(spark, source_dir).assistance())


DROP_EXACT_DUPLICATES_SQL = "SELECT DISTINCT * FROM assistance"


def drop_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The grant extract without rows read twice."""
    return distinct_rows(Sources(spark, source_dir).assistance())


LATEST_GRANT_VERSION_SQL = LATEST_GRANTS_SQL


def latest_grant_version(spark: SparkSession, source_dir: str, bound: Cursor | None = None) -> DataFrame:
    """The current version of each grant."""
    return latest_grants(Sources(spark, source_dir).assistance(), bound)


LATEST_BENEFICIARY_VERSION_SQL = LATEST_BENEFICIARIES_SQL


def latest_beneficiary_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each beneficiary."""
    return latest_beneficiaries(Sources(spark, source_dir).beneficiaries())
