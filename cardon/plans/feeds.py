"""Jobs over the landed office files: parsing, quarantine and typed sinks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardon.plans.mart import RecordInput, feed_records
from cardon.plans.model import _WS
from cardon.session import fresh_folder
from cardon.sources import feed as FD
from cardon.sources.tables import Sources


# Reference SQL (DuckDB): data lines of distinct (file, line), field 4 checked against the money pattern.
PARSE_FEED_AMOUNTS_SQL = """
WITH d AS (SELECT file_name, line_no, any_value(line) AS line FROM assistance_feed GROUP BY 1, 2),
sp AS (SELECT file_name, line_no, string_split(regexp_replace(line, '^\\x{FEFF}', ''), ';') AS parts
       FROM d WHERE line_no <> 1),
t AS (SELECT file_name, line_no, parts[4] AS amount_text,
             regexp_replace(parts[4], '^""" + _WS + """+|""" + _WS + """+$', '', 'g') AS s
      FROM sp WHERE len(parts) = 7),
st AS (SELECT *, CASE WHEN s IS NULL OR s = '' THEN 'EMPTY'
                      WHEN NOT regexp_full_match(s, '\\$?-?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\\.[0-9]+)?') THEN 'MALFORMED'
                      WHEN length(regexp_extract(s, '\\.([0-9]+)$', 1)) > 4 THEN 'TOO_PRECISE'
                      WHEN length(replace(regexp_extract(s, '^\\$?-?([0-9,]+)', 1), ',', '')) > 15 THEN 'OVERFLOW'
                      ELSE 'OK' END AS amount_status
       FROM t)
SELECT file_name, line_no, amount_text,
       CASE WHEN amount_status = 'OK' THEN CAST(replace(replace(s, '$', ''), ',', '') AS DECIMAL(19,4)) END AS amount,
       amount_status
FROM st"""


def parse_feed_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount text of every landed data line converted to exact money, or flagged."""
    return FD.parse_amounts(Sources(spark, source_dir).assistance_feed())


def _timestamp_sql(x: str) -> str:
    iso = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}'"
    dmy = "'[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}'"
    return (f"CASE WHEN regexp_full_match({x}, {iso}) THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({x}, {dmy}) THEN try_strptime({x}, '%d/%m/%Y %H:%M') END")


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


# Reference SQL (DuckDB): fields 5 and 6 of distinct data lines in the three accepted forms.
PARSE_FEED_TIMESTAMPS_SQL = f"""
WITH d AS (SELECT file_name, line_no, any_value(line) AS line FROM assistance_feed GROUP BY 1, 2),
sp AS (SELECT file_name, line_no, string_split(regexp_replace(line, '^\\x{{FEFF}}', ''), ';') AS parts
       FROM d WHERE line_no <> 1),
t AS (SELECT file_name, line_no, {_trim_sql('parts[5]')} AS g, {_trim_sql('parts[6]')} AS u
      FROM sp WHERE len(parts) = 7),
p AS (SELECT file_name, line_no, {_timestamp_sql('g')} AS granted_at, {_timestamp_sql('u')} AS updated_at FROM t)
SELECT file_name, line_no, granted_at, updated_at, granted_at IS NOT NULL AND updated_at IS NOT NULL AS valid FROM p"""


def parse_feed_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grant and change timestamps of every landed data line, in the offices' formats."""
    return FD.parse_timestamps(Sources(spark, source_dir).assistance_feed())


def landed_input(spark: SparkSession, feed: DataFrame, local_notation: bool = False) -> RecordInput:
    """Valid records, line count and quarantined lines of a set of landed lines, as a mart batch takes them.

    The parsed lines are written to a work folder first, so the patterns run once per line.
    """
    path = fresh_folder(spark, "landed")
    FD.parse_lines(feed, local_notation).write.parquet(path)
    parsed = spark.read.parquet(path)
    return RecordInput(records=feed_records(FD.valid_records(parsed)), rows_in=parsed.select("file_name", "line_no"),
                       quarantine=FD.quarantined_lines(parsed))


def ingest_feed(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Write valid records (typed) and quarantined lines (with raw text) under ``out``; return both read back.

    The parse runs once: parsed lines are written, then split by reason.
    """
    parsed_path = os.path.join(out, "_parsed")
    FD.parse_lines(feed).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    FD.valid_records(parsed).write.parquet(os.path.join(out, "records"))
    FD.quarantined_lines(parsed).write.parquet(os.path.join(out, "quarantine"))
    records = spark.read.parquet(os.path.join(out, "records")).withColumn("reason", F.lit(None).cast("string"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    typed = {f.name: f.dataType for f in records.schema.fields}
    filled = quarantined.select(*[F.col(c) if c in quarantined.columns else F.lit(None).cast(typed[c]).alias(c)
                                  for c in FD.RECORD_COLUMNS])
    return records.select(*FD.RECORD_COLUMNS).unionByName(filled)


def feed_ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines parsed into valid records and quarantined lines with a reason."""
    return ingest_feed(spark, Sources(spark, source_dir).assistance_feed(), fresh_folder(spark, "feed"))
