"""Reading the run log: committed cursor, open batch, committed paths, attempt summaries.

The run log is small (one row per attempt status), but every function here is
a DataFrame aggregation so it also works on a log that has grown for years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.functions.cursor import Cursor
from cardon.sources.tables import Sources

RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"


def last_commit(log: DataFrame) -> DataFrame:
    """The SUCCEEDED row with the greatest run_seq (zero or one row)."""
    ok = log.where(F.col("status") == SUCCEEDED)
    return ok.orderBy(F.col("run_seq").desc()).limit(1)


def committed_cursor(log: DataFrame) -> Cursor | None:
    row = last_commit(log).select("cursor_ts", "cursor_id").first()
    if row is None or row["cursor_ts"] is None:
        return None
    return Cursor(row["cursor_ts"], int(row["cursor_id"]))


def resume_point(log: DataFrame) -> DataFrame:
    """One row: committed_batch, cursor_ts, cursor_id, open_batch, next_attempt.

    Two aggregations, no join: per batch, then one global row picking the
    batch of the last commit and the batch of the last logged attempt.
    """
    log = log.distinct()
    ok = F.col("status") == SUCCEEDED
    per_batch = log.groupBy("batch_id").agg(
        F.count_if(ok).alias("_ok"), F.max("attempt").alias("_max_attempt"), F.max("run_seq").alias("_last_seq"),
        F.max(F.when(ok, F.col("run_seq"))).alias("_ok_seq"),
        F.max_by(F.struct("cursor_ts", "cursor_id"), F.when(ok, F.col("run_seq"))).alias("_ok_cursor"))
    point = per_batch.agg(
        F.max_by(F.struct("batch_id", "_ok_cursor"), "_ok_seq").alias("c"),
        F.max_by(F.struct("batch_id", "_ok", "_max_attempt"), "_last_seq").alias("l"))
    is_open = F.col("l._ok") == 0
    return point.select(F.col("c.batch_id").alias("committed_batch"), F.col("c._ok_cursor.cursor_ts").alias("cursor_ts"),
                        F.col("c._ok_cursor.cursor_id").alias("cursor_id"),
                        F.when(is_open, F.col("l.batch_id")).alias("open_batch"),
                        F.coalesce(F.when(is_open, F.col("l._max_attempt") + 1), F.lit(1)).cast("int")
                        .alias("next_attempt"))


# Reference SQL (DuckDB): the same resume point with scalar subqueries.
LAST_COMMITTED_CURSOR_SQL = """
WITH h AS (SELECT DISTINCT batch_id, attempt, run_seq, status, cursor_ts, cursor_id FROM run_history),
c AS (SELECT batch_id, cursor_ts, cursor_id FROM h WHERE status = 'SUCCEEDED' ORDER BY run_seq DESC LIMIT 1),
last AS (SELECT batch_id FROM h ORDER BY run_seq DESC LIMIT 1),
o AS (SELECT last.batch_id AS open_batch, (SELECT MAX(attempt) FROM h WHERE h.batch_id = last.batch_id) + 1 AS nxt
      FROM last
      WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.batch_id = last.batch_id AND h.status = 'SUCCEEDED'))
SELECT (SELECT batch_id FROM c) AS committed_batch, (SELECT cursor_ts FROM c) AS cursor_ts,
       (SELECT cursor_id FROM c) AS cursor_id, (SELECT open_batch FROM o) AS open_batch,
       CAST(COALESCE((SELECT nxt FROM o), 1) AS INTEGER) AS next_attempt"""


def last_committed_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the next load resumes and which batch attempt comes next."""
    return resume_point(Sources(spark, source_dir).run_history())


def committed_outputs(log: DataFrame) -> DataFrame:
    """(mart_table, path, batch_id, run_seq) listed by the last commit."""
    return (last_commit(log.distinct())
            .select(F.explode("outputs").alias("o"), "batch_id", "run_seq")
            .select(F.col("o.table").alias("mart_table"), F.col("o.path").alias("path"), "batch_id", "run_seq"))


# Reference SQL (DuckDB): the outputs of the successful row with the greatest sequence number.
READ_MART_COMMITTED_SQL = """
WITH c AS (SELECT * FROM run_history WHERE status = 'SUCCEEDED' ORDER BY run_seq DESC LIMIT 1),
o AS (SELECT unnest(outputs) AS entry, batch_id, run_seq FROM c)
SELECT entry['table'] AS mart_table, entry['path'] AS path, batch_id, run_seq FROM o"""


def read_mart_committed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which stored version of each mart table readers use: the last successful batch."""
    return committed_outputs(Sources(spark, source_dir).run_history())


def attempts_report(log: DataFrame) -> DataFrame:
    """Per batch: attempts, failures, final state, first/last log time, success duration, last error."""
    log = log.distinct()
    last_row = Window.partitionBy("batch_id").orderBy(F.col("run_seq").desc())
    ranked = log.withColumn("_last_status", F.first("status").over(last_row))
    running = log.where(F.col("status") == RUNNING).select("batch_id", "attempt", F.col("logged_at").alias("_start"))
    success = (log.where(F.col("status") == SUCCEEDED)
               .select("batch_id", "attempt", F.col("logged_at").alias("_end"))
               .join(running, ["batch_id", "attempt"], "left")
               .groupBy("batch_id")
               .agg(F.max(F.col("_end").cast("long") - F.col("_start").cast("long")).alias("success_seconds")))
    failed = (log.where(F.col("status") == FAILED)
              .groupBy("batch_id").agg(F.max_by("error", "run_seq").alias("last_error")))
    summary = (ranked.groupBy("batch_id")
               .agg(F.countDistinct("attempt").cast("int").alias("attempts"),
                    F.count_if(F.col("status") == FAILED).cast("int").alias("failures"),
                    F.count_if(F.col("status") == SUCCEEDED).alias("_ok"),
                    F.first("_last_status").alias("_last_status"),
                    F.min("logged_at").alias("first_logged_at"),
                    F.max("logged_at").alias("last_logged_at")))
    final = (F.when(F.col("_ok") > 0, F.lit(SUCCEEDED))
             .when(F.col("_last_status") == RUNNING, F.lit("STOPPED"))
             .otherwise(F.lit(FAILED)))
    return (summary.join(success, "batch_id", "left").join(failed, "batch_id", "left")
            .select("batch_id", "attempts", "failures", final.alias("final_status"), "first_logged_at",
                    "last_logged_at", F.col("success_seconds").cast("long").alias("success_seconds"),
                    "last_error"))


# Reference SQL (DuckDB): per batch aggregates of the distinct run-log rows.
RUN_ATTEMPTS_REPORT_SQL = """
WITH h AS (SELECT DISTINCT batch_id, attempt, run_seq, status, logged_at, error FROM run_history),
last AS (SELECT batch_id, arg_max(status, run_seq) AS last_status FROM h GROUP BY 1),
run AS (SELECT batch_id, attempt, logged_at AS started FROM h WHERE status = 'RUNNING'),
suc AS (SELECT h.batch_id,
               MAX(CAST(floor(epoch(h.logged_at)) AS BIGINT) - CAST(floor(epoch(run.started)) AS BIGINT))
                 AS success_seconds
        FROM h LEFT JOIN run ON h.batch_id = run.batch_id AND h.attempt = run.attempt
        WHERE h.status = 'SUCCEEDED' GROUP BY 1),
fail AS (SELECT batch_id, arg_max(error, run_seq) AS last_error FROM h WHERE status = 'FAILED' GROUP BY 1)
SELECT h.batch_id, CAST(COUNT(DISTINCT h.attempt) AS INTEGER) AS attempts,
       CAST(COUNT(*) FILTER (WHERE h.status = 'FAILED') AS INTEGER) AS failures,
       CASE WHEN COUNT(*) FILTER (WHERE h.status = 'SUCCEEDED') > 0 THEN 'SUCCEEDED'
            WHEN any_value(last.last_status) = 'RUNNING' THEN 'STOPPED' ELSE 'FAILED' END AS final_status,
       MIN(h.logged_at) AS first_logged_at, MAX(h.logged_at) AS last_logged_at,
       CAST(any_value(suc.success_seconds) AS BIGINT) AS success_seconds, any_value(fail.last_error) AS last_error
FROM h LEFT JOIN last ON h.batch_id = last.batch_id LEFT JOIN suc ON h.batch_id = suc.batch_id
       LEFT JOIN fail ON h.batch_id = fail.batch_id
GROUP BY h.batch_id"""


def run_attempts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary of the run log per batch."""
    return attempts_report(Sources(spark, source_dir).run_history())
