"""Grants that offices report as changed, counted per day while their files land.

A record is late if its change time lies before its watermark: the greatest change time of all earlier landings, minus a
delay. Spark's own watermark moves with micro-batches, so what is late would depend on where they end. Here it moves with the
landings, and every micro-batch writes what the next one needs to a folder of its own below the output folder::

    open/epoch=N/       (day, grant) of the days that can still change; replaces that of the micro-batch before
    final/epoch=N/      days that the watermark passed in this micro-batch, with their count; their grants are forgotten
    late/epoch=N/       late records as they came
    landings/epoch=N/   change times that the next watermarks follow from, at most two rows; written last

So what is carried on covers the days after the watermark only, however long the stream runs. A micro-batch that is run again
starts from the folders of the one before and overwrites its own.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardon.plans import storage
from cardon.sources import feed as FD
from cardon.streaming.feed_stream import StreamSettings, landed_lines, landing_watermarks, run_to_end

OPEN = "change_date date, assistance_id long"
FINAL = "change_date date, n_grants long"
LANDINGS = "landed_at timestamp_ntz, updated_at timestamp_ntz"


def _folder(out: str, table: str, epoch: int) -> str:
    return os.path.join(out, table, f"epoch={epoch}")


def _carried(spark: SparkSession, out: str, table: str, schema: str, epoch: int) -> DataFrame:
    """What a micro-batch left in ``table``; nothing before the first one."""
    return spark.createDataFrame([], schema) if epoch < 0 else spark.read.schema(schema).parquet(_folder(out, table, epoch))


def count_changes(records: DataFrame, out: str, epoch: int, delay: dt.timedelta) -> None:
    """Adds the valid ``records`` of one micro-batch to the counts below ``out``.

    A record that lands before one already read is judged, like those of the last landing, by the newest watermark.
    """
    spark = records.sparkSession
    seen = _carried(spark, out, "landings", LANDINGS, epoch - 1).collect()  # at most two rows
    if seen:
        last = F.lit(max(r["landed_at"] for r in seen)).cast("timestamp_ntz")
        records = records.withColumn("landed_at", F.greatest("landed_at", last))
    landings = (records.groupBy("landed_at").agg(F.max("updated_at").alias("updated_at"))
                .unionByName(spark.createDataFrame(seen, LANDINGS)))
    watermarks = landing_watermarks(landings, delay).persist()
    newest = watermarks.orderBy(F.desc("landed_at")).first()
    judged = records.join(watermarks, "landed_at")
    is_late = F.coalesce(F.col("updated_at") < F.col("watermark"), F.lit(False))
    judged.where(is_late).select(*records.columns).write.mode("overwrite").parquet(_folder(out, "late", epoch))

    grants = (_carried(spark, out, "open", OPEN, epoch - 1)
              .unionByName(judged.where(~is_late).select(F.to_date("updated_at").alias("change_date"), "assistance_id"))
              .distinct())
    mark = None if newest is None else newest["watermark"]
    # A day is over for good once the watermark has reached the next one.
    passed = F.coalesce(F.date_add("change_date", 1) <= F.lit(mark).cast("timestamp_ntz").cast("date"), F.lit(False))
    (grants.where(passed).groupBy("change_date").agg(F.count(F.lit(1)).alias("n_grants"))
     .write.mode("overwrite").parquet(_folder(out, "final", epoch)))
    grants.where(~passed).write.mode("overwrite").parquet(_folder(out, "open", epoch))

    end = None if newest is None else newest["landed_at"]
    (landings.groupBy((F.col("landed_at") == F.lit(end).cast("timestamp_ntz")).alias("_last"))
     .agg(F.max("landed_at").alias("landed_at"), F.max("updated_at").alias("updated_at")).drop("_last")
     .write.mode("overwrite").parquet(_folder(out, "landings", epoch)))
    watermarks.unpersist()


def daily_changes_stream(spark: SparkSession, settings: StreamSettings, out: str,
                         delay: dt.timedelta = dt.timedelta(days=1)) -> None:
    """Count every landed file, taken in landing order, until none is left; a later call goes on from there."""

    def each(batch: DataFrame, epoch: int) -> None:
        records = FD.valid_records(FD.parse_lines(batch)).persist()
        try:
            count_changes(records, out, epoch, delay)
        finally:
            records.unpersist()

    run_to_end(landed_lines(spark, settings).writeStream.foreachBatch(each).option("checkpointLocation", settings.checkpoint))


def read_daily_changes(spark: SparkSession, out: str) -> DataFrame:
    """One row per day with a valid record: distinct grants reported in time, and late records."""
    epochs = [int(d.removeprefix("epoch=")) for d in storage.child_dirs(spark, os.path.join(out, "landings"))]
    if not epochs:
        return spark.createDataFrame([], "change_date date, n_grants long, n_late long")
    last = max(epochs)

    def upto_last(table: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, epoch int").parquet(os.path.join(out, table)).where(F.col("epoch") <= last)

    late = (upto_last("late", "file_name string, line_no int, updated_at timestamp_ntz")
            .select("file_name", "line_no", F.to_date("updated_at").alias("change_date")).distinct()
            .groupBy("change_date").agg(F.count(F.lit(1)).alias("n_late")))
    in_time = (_carried(spark, out, "open", OPEN, last).groupBy("change_date").agg(F.count(F.lit(1)).alias("n_grants"))
               .unionByName(upto_last("final", FINAL).select("change_date", "n_grants")))
    return (in_time.join(late, "change_date", "full_outer")
            .select("change_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_grants", "n_late")]))
