"""Bringing a damaged mart back in line with its source without loading everything again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardon.operators.facts import shape_facts, with_keys, with_version_columns
from cardon.operators.normalize import vulnerability_index
from cardon.operators.routing import ACCEPTED, CURATION_REASONS, UNRESOLVED_KEY, route_grants
from cardon.operators.versions import GRANT_VERSION_ORDER, latest_grant_version, latest_per_key
from cardon.plans import storage
from cardon.plans.mart import (CURATION, FACT_FILE, FACT_TABLE, GRANT_STATE, RECORD_COLUMNS, BatchWriter, Mart,
                               committed_cursor, publish_batch, stage_daily_totals, state_bucket)
from cardon.plans.model import beneficiaries_latest, localities_homologated
from cardon.session import fresh_folder
from cardon.sources.tables import Sources

# The batch that wrote a row says nothing about whether the row is right.
COMPARED = {
    FACT_TABLE: [c for c in FACT_FILE.fieldNames() if c not in ("assistance_id", "batch_id")],
    "grant_state": [c for c in GRANT_STATE.fieldNames() if c not in ("assistance_id", "batch_id")],
    "curation": [c for c in CURATION.fieldNames() if c not in ("assistance_id", "batch_id")],
}
PART = {FACT_TABLE: "year", "grant_state": "bucket", "curation": None}


def differing_grants(held: DataFrame, expected: DataFrame, columns: list[str], part: str | None) -> DataFrame:
    """Grants whose rows in ``held`` are missing, superfluous, repeated or different from ``expected``.

    Columns: ``assistance_id``, the number of rows on either side (``n_held``, ``n_expected``) and
    ``parts``, the partitions that hold or should hold them. One shuffle of both sides.
    """
    place = F.lit(None).cast("int") if part is None else F.col(part)

    def side(rows: DataFrame, is_held: bool) -> DataFrame:
        return rows.select("assistance_id", F.lit(is_held).alias("_held"), place.alias("_part"),
                           F.struct(*columns, place.alias("_at")).alias("_row"))

    # Rows are dealt out before they are grouped, so each travels once and not as both the least and the greatest.
    return (side(held, True).unionByName(side(expected, False)).repartition("assistance_id").groupBy("assistance_id")
            .agg(F.count_if("_held").alias("n_held"), F.count_if(~F.col("_held")).alias("n_expected"),
                 F.min("_row").alias("_least"), F.max("_row").alias("_greatest"), F.collect_set("_part").alias("parts"))
            .where((F.col("n_held") != F.col("n_expected")) | (F.col("_least") != F.col("_greatest")))
            .drop("_least", "_greatest"))


def expected_tables(mart: Mart, src: Sources, commit: Row, work: str) -> dict[str, DataFrame]:
    """Facts, grant state and curation as the source and the landed records in the mart imply them.

    All three are views of one table, written to the new folder ``work``. The extract counts up to the committed cursor. Dimensions are taken as committed, so surrogate keys stay.
    """
    extract = with_version_columns(latest_grant_version(src.assistance(), committed_cursor(commit)))
    landed = mart.read("grant_state", commit).where(F.col("feed_landed_at").isNotNull())
    # At equal change times the loader keeps what it held first: a landed record still held came before the extracted one.
    order = [F.col("updated_at").desc(), F.col("feed_landed_at").isNotNull().desc(), *GRANT_VERSION_ORDER[1:]]
    grants = latest_per_key(extract.select(*RECORD_COLUMNS).unionByName(landed.select(*RECORD_COLUMNS)),
                            "assistance_id", order)
    routed = (route_grants(grants, beneficiaries_latest(src), localities_homologated(src), src.programmes())
              .withColumn("vulnerability_index", vulnerability_index(F.col("vulnerability_raw"))))
    keyed = with_keys(routed, *(mart.read(t, commit) for t in ("dim_beneficiary", "dim_locality", "dim_programme", "dim_date")))
    outcome = F.when((F.col("outcome") == ACCEPTED) & ~F.col("_resolved"), F.lit(UNRESOLVED_KEY)).otherwise(F.col("outcome"))
    keyed.withColumn("outcome", outcome).write.parquet(work)
    state = mart.spark.read.parquet(work)
    return {FACT_TABLE: shape_facts(state.where(F.col("outcome") == ACCEPTED), ""),
            "grant_state": state.withColumn("bucket", state_bucket()),
            "curation": state.where(F.col("outcome").isin(*CURATION_REASONS)).withColumn("reason", F.col("outcome"))}


def repair_mart(mart: Mart, src: Sources, batch_id: str) -> Row:
    """Compare the whole mart with its source and publish the corrections as one batch.

    Only partitions with a fault are written again. Without a fault nothing is
    written, and the last commit is returned.
    """
    commit = mart.commit_of(batch_id)
    if commit is not None:
        return commit
    commit = mart.last_commit()
    work = fresh_folder(mart.spark, "expected")
    expected = expected_tables(mart, src, commit, work)
    held = {t: mart.read(t, commit) for t in COMPARED}
    held["grant_state"] = held["grant_state"].withColumn("bucket", state_bucket())
    wrong = {t: differing_grants(held[t], expected[t], COMPARED[t], PART[t]).persist() for t in COMPARED}
    try:
        faulty = {t for t in wrong if not wrong[t].isEmpty()}
        if not faulty:
            return commit

        def correct(writer: BatchWriter, _: Row) -> tuple:
            writer.outputs.update({k: p for k, p in writer.old.items() if k.split("/")[0] not in (*COMPARED, "daily_totals")})
            for table, part in PART.items():
                ids = wrong[table].select("assistance_id")
                right = expected[table].join(ids, "assistance_id", "left_semi").withColumn("batch_id", F.lit(batch_id))
                columns = [*held[table].columns]
                if part is not None:
                    touched = {r[0] for r in wrong[table].select(F.explode("parts")).distinct().collect()}
                    kept = mart.read(table, commit, parts=touched)
                    kept = kept if part in kept.columns else kept.withColumn(part, state_bucket())
                    writer.stage_parts(table, kept.join(ids, "assistance_id", "left_anti").select(*columns)
                                       .unionByName(right.select(*columns)), touched)
                elif table in faulty:
                    writer.stage(table, held[table].join(ids, "assistance_id", "left_anti").select(*columns)
                                 .unionByName(right.select(*columns)))
                else:
                    writer.outputs[table] = writer.old[table]
            if Mart.parts_of(writer.old, "daily_totals"):
                years = {r[0] for r in wrong[FACT_TABLE].select(F.explode("parts")).distinct().collect()}
                stage_daily_totals(writer, commit, batch_id, years, wrong[FACT_TABLE].select("assistance_id"))
            had, has = F.col("n_held") > 0, F.col("n_expected") > 0
            counts = wrong[FACT_TABLE].agg(F.count_if(has & ~had).alias("rows_inserted"),
                                           F.count_if(has & had).alias("rows_updated"),
                                           F.count_if(~has & had).alias("rows_removed")).first().asDict()
            return committed_cursor(commit), counts

        return publish_batch(mart, batch_id, correct)
    finally:
        for rows in wrong.values():
            rows.unpersist()
        storage.remove(mart.spark, work)
