"""Whole mart loads: first load, nightly increments, landed files, replays, audits.

Every job writes a fresh mart below the session's shared work folder
(``spark.checkpoint.dir``) and returns what a reader of that mart sees.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardon.functions.cursor import Cursor
from cardon.operators.dimensions import (BENEFICIARY_ATTRS, attribute_changes, beneficiary_members, date_members,
                                         locality_members, programme_members, upsert_dimension, with_surrogate_keys)
from cardon.operators.facts import FACT_COLUMNS, resolve_keys
from cardon.operators.homologate import canonical_programme
from cardon.operators.keys import assign_keys
from cardon.operators.routing import ACCEPTED, UNRESOLVED_KEY
from cardon.operators.versions import latest_beneficiary_version, latest_grant_version, latest_per_key
from cardon.plans.extraction import HISTORICAL_BOUND
from cardon.plans.feeds import landed_input
from cardon.plans.mart import (FACT_TABLE, MART_TABLES, RECORD_VERSION_ORDER, ExtractInput, LoadOptions, Mart,
                               feed_records, load_batch)
from cardon.plans.model import (LATEST_BENEFICIARIES_SQL, LOCALITIES_HOMOLOGATED_SQL, ROUTED_GRANTS_SQL,
                                VULNERABILITY_INDEX_SQL, _WS, _clean_sql, beneficiaries_latest, localities_homologated,
                                routed_grants, routed_grants_sql)
from cardon.session import fresh_folder
from cardon.sources import feed as FD
from cardon.sources import jdbc
from cardon.sources.tables import ASSISTANCE, Sources

TOTAL = "decimal(38,4)"


def new_mart(spark: SparkSession, label: str = "mart") -> Mart:
    return Mart(spark, fresh_folder(spark, label))


def end_of_day(day: dt.date) -> Cursor:
    """Every row changed on or before ``day``."""
    return Cursor(dt.datetime.combine(day, dt.time(23, 59, 59, 999999)))


# --- loads ------------------------------------------------------------------------------------

def run_full_load(mart: Mart, src: Sources, batch_id: str = "b1", bound: Cursor | None = HISTORICAL_BOUND):
    """First load of an empty mart: every grant version up to ``bound`` (None: all rows)."""
    return load_batch(mart, src, batch_id, ExtractInput(upper=bound))


# Reference SQL (DuckDB): the first load's facts, keys numbered by ascending natural key.
_BOUNDED_ROUTED_SQL = routed_grants_sql("WHERE updated_at <= TIMESTAMP '2025-06-30 23:59:59'")

FULL_LOAD_MART_SQL = _BOUNDED_ROUTED_SQL + f""",
bk AS (SELECT b.beneficiary_id, row_number() OVER (ORDER BY b.beneficiary_id) AS beneficiary_sk
       FROM b JOIN l ON b.locality_id = l.locality_id WHERE l.province_code = 1),
lk AS (SELECT locality_id, row_number() OVER (ORDER BY locality_id) AS locality_sk FROM l WHERE province_code = 1),
pk AS (SELECT programme_code, row_number() OVER (ORDER BY programme_code) AS programme_sk FROM programmes)
SELECT f.assistance_id, CAST(bk.beneficiary_sk AS BIGINT) AS beneficiary_sk, CAST(lk.locality_sk AS BIGINT) AS locality_sk,
       CAST(pk.programme_sk AS BIGINT) AS programme_sk, CAST(strftime(f.granted_at, '%Y%m%d') AS INTEGER) AS date_sk,
       f.beneficiary_id, f.locality_id, f.programme_canonical AS programme_code, f.amount,
       CASE WHEN vulnerability_raw IS NOT NULL THEN {VULNERABILITY_INDEX_SQL} END AS vulnerability_index,
       f.status, f.updated_at, f.year, 'b1' AS batch_id
FROM f JOIN bk ON f.beneficiary_id = bk.beneficiary_id JOIN lk ON f.locality_id = lk.locality_id
       JOIN pk ON f.programme_canonical = pk.programme_code"""

# Reference SQL (DuckDB): facts and money per grant year of the first load.
WRITE_FACT_PARTITIONED_SQL = _BOUNDED_ROUTED_SQL + """
SELECT year, COUNT(*) AS n_facts, CAST(SUM(amount) AS DECIMAL(38,4)) AS total_amount FROM f GROUP BY year"""


def full_load_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """First full load up to the end of June 2025: dimensions, facts, curation and audit."""
    mart = new_mart(spark)
    run_full_load(mart, Sources(spark, source_dir))
    return mart.facts()


def export_mart_jdbc(spark: SparkSession, source_dir: str, url: str | None = None, table: str = "mart_fact",
                     connections: int = 8, driver: str | None = None) -> DataFrame:
    """The first load's fact table exported to a database table; the rows read back from it.

    ``url`` defaults to the session setting ``cardon.export.jdbc.url`` and,
    when that is unset, to an in-memory database private to this process.
    At most ``connections`` connections write and read concurrently.
    """
    url, driver = jdbc.resolve_target(spark, url, driver)
    mart = new_mart(spark)
    run_full_load(mart, Sources(spark, source_dir))
    jdbc.write_table(mart.facts(), url, table, connections, driver)
    return jdbc.read_table(spark, url, table, "assistance_id", connections, driver).select(*FACT_COLUMNS)


def incremental_load_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first load, then a nightly batch of every change after its committed cursor."""
    src = Sources(spark, source_dir)
    mart = new_mart(spark)
    run_full_load(mart, src, "b1")
    load_batch(mart, src, "b2", ExtractInput())
    return mart.facts()


def rerun_committed_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first load run twice with one batch id: the repeat writes nothing."""
    src = Sources(spark, source_dir)
    mart = new_mart(spark)
    run_full_load(mart, src, "b1")
    run_full_load(mart, src, "b1")
    return mart.facts()


def load_landed_files(spark: SparkSession, source_dir: str) -> tuple[Mart, Sources]:
    """A mart after the first load ('b1') and one batch of all landed office files ('b3')."""
    src = Sources(spark, source_dir)
    mart = new_mart(spark)
    run_full_load(mart, src, "b1")
    load_batch(mart, src, "b3", landed_input(spark, src.assistance_feed()))
    return mart, src


def feed_batch_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first load, then all landed office files loaded as one batch."""
    return load_landed_files(spark, source_dir)[0].facts()


def reprocess_quarantine(mart: Mart, src: Sources, batch_id: str) -> Row:
    """Read the quarantined lines again with the local number notation and load what is recovered.

    Recovered lines leave the quarantine. Lines that are still unreadable stay, with the reason that
    now applies. A committed batch is not run again.
    """
    done = mart.commit_of(batch_id)
    if done is not None:
        return done
    held = mart.read("feed_quarantine")
    again = landed_input(mart.spark, held.drop("reason", "batch_id"), local_notation=True)
    same = again.quarantine.join(held.select("file_name", "line_no", "reason"), ["file_name", "line_no", "reason"], "left_semi")
    changed = held.join(same.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    return load_batch(mart, src, batch_id, replace(again, released=changed))


def quarantine_reprocess_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart after landed files, once the amounts that offices wrote in local notation are recovered."""
    mart, src = load_landed_files(spark, source_dir)
    reprocess_quarantine(mart, src, "b4")
    return mart.facts().select("assistance_id", "beneficiary_id", "programme_code", "date_sk", "amount", "status",
                               "updated_at", "batch_id")


def month_batches(year: int) -> list[tuple[str, Cursor]]:
    out = []
    for m in range(1, 13):
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append((f"m{m:02d}", end_of_day(nxt - dt.timedelta(days=1))))
    return out


def mart_snapshot(mart: Mart, batch_id: str) -> DataFrame:
    """Facts, their money and curation rows of the mart as committed by ``batch_id`` (one aggregate)."""
    commit = mart.commit_of(batch_id)
    rows = (mart.read(FACT_TABLE, commit).select(F.lit(True).alias("_fact"), "amount")
            .unionByName(mart.read("curation", commit)
                         .select(F.lit(False).alias("_fact"), F.lit(None).cast("decimal(19,4)").alias("amount"))))
    return rows.agg(F.lit(batch_id).alias("batch_id"), F.count_if("_fact").alias("n_facts"),
                    F.sum("amount").cast(TOTAL).alias("total_amount"),
                    F.count_if(~F.col("_fact")).alias("n_curated"))


def replay_by_month(mart: Mart, src: Sources, year: int = 2025, options: LoadOptions | None = None) -> Iterator[str]:
    """Loads everything before ``year`` ('m00'), then each of its months as a batch; yields each id once committed."""
    load_batch(mart, src, "m00", ExtractInput(upper=end_of_day(dt.date(year - 1, 12, 31))), options)
    yield "m00"
    for batch_id, upper in month_batches(year):
        load_batch(mart, src, batch_id, ExtractInput(upper=upper), options)
        yield batch_id


def replay_monthly_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """A load up to 2024, then 2025 replayed as twelve monthly batches; the mart after each."""
    mart = new_mart(spark)
    snapshots = [mart_snapshot(mart, batch_id) for batch_id in replay_by_month(mart, Sources(spark, source_dir))]
    return reduce(DataFrame.unionByName, snapshots)


def maintain_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals per locality, programme and day, kept current through the monthly batches of 2025."""
    mart = new_mart(spark)
    for _ in replay_by_month(mart, Sources(spark, source_dir), options=LoadOptions(daily_totals=True)):
        pass
    return mart.read("daily_totals")


def partition_changes(mart: Mart, before: Row | None, after: Row) -> DataFrame:
    """Per fact year, what the batch committed as ``after`` did to its partition.

    Only partitions whose folder changed are compared fact by fact; the others are counted.
    """
    old, new = (Mart.parts_of(Mart.outputs_of(c), FACT_TABLE) for c in (before, after))
    touched = {y for y in old.keys() | new.keys() if old.get(y) != new.get(y)}

    def facts(commit: Row | None, years: set, batch: str) -> DataFrame:
        return (mart.read(FACT_TABLE, commit, resolve=False, parts=years)
                .select("year", "assistance_id", F.col("batch_id").alias(batch)))

    was, now = F.col("_was").isNotNull(), F.col("_now").isNotNull()
    compared = facts(before, touched, "_was").join(facts(after, touched, "_now"), ["year", "assistance_id"], "full_outer")
    kept = facts(after, new.keys() - touched, "_now").withColumn("_was", F.col("_now"))
    counts = compared.unionByName(kept).groupBy("year").agg(
        F.count_if(now & ~was).alias("n_gained"), F.count_if(was & ~now).alias("n_lost"),
        F.count_if(was & now & (F.col("_was") != F.col("_now"))).alias("n_replaced"), F.count_if(now).alias("n_facts"))
    return counts.select(F.lit(after["batch_id"]).alias("batch_id"), "year",
                         (F.col("n_gained") + F.col("n_lost") + F.col("n_replaced") > 0).alias("rewritten"),
                         "n_gained", "n_lost", "n_replaced", "n_facts")


def fact_partition_rewrites(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far back the monthly batches of 2025 reach: the fact years that each one rewrote or kept."""
    mart, report = new_mart(spark), fresh_folder(spark, "partition-changes")
    before = None
    for batch_id in replay_by_month(mart, Sources(spark, source_dir)):
        after = mart.commit_of(batch_id)
        partition_changes(mart, before, after).write.mode("append").parquet(report)
        before = after
    return spark.read.parquet(report)


def yearly_batches(first: int, last: int) -> list[tuple[str, Cursor]]:
    return [(f"y{y}", end_of_day(dt.date(y, 12, 31))) for y in range(first, last + 1)]


def audit_counts(mart: Mart) -> DataFrame:
    return (mart.audit().where(F.col("status") == "SUCCEEDED")
            .select("batch_id", "rows_in", "rows_accepted", "rows_out_of_scope", "rows_curated", "rows_inserted",
                    "rows_updated", "rows_removed"))


def audit_run_counts(spark: SparkSession, source_dir: str, first: int = 2018, last: int = 2025) -> DataFrame:
    """One batch per change year from an empty mart; the audit counts of each."""
    src = Sources(spark, source_dir)
    mart = new_mart(spark)
    for batch_id, upper in yearly_batches(first, last):
        load_batch(mart, src, batch_id, ExtractInput(upper=upper))
    return audit_counts(mart)


def write_fact_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first load's facts, written partitioned by year, read back per year."""
    mart = new_mart(spark)
    run_full_load(mart, Sources(spark, source_dir))
    return (mart.read(FACT_TABLE).groupBy("year")
            .agg(F.count("*").alias("n_facts"), F.sum("amount").cast(TOTAL).alias("total_amount")))


def committed_tables(mart: Mart) -> DataFrame:
    """(mart_table, batch_id, n_rows) of the version readers see."""
    commit = mart.last_commit()
    frames = [mart.read(t, commit).agg(F.count("*").alias("n_rows"))
              .select(F.lit(t).alias("mart_table"), F.lit(commit["batch_id"]).alias("batch_id"), "n_rows")
              for t in MART_TABLES]
    return reduce(DataFrame.unionByName, frames)


# --- dimensions, keys and facts from empty ------------------------------------------------------

# Reference SQL (DuckDB): the locality dimension built from empty as batch 'b1'.
DIM_LOCALITY_SQL = f"""
WITH l AS ({LOCALITIES_HOMOLOGATED_SQL})
SELECT CAST(row_number() OVER (ORDER BY locality_id) AS BIGINT) AS locality_sk, locality_id,
       {_clean_sql('locality_name')} AS locality_name, {_clean_sql('department')} AS department,
       province_name AS province, 'b1' AS batch_id
FROM l WHERE province_code = 1"""


def dim_locality(spark: SparkSession, source_dir: str, batch_id: str = "b1") -> DataFrame:
    """The locality dimension: in-scope localities, cleaned names, keys by ascending id."""
    members = locality_members(localities_homologated(Sources(spark, source_dir)))
    return with_surrogate_keys(members, "locality_id", "locality_sk", batch_id)


# Reference SQL (DuckDB): the beneficiary dimension built from empty as batch 'b1'.
DIM_BENEFICIARY_SQL = f"""
WITH b AS ({LATEST_BENEFICIARIES_SQL}), l AS ({LOCALITIES_HOMOLOGATED_SQL})
SELECT CAST(row_number() OVER (ORDER BY b.beneficiary_id) AS BIGINT) AS beneficiary_sk, b.beneficiary_id,
       {_clean_sql('b.full_name')} AS beneficiary_name,
       NULLIF(regexp_replace(b.document_number, '[{_WS[1:-1]}.]', '', 'g'), '') AS document_number,
       b.sex, b.birth_date, b.locality_id,
       CASE WHEN vulnerability_raw IS NOT NULL THEN {VULNERABILITY_INDEX_SQL} END AS vulnerability_index,
       'b1' AS batch_id
FROM b JOIN l ON b.locality_id = l.locality_id WHERE l.province_code = 1"""


def dim_beneficiary(spark: SparkSession, source_dir: str, batch_id: str = "b1") -> DataFrame:
    """The beneficiary dimension: current in-scope people, cleaned, with the normalised index."""
    src = Sources(spark, source_dir)
    members = beneficiary_members(beneficiaries_latest(src), localities_homologated(src))
    return with_surrogate_keys(members, "beneficiary_id", "beneficiary_sk", batch_id)


# Reference SQL (DuckDB): the programme dimension built from empty as batch 'b1'.
DIM_PROGRAMME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY programme_code) AS BIGINT) AS programme_sk, programme_code, programme_name,
       category, kind, 'b1' AS batch_id
FROM programmes"""


def dim_programme(spark: SparkSession, source_dir: str, batch_id: str = "b1") -> DataFrame:
    """The programme dimension: the whole catalogue, keys by ascending code."""
    members = programme_members(Sources(spark, source_dir).programmes())
    return with_surrogate_keys(members, "programme_code", "programme_sk", batch_id)


def accepted_dates(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("outcome") == ACCEPTED).select(F.to_date("granted_at").alias("grant_date"))


# Reference SQL (DuckDB): every day from the first to the last accepted grant.
DIM_DATE_SQL = ROUTED_GRANTS_SQL + """,
span AS (SELECT MIN(CAST(granted_at AS DATE)) AS lo, MAX(CAST(granted_at AS DATE)) AS hi FROM f),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date
         FROM span WHERE lo IS NOT NULL)
SELECT CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS INTEGER) AS date_sk,
       calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, CAST(isodow(calendar_date) AS INTEGER) AS iso_weekday
FROM days"""


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar day between the first and last accepted grant."""
    return date_members(accepted_dates(routed_grants(Sources(spark, source_dir))))


# Reference SQL (DuckDB): accepted current grants with keys numbered by ascending natural key.
RESOLVE_FACT_KEYS_SQL = ROUTED_GRANTS_SQL + """,
bk AS (SELECT b.beneficiary_id, row_number() OVER (ORDER BY b.beneficiary_id) AS beneficiary_sk
       FROM b JOIN l ON b.locality_id = l.locality_id WHERE l.province_code = 1),
lk AS (SELECT locality_id, row_number() OVER (ORDER BY locality_id) AS locality_sk FROM l WHERE province_code = 1),
pk AS (SELECT programme_code, row_number() OVER (ORDER BY programme_code) AS programme_sk FROM programmes)
SELECT f.assistance_id, CAST(bk.beneficiary_sk AS BIGINT) AS beneficiary_sk, CAST(lk.locality_sk AS BIGINT) AS locality_sk,
       CAST(pk.programme_sk AS BIGINT) AS programme_sk, CAST(strftime(f.granted_at, '%Y%m%d') AS INTEGER) AS date_sk
FROM f JOIN bk ON f.beneficiary_id = bk.beneficiary_id JOIN lk ON f.locality_id = lk.locality_id
       JOIN pk ON f.programme_canonical = pk.programme_code"""


def resolve_fact_keys(spark: SparkSession, source_dir: str, side_dir: str | None = None) -> DataFrame:
    """Accepted grants with the surrogate keys of their four dimensions.

    Grants that miss a key go to ``side_dir``/curation with reason UNRESOLVED_KEY. Without ``side_dir`` a new
    work folder is used.
    """
    src = Sources(spark, source_dir)
    routed = routed_grants(src)
    resolved, unresolved = resolve_keys(routed.where(F.col("outcome") == ACCEPTED), dim_beneficiary(spark, source_dir),
                               dim_locality(spark, source_dir), dim_programme(spark, source_dir),
                               date_members(accepted_dates(routed)))
    (unresolved.select(*(f.name for f in ASSISTANCE.fields), F.lit(UNRESOLVED_KEY).alias("reason"))
     .write.parquet(os.path.join(side_dir or fresh_folder(spark, "resolve-keys"), "curation")))
    return resolved.select("assistance_id", "beneficiary_sk", "locality_sk", "programme_sk", "date_sk")


# --- merges ------------------------------------------------------------------------------------

COMPARED = ["beneficiary_id", "programme_canonical", "amount", "granted_at", "status"]


def diff_labels(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """INSERT, UNCHANGED, UPDATE or STALE per incoming grant against the loaded versions.

    Both sides carry programme_canonical; NULL equals NULL in comparisons.
    """
    t = target.select("assistance_id", F.lit(True).alias("_t"), F.col("updated_at").alias("target_updated_at"),
                      *[F.col(c).alias(f"t_{c}") for c in COMPARED])
    i = incoming.select("assistance_id", F.col("updated_at").alias("incoming_updated_at"),
                        *[F.col(c).alias(f"i_{c}") for c in COMPARED])
    same = reduce(lambda a, b: a & b, [F.col(f"t_{c}").eqNullSafe(F.col(f"i_{c}")) for c in COMPARED])
    label = (F.when(F.col("_t").isNull(), F.lit("INSERT"))
             .when(same, F.lit("UNCHANGED"))
             .when(F.col("incoming_updated_at") > F.col("target_updated_at"), F.lit("UPDATE"))
             .otherwise(F.lit("STALE")))
    return (i.join(t, "assistance_id", "left")
            .select("assistance_id", label.alias("label"), "target_updated_at", "incoming_updated_at"))


def latest_feed_records(feed: DataFrame) -> DataFrame:
    """One valid landed record per grant: later change, landing, file and line win."""
    records = feed_records(FD.valid_records(FD.parse_lines(feed)))
    return latest_per_key(records, "assistance_id", RECORD_VERSION_ORDER)


def diff_batch(spark: SparkSession, source_dir: str, bound: Cursor = HISTORICAL_BOUND) -> DataFrame:
    """Landed records labelled against the grant versions loaded up to ``bound``."""
    src = Sources(spark, source_dir)
    programmes = src.programmes()
    target = canonical_programme(latest_grant_version(src.assistance(), bound), programmes, keep=())
    incoming = canonical_programme(latest_feed_records(src.assistance_feed()), programmes, keep=())
    return diff_labels(target, incoming)


# Reference SQL (DuckDB): facts over all versions; those changed after the first load come from the second batch.
UPSERT_FACT_SQL = ROUTED_GRANTS_SQL + """
SELECT assistance_id, beneficiary_id, programme_canonical AS programme_code, amount, updated_at,
       CASE WHEN updated_at > TIMESTAMP '2025-06-30 23:59:59' THEN 'b2' ELSE 'b1' END AS batch_id
FROM f"""


def upsert_fact(spark: SparkSession, source_dir: str, bound: Cursor = HISTORICAL_BOUND) -> DataFrame:
    """The first load's facts merged with every later grant version, strictly newer wins."""
    src = Sources(spark, source_dir)
    mart = new_mart(spark)
    run_full_load(mart, src, "b1", bound)
    load_batch(mart, src, "b2", ExtractInput(lower=bound))
    return mart.facts().select("assistance_id", "beneficiary_id", "programme_code", "amount", "updated_at",
                               "batch_id")


def beneficiary_dimension_rows(src: Sources, as_of: dt.datetime | None = None) -> DataFrame:
    """Dimension rows of the registry as it stood at ``as_of`` (all rows when None)."""
    rows = src.beneficiaries()
    if as_of is not None:
        rows = rows.where(F.col("updated_at") <= F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"))
    return beneficiary_members(latest_beneficiary_version(rows), localities_homologated(src))


def upsert_dimension_job(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59)) -> DataFrame:
    """The beneficiary dimension as of ``as_of`` ('b1'), merged with the current registry ('b2')."""
    src = Sources(spark, source_dir)
    target = with_surrogate_keys(beneficiary_dimension_rows(src, as_of), "beneficiary_id", "beneficiary_sk", "b1")
    merged = upsert_dimension(target, beneficiary_dimension_rows(src), "beneficiary_id", "beneficiary_sk",
                              BENEFICIARY_ATTRS, "b2")
    return merged.select("beneficiary_sk", "beneficiary_id", "beneficiary_name", "locality_id",
                         "vulnerability_index", "batch_id")


def dimension_change_log(spark: SparkSession, source_dir: str,
                         as_of: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59)) -> DataFrame:
    """Beneficiary attributes the current registry overwrote in a dimension built as of ``as_of``.

    A type-1 dimension keeps no history, so this log is the audit trail of
    registry corrections: one row per member and changed attribute, with the
    old and new value and the batch that wrote the new one.
    """
    src = Sources(spark, source_dir)
    before = with_surrogate_keys(beneficiary_dimension_rows(src, as_of), "beneficiary_id", "beneficiary_sk", "b1")
    after = upsert_dimension(before, beneficiary_dimension_rows(src), "beneficiary_id", "beneficiary_sk",
                             BENEFICIARY_ATTRS, "b2")
    changes = attribute_changes(before, after, "beneficiary_id", BENEFICIARY_ATTRS)
    return (changes.join(after.select("beneficiary_id", "beneficiary_sk", "batch_id"), "beneficiary_id")
            .select("beneficiary_id", "beneficiary_sk", "attribute", "old_value", "new_value", "batch_id"))


BACKLOG_OLD_DAYS = 90


def curation_backlog(mart: Mart, src: Sources, old_days: int = BACKLOG_OLD_DAYS) -> DataFrame:
    """Open curation rows of the committed mart by reason and locality, with their age.

    Age is whole days from the record's change time to the mart's committed
    cursor. The locality is the beneficiary's current one (NULL when the
    beneficiary or locality is what is missing).
    """
    commit = mart.last_commit()
    as_of = commit["cursor_ts"] if commit is not None else None
    people = beneficiaries_latest(src).select("beneficiary_id", "locality_id")
    age = F.datediff(F.lit(as_of.date() if as_of else None).cast("date"), F.to_date("updated_at"))
    return (mart.read("curation", commit).join(people, "beneficiary_id", "left")
            .withColumn("age_days", age)
            .groupBy("reason", "locality_id")
            .agg(F.count("*").alias("n_open"), F.max("age_days").alias("oldest_days"),
                 F.avg("age_days").alias("mean_days"),
                 F.count_if(F.col("age_days") > old_days).alias("n_older"),
                 F.min("updated_at").alias("oldest_updated_at")))


def curation_backlog_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curation team's queue after the first load: open rows by reason and locality, oldest first."""
    mart = new_mart(spark)
    src = Sources(spark, source_dir)
    run_full_load(mart, src)
    return curation_backlog(mart, src)


def surrogate_keys_by_year(spark: SparkSession, beneficiaries: DataFrame, work: str) -> DataFrame:
    """Keys given batch by batch (one per change year); each batch's key map is written and read back."""
    years = [r[0] for r in beneficiaries.select(F.year("updated_at").alias("y")).distinct().orderBy("y").collect()]
    keyed = None
    for y in years:
        batch = beneficiaries.where(F.year("updated_at") == y).select("beneficiary_id")
        keys = assign_keys(batch, keyed.select("beneficiary_id", "beneficiary_sk") if keyed is not None else None,
                           "beneficiary_id", "beneficiary_sk")
        step = keys.where("is_new").select("beneficiary_id", "beneficiary_sk", F.lit(y).cast("int").alias("first_year"))
        if keyed is not None:
            step = keyed.unionByName(step)
        path = f"{work}/keys-{y}"
        step.write.parquet(path)
        keyed = spark.read.parquet(path)
    return keyed


# Reference SQL (DuckDB): people numbered by the year that first brought them, then by id.
SURROGATE_KEYS_ACROSS_BATCHES_SQL = """
WITH y AS (SELECT beneficiary_id, CAST(MIN(year(updated_at)) AS INTEGER) AS first_year FROM beneficiaries GROUP BY 1)
SELECT beneficiary_id, row_number() OVER (ORDER BY first_year, beneficiary_id) AS beneficiary_sk, first_year FROM y"""


def surrogate_keys_across_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Beneficiary keys assigned over yearly batches; a key never changes once given."""
    return surrogate_keys_by_year(spark, Sources(spark, source_dir).beneficiaries(),
                                  fresh_folder(spark, "keys"))

