"""The assistance mart on files: staged tables, a commit log and batch loads.

Layout below the mart folder::

    _audit/                       append-only run log, one small file per status row
    <table>/<batch>-a<attempt>/   a table staged at a fresh path per attempt
    fact_assistance/<batch>-a<attempt>/year=YYYY/
    grant_state/<batch>-a<attempt>-layer/  and  grant_state/<batch>-a<attempt>/bucket=N/
    feed_quarantine/<batch>-a<attempt>/month=YYYY-MM/

A batch is visible only through its SUCCEEDED audit row, which lists the
path of every table and of every part of the partitioned ones. Readers resolve that
row once and read all tables from it, so they never see two batches mixed;
a failed or stopped attempt leaves only unreferenced folders behind. A
later batch rewrites only the parts and tables in which something changes
and lists the old paths for the others.

``grant_state`` keeps the version and outcome of every grant ever routed, so
an equal or older record arriving later (from the extract, a landed file or
a replayed micro-batch) never changes the mart. Runs of neighbouring ids share a bucket:
new grants have neighbouring ids, so a nightly batch touches few buckets.
A batch writes the grants it changes to a folder of their own, a layer, which the buckets that hold them list after their earlier ones.
Readers take each grant from its last layer. Buckets with ``MAX_LAYERS`` layers are written anew as one. ``curation`` follows the same layers.
``beneficiary_place`` keeps where everybody lived and how vulnerable they were, to find the grants of those for
whom that changed.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field
from functools import reduce
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.functions.cursor import Cursor
from cardon.operators import extract as X
from cardon.operators.dimensions import (BENEFICIARY_ATTRS, LOCALITY_ATTRS, PROGRAMME_ATTRS, beneficiary_members,
                                         date_members, locality_members, programme_members, upsert_dimension)
from cardon.operators.facts import VERSION_COLUMNS, conform_fact_daily, shape_facts, with_keys, with_version_columns
from cardon.operators.key_ranges import differing_ranges, within
from cardon.operators.normalize import vulnerability_index
from cardon.operators.routing import ACCEPTED, CURATION_REASONS, OUT_OF_SCOPE, UNRESOLVED_KEY, route_grants
from cardon.operators.versions import GRANT_VERSION_ORDER, latest_per_key
from cardon.plans import storage
from cardon.plans.model import beneficiaries_latest, localities_homologated
from cardon.plans.runlog import FAILED, RUNNING, SUCCEEDED
from cardon.sources.tables import ASSISTANCE, OUTPUT_ENTRY, Sources

# --- schemas of the mart's tables --------------------------------------------------------------

AUDIT = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("run_seq", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampType()), T.StructField("cursor_ts", T.TimestampNTZType()),
    T.StructField("cursor_id", T.LongType()), T.StructField("rows_in", T.LongType()),
    T.StructField("rows_accepted", T.LongType()), T.StructField("rows_out_of_scope", T.LongType()),
    T.StructField("rows_curated", T.LongType()), T.StructField("rows_retried", T.LongType()),
    T.StructField("rows_inserted", T.LongType()), T.StructField("rows_updated", T.LongType()),
    T.StructField("rows_removed", T.LongType()), T.StructField("rows_quarantined", T.LongType()),
    T.StructField("error", T.StringType()), T.StructField("outputs", T.ArrayType(OUTPUT_ENTRY)),
    T.StructField("withdrawn_batch", T.StringType()),
])

COUNT_FIELDS = ["rows_in", "rows_accepted", "rows_out_of_scope", "rows_curated", "rows_retried", "rows_inserted",
                "rows_updated", "rows_removed", "rows_quarantined"]

# A grant record as loaded: the extract's columns plus where a landed-file
# line came from (NULL for extract rows).
RECORD = T.StructType(ASSISTANCE.fields + [
    T.StructField("feed_landed_at", T.TimestampNTZType()), T.StructField("feed_file_name", T.StringType()),
    T.StructField("feed_line_no", T.IntegerType())])
RECORD_COLUMNS = [f.name for f in RECORD.fields]

# Versions of one grant: later change, then later landing, file and line,
# then the extract's own tie-breaks.
RECORD_VERSION_ORDER = ["updated_at", "feed_landed_at", "feed_file_name", "feed_line_no"] + GRANT_VERSION_ORDER[1:]


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


DIM_LOCALITY = _s(("locality_sk", T.LongType()), ("locality_id", T.IntegerType()), ("locality_name", T.StringType()),
                  ("department", T.StringType()), ("province", T.StringType()), ("batch_id", T.StringType()))
DIM_BENEFICIARY = _s(("beneficiary_sk", T.LongType()), ("beneficiary_id", T.LongType()),
                     ("beneficiary_name", T.StringType()), ("document_number", T.StringType()),
                     ("sex", T.StringType()), ("birth_date", T.DateType()), ("locality_id", T.IntegerType()),
                     ("vulnerability_index", T.DecimalType(3, 2)), ("batch_id", T.StringType()))
DIM_PROGRAMME = _s(("programme_sk", T.LongType()), ("programme_code", T.StringType()),
                   ("programme_name", T.StringType()), ("category", T.StringType()), ("kind", T.StringType()),
                   ("batch_id", T.StringType()))
DIM_DATE = _s(("date_sk", T.IntegerType()), ("calendar_date", T.DateType()), ("year", T.IntegerType()),
              ("quarter", T.IntegerType()), ("month", T.IntegerType()), ("iso_weekday", T.IntegerType()),
              ("batch_id", T.StringType()))
FACT_FILE = _s(("assistance_id", T.LongType()), ("beneficiary_sk", T.LongType()), ("locality_sk", T.LongType()),
               ("programme_sk", T.LongType()), ("date_sk", T.IntegerType()), ("beneficiary_id", T.LongType()),
               ("locality_id", T.IntegerType()), ("programme_code", T.StringType()),
               ("amount", T.DecimalType(19, 4)), ("vulnerability_index", T.DecimalType(3, 2)),
               ("status", T.StringType()), ("updated_at", T.TimestampNTZType()), ("batch_id", T.StringType()),
               ("feed_landed_at", T.TimestampNTZType()), ("feed_file_name", T.StringType()),
               ("feed_line_no", T.IntegerType()))
CURATION = T.StructType(RECORD.fields + [T.StructField("reason", T.StringType()),
                                         T.StructField("batch_id", T.StringType())])
# The whole record and what it was routed by, so a grant can follow its beneficiary later.
GRANT_STATE = T.StructType([*RECORD.fields, *_s(
    ("locality_id", T.IntegerType()), ("province_code", T.IntegerType()), ("vulnerability_index", T.DecimalType(3, 2)),
    ("programme_canonical", T.StringType()), ("outcome", T.StringType()), ("batch_id", T.StringType())).fields])
FEED_QUARANTINE = _s(("file_name", T.StringType()), ("line_no", T.IntegerType()),
                     ("landed_at", T.TimestampNTZType()), ("reason", T.StringType()), ("line", T.StringType()),
                     ("batch_id", T.StringType()))

BENEFICIARY_PLACE = _s(("beneficiary_id", T.LongType()), ("locality_id", T.IntegerType()),
                       ("province_code", T.IntegerType()), ("vulnerability_index", T.DecimalType(3, 2)))

DAILY_TOTALS = _s(("locality_id", T.IntegerType()), ("programme_code", T.StringType()), ("grant_date", T.DateType()),
                  ("n_grants", T.LongType()), ("n_beneficiaries", T.LongType()), ("total_amount", T.DecimalType(38, 4)),
                  ("batch_id", T.StringType()))

FACT_TABLE = "fact_assistance"
TABLES: dict[str, T.StructType] = {
    "dim_locality": DIM_LOCALITY, "dim_beneficiary": DIM_BENEFICIARY, "dim_programme": DIM_PROGRAMME,
    "dim_date": DIM_DATE, FACT_TABLE: FACT_FILE, "curation": CURATION, "grant_state": GRANT_STATE,
    "feed_quarantine": FEED_QUARANTINE, "beneficiary_place": BENEFICIARY_PLACE,
    "daily_totals": DAILY_TOTALS,
}
# Tables stored in parts, by the column that names the part.
PARTITIONED = {FACT_TABLE: "year", "grant_state": "bucket", "feed_quarantine": "month", "daily_totals": "year"}
# Runs of 2 ** ID_RUN_BITS neighbouring grant ids are dealt over the buckets. Fixed for the life of a mart.
ID_RUN_BITS, STATE_BUCKETS = 13, 256
# Layers that a bucket of ``grant_state`` may have, and what separates their folders in the run log.
MAX_LAYERS, NEXT_LAYER = 8, "\n"
# Every table is read again by later batches; zstd files are about a third smaller than Spark's default.
COMPRESSION = "zstd"
# What a layer says of each grant besides its state: whether the mart still has it, and the run that wrote it. Whole buckets don't.
LAYER = [T.StructField("_kept", T.BooleanType()), T.StructField("_run_seq", T.LongType())]
# The fate of a grant that its source no longer has.
DELETED = "DELETED"
MART_TABLES = ["dim_locality", "dim_beneficiary", "dim_programme", "dim_date", FACT_TABLE, "curation"]


class BatchFailed(RuntimeError):
    """A batch attempt failed; its FAILED audit row has been written."""


@dataclass
class Mart:
    """A mart folder: its run log and the committed version of each table."""

    spark: SparkSession
    root: str

    @property
    def audit_path(self) -> str:
        return os.path.join(self.root, "_audit")

    def audit(self) -> DataFrame:
        return self.spark.read.schema(AUDIT).parquet(self.audit_path) if storage.exists(self.spark, self.audit_path) \
            else self.spark.createDataFrame([], AUDIT)

    def append_audit(self, row: dict) -> None:
        values = {f.name: row.get(f.name) for f in AUDIT.fields}
        (self.spark.createDataFrame([values], AUDIT).coalesce(1)
         .write.mode("append").parquet(self.audit_path))

    def last_commit(self) -> Row | None:
        return (self.audit().where(F.col("status") == SUCCEEDED)
                .orderBy(F.col("run_seq").desc()).limit(1).first())

    def commit_of(self, batch_id: str) -> Row | None:
        return (self.audit().where((F.col("status") == SUCCEEDED) & (F.col("batch_id") == batch_id))
                .orderBy(F.col("run_seq").desc()).limit(1).first())

    def commit_before(self, commit: Row) -> Row | None:
        return (self.audit().where((F.col("status") == SUCCEEDED) & (F.col("run_seq") < commit["run_seq"]))
                .orderBy(F.col("run_seq").desc()).limit(1).first())

    def next_attempt(self, batch_id: str) -> int:
        last = self.audit().where(F.col("batch_id") == batch_id).agg(F.max("attempt")).first()[0]
        return 1 if last is None else int(last) + 1

    def next_run_seq(self) -> int:
        last = self.audit().agg(F.max("run_seq")).first()[0]
        return 1 if last is None else int(last) + 1

    @staticmethod
    def outputs_of(commit: Row | None) -> dict[str, str]:
        if commit is None or commit["outputs"] is None:
            return {}
        return {o["table"]: o["path"] for o in commit["outputs"]}

    @staticmethod
    def parts_of(outputs: dict[str, str], table: str) -> dict[str, str]:
        """The path of every part of a partitioned table, by its value."""
        prefix = f"{table}/{PARTITIONED[table]}="
        return {k[len(prefix):]: p for k, p in outputs.items() if k.startswith(prefix)}

    def read(self, table: str, commit: Row | None = None, resolve: bool = True, parts: set | None = None) -> DataFrame:
        """A table as of ``commit`` (default: the last commit); empty before the first.

        ``parts`` limits a partitioned table to these parts.
        """
        commit = self.last_commit() if commit is None and resolve else commit
        outputs = self.outputs_of(commit)
        if table in PARTITIONED:
            wanted = None if parts is None else {str(v) for v in parts}
            found = {v: p for v, p in self.parts_of(outputs, table).items() if wanted is None or v in wanted}
            if table == FACT_TABLE:
                return self._read_facts(found)
            if table == "grant_state":
                return self.read_state(commit, parts)
            paths = sorted(found.values())
        else:
            paths = [outputs[table]] if table in outputs else []
            if table == "curation" and paths and NEXT_LAYER in paths[0]:
                return self._read_curation(*paths[0].split(NEXT_LAYER))
        schema = TABLES[table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self._nothing(schema)

    def _read_facts(self, years: dict[str, str]) -> DataFrame:
        frames = [self.spark.read.schema(FACT_FILE).parquet(p).withColumn("year", F.lit(int(y)))
                  for y, p in sorted(years.items())]
        empty = T.StructType(FACT_FILE.fields + [T.StructField("year", T.IntegerType())])
        return reduce(DataFrame.unionByName, frames) if frames else self._nothing(empty)

    def read_state(self, commit: Row | None, parts: set | None = None, columns: list[Column | str] | None = None) -> DataFrame:
        """``columns`` (default: all) of every grant's state as of ``commit``; among them must be the grant's id.

        They are taken before the layers are compared, so nothing else is shuffled.
        """
        columns, wanted = columns or GRANT_STATE.fieldNames(), None if parts is None else {str(v) for v in parts}
        found = {b: p.split(NEXT_LAYER) for b, p in self.parts_of(self.outputs_of(commit), "grant_state").items()
                 if wanted is None or b in wanted}
        if not found:
            return self._nothing(GRANT_STATE).select(*columns)
        buckets: dict[str, set[int]] = {}
        for bucket, folders in found.items():
            for folder in folders:
                buckets.setdefault(folder, set()).add(int(bucket))
        schema = T.StructType([*GRANT_STATE.fields, *LAYER])
        whole = sorted(f for f in buckets if os.path.basename(f).startswith("bucket="))
        frames = [self.spark.read.schema(schema).parquet(*whole)] if whole else []
        # A layer may hold grants of buckets that were written anew since.
        frames += [self.spark.read.schema(schema).parquet(f).where(state_bucket().isin(sorted(buckets[f])))
                   for f in sorted(buckets.keys() - set(whole))]
        rows = reduce(DataFrame.unionByName, [f.select(*columns, *[c.name for c in LAYER]) for f in frames])
        return _last_layer(rows) if any(len(f) > 1 for f in found.values()) else _held(rows)

    def _read_curation(self, first: str, *layers: str) -> DataFrame:
        """Open curation rows: those of a whole table, brought up to date by later layers of ``grant_state``."""
        rows = self.spark.read.schema(CURATION).parquet(first).withColumns({c.name: F.lit(None).cast(c.dataType) for c in LAYER})
        changed = (self.spark.read.schema(T.StructType([*GRANT_STATE.fields, *LAYER])).parquet(*layers)
                   .withColumn("_kept", F.col("_kept") & F.col("outcome").isin(*CURATION_REASONS))
                   .withColumnRenamed("outcome", "reason").select(*rows.columns))
        return _last_layer(rows.unionByName(changed))

    def _nothing(self, schema: T.StructType) -> DataFrame:
        """No rows, which Spark knows while planning: joins and unions with them cost no shuffle."""
        return self.spark.createDataFrame([], schema).limit(0)

    def facts(self, commit: Row | None = None) -> DataFrame:
        """The fact table in its published columns."""
        from cardon.operators.facts import FACT_COLUMNS
        return self.read(FACT_TABLE, commit).select(*FACT_COLUMNS)


# --- batch inputs ------------------------------------------------------------------------------

@dataclass
class ExtractInput:
    """Rows of the transactional extract with lower < (updated_at, id) <= upper.

    ``lower`` defaults to the committed cursor; without ``upper`` every later row is taken. ``find_deleted`` also looks for
    grants that the source no longer has: they leave the mart. With ``commit_upper`` the batch commits ``upper`` as its position,
    else that of the last row it read.
    """

    upper: Cursor | None = None
    lower: Cursor | None = None
    use_committed_cursor: bool = True
    look_back: dt.timedelta | None = None
    find_deleted: bool = False
    commit_upper: bool = False


@dataclass
class RecordInput:
    """Grant records supplied as a DataFrame (for instance parsed landed-file lines).

    ``released`` names lines (file_name, line_no, landed_at) that leave the quarantine, because
    they were read again; those still unreadable come back through ``quarantine``.
    """

    records: DataFrame
    rows_in: DataFrame | None = None
    quarantine: DataFrame | None = None
    released: DataFrame | None = None


@dataclass
class WithdrawalInput:
    """The grants that a committed batch changed and no later one did: they go back to what they were before it."""

    withdrawn: str


@dataclass
class LoadOptions:
    allowed_provinces: tuple[int, ...] = (1,)
    on_stage: Callable[[str], None] | None = None
    # Daily totals are kept from the first batch that asks for them.
    daily_totals: bool = False


def feed_records(valid: DataFrame) -> DataFrame:
    """Valid landed-file records in the grant record layout."""
    return valid.select(
        "assistance_id", "beneficiary_id", "programme_code", "amount", "granted_at", "updated_at", "status",
        F.lit(None).cast("string").alias("payment_channel"), F.lit(None).cast("string").alias("entered_by"),
        F.lit(None).cast("string").alias("notes"), F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
        F.col("landed_at").alias("feed_landed_at"), F.col("file_name").alias("feed_file_name"),
        F.col("line_no").alias("feed_line_no"))


def _held(rows: DataFrame) -> DataFrame:
    return rows.where(F.coalesce("_kept", F.lit(True))).drop(*[c.name for c in LAYER])


def _last_layer(rows: DataFrame) -> DataFrame:
    """Every grant as the last of its layers has it."""
    run = F.coalesce("_run_seq", F.lit(0))
    last = F.max(run).over(Window.partitionBy("assistance_id"))
    return _held(rows.withColumn("_last", last).where(run == F.col("_last")).drop("_last"))


def newer_than(a: str, b: str) -> Column:
    """Version of side ``a`` strictly after side ``b`` (columns prefixed ``a``/``b``).

    At equal change times landed records are told apart by their place in the files and extract
    rows by the extract's tie-breaks (later extraction first). A landed copy of an extract row
    changes nothing.
    """
    def version(p: str, columns: list[str]) -> Column:
        return F.struct(*[F.col(f"{p}{c}").alias(c) for c in columns])
    ua, ub = F.col(f"{a}updated_at"), F.col(f"{b}updated_at")
    landed_a, landed_b = F.col(f"{a}feed_landed_at").isNotNull(), F.col(f"{b}feed_landed_at").isNotNull()
    tie = (F.when(landed_a & landed_b, version(a, VERSION_COLUMNS) > version(b, VERSION_COLUMNS))
           .when(~landed_a & ~landed_b, version(a, GRANT_VERSION_ORDER[1:]) > version(b, GRANT_VERSION_ORDER[1:]))
           .otherwise(F.lit(False)))
    return (ua > ub) | ((ua == ub) & tie)


def _stage(on_stage: Callable[[str], None] | None, name: str) -> None:
    if on_stage is not None:
        on_stage(name)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class BatchWriter:
    """Stages the tables of one batch attempt and collects the paths that its commit will list."""

    mart: Mart
    run: str
    run_seq: int
    old: dict[str, str]
    outputs: dict[str, str] = field(default_factory=dict)
    persisted: list[DataFrame] = field(default_factory=list)
    scratch: list[str] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df``, persisted until the attempt ends."""
        self.persisted.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def land(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` of a source, read from it once and from the mart's folder from then on, until the attempt ends."""
        return self.compute(rows, name)

    def compute(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows``, computed once and read from the mart's folder from then on, until the attempt ends."""
        path = os.path.join(self.mart.root, "_landed", self.run, name)
        rows.write.parquet(path, compression=COMPRESSION)
        self.scratch.append(path)
        return self.mart.spark.read.schema(rows.schema).parquet(path)

    def stage(self, table: str, rows: DataFrame) -> None:
        path = os.path.join(self.mart.root, table, self.run)
        rows.select(*TABLES[table].fieldNames()).write.parquet(path, compression=COMPRESSION)
        self.outputs[table] = path

    def stage_parts(self, table: str, rows: DataFrame, touched: set, gathered: bool = False) -> None:
        """Writes the ``touched`` parts of a table from ``rows`` and keeps the paths of all others.

        ``gathered`` rows already lie in few tasks per part; others are brought together first.
        """
        column = PARTITIONED[table]
        self.outputs.update({f"{table}/{column}={v}": p for v, p in Mart.parts_of(self.old, table).items()
                             if v not in {str(t) for t in touched}})
        if touched:
            path = os.path.join(self.mart.root, table, self.run)
            rows = rows.select(*TABLES[table].fieldNames(), column)
            (rows if gathered else rows.hint("rebalance", F.col(column))).write.partitionBy(column).parquet(path, compression=COMPRESSION)
            self.outputs.update({f"{table}/{d}": os.path.join(path, d)
                                 for d in storage.child_dirs(self.mart.spark, path) if "=" in d})

    def merge_parts(self, table: str, held: DataFrame, changes: DataFrame, touched: set, spread_by: list[str]) -> None:
        """Writes the ``touched`` parts from the rows ``held`` and the changed grants, which replace theirs.

        A change that isn't ``_kept`` only removes. Both sides are shuffled once, by ``spread_by`` out of the table's part and the grant.
        """
        column = PARTITIONED[table]
        columns = [*dict.fromkeys([*TABLES[table].fieldNames(), column])]
        if not Mart.parts_of(self.old, table):
            return self.stage_parts(table, changes.where("_kept"), touched)
        rows = (held.select(*columns, F.lit(True).alias("_kept"), F.lit(False).alias("_new"))
                .unionByName(changes.select(*columns, "_kept", F.lit(True).alias("_new"))))
        grant = Window.partitionBy(*dict.fromkeys([*spread_by, "assistance_id"]))
        merged = (rows.repartition(*spread_by).withColumn("_replaced", F.max("_new").over(grant))
                  .where(F.col("_kept") & (F.col("_new") == F.col("_replaced"))))
        self.stage_parts(table, merged, touched, gathered=True)

    def write_layer(self, grants: DataFrame) -> tuple[DataFrame, str]:
        """``grants``, computed once, and the folder of those that are ``_layered``: it becomes a layer of ``grant_state``.

        What a batch needs to know of its grants besides their state stays in the same files. The others go when the attempt ends.
        """
        path = os.path.join(self.mart.root, "grant_state", f"{self.run}-layer")
        layer, rest = (os.path.join(path, f"_layered={v}") for v in ("true", "false"))
        schema = T.StructType([*(f for f in grants.schema if f.name != "_layered"), T.StructField("_layered", T.BooleanType())])
        if self.old:
            grants.write.partitionBy("_layered").parquet(path, compression=COMPRESSION)
            self.scratch.append(rest)
        else:
            # All grants of a first load are new.
            grants.drop("_layered").write.parquet(layer, compression=COMPRESSION)
        return self.mart.spark.read.schema(schema).parquet(path), layer

    def add_layer(self, held: Callable[[set], DataFrame], changes: DataFrame, layer: str, touched: set) -> str | None:
        """Brings the ``touched`` buckets of ``grant_state`` up to date with the ``changes``, which lie in the folder ``layer``.

        ``held`` reads buckets as they were. If one has all the layers it may have, those that do are written anew. Then not all
        changes are read through the layer, and the result is None; else it is the layer.
        """
        layers = Mart.parts_of(self.old, "grant_state")
        full = {b for b in touched if str(b) in layers and layers[str(b)].count(NEXT_LAYER) + 1 >= MAX_LAYERS}
        self.merge_parts("grant_state", held(full), changes.where(F.col("bucket").isin(sorted(full))), full, ["bucket"])
        for b in touched - full:
            self.outputs[f"grant_state/bucket={b}"] = NEXT_LAYER.join([*filter(None, [layers.get(str(b))]), layer])
        if touched == full:
            self.scratch.append(layer)
        return None if full or not touched else layer


def committed_cursor(commit: Row | None) -> Cursor | None:
    if commit is None or commit["cursor_ts"] is None:
        return None
    return Cursor(commit["cursor_ts"], int(commit["cursor_id"]))


def publish_batch(mart: Mart, batch_id: str,
                  work: Callable[[BatchWriter, Row | None], tuple[Cursor | None, dict]]) -> Row:
    """Run ``work`` as one attempt of a batch and return its final audit row.

    A batch that already succeeded is not run again: its SUCCEEDED row is
    returned and nothing is written. Otherwise the attempt logs RUNNING,
    ``work`` stages tables at fresh paths and returns the new cursor and the counts, and a
    SUCCEEDED row listing the paths commits them; any error logs FAILED and leaves the last
    commit visible.
    """
    done = mart.commit_of(batch_id)
    if done is not None:
        return done
    attempt = mart.next_attempt(batch_id)
    commit = mart.last_commit()
    start = committed_cursor(commit)
    base = {"batch_id": batch_id, "attempt": attempt, "cursor_ts": start.ts if start else None,
            "cursor_id": start.id if start else None}
    run_seq = mart.next_run_seq()
    mart.append_audit({**base, "run_seq": run_seq, "status": RUNNING, "logged_at": _now()})
    writer = BatchWriter(mart, f"{batch_id}-a{attempt}", run_seq, Mart.outputs_of(commit))
    try:
        cursor, counts = work(writer, commit)
        row = {**base, "run_seq": mart.next_run_seq(), "status": SUCCEEDED, "logged_at": _now(),
               "cursor_ts": cursor.ts if cursor else None, "cursor_id": cursor.id if cursor else None,
               "outputs": [{"table": t, "path": p} for t, p in writer.outputs.items()], **counts}
        mart.append_audit(row)
        return mart.commit_of(batch_id)
    except Exception as exc:
        mart.append_audit({**base, "run_seq": mart.next_run_seq(), "status": FAILED, "logged_at": _now(),
                           "error": f"{type(exc).__name__}: {exc}"})
        raise BatchFailed(f"batch {batch_id} attempt {attempt} failed: {exc}") from exc
    finally:
        for df in writer.persisted:
            df.unpersist()
        for path in writer.scratch:
            storage.remove(mart.spark, path)


def load_batch(mart: Mart, src: Sources, batch_id: str, source: ExtractInput | RecordInput | WithdrawalInput | None = None,
               options: LoadOptions | None = None) -> Row:
    """Load new records into the mart as one batch (see ``publish_batch``) and return its audit row."""
    source, options = source or ExtractInput(), options or LoadOptions()

    def work(writer: BatchWriter, commit: Row | None) -> tuple[Cursor | None, dict]:
        result = _load(writer, src, batch_id, commit, source, options)
        _stage(options.on_stage, "staged")
        return result

    return publish_batch(mart, batch_id, work)


def _load(writer: BatchWriter, src: Sources, batch_id: str, commit: Row | None, source,
          options: LoadOptions) -> tuple[Cursor | None, dict]:
    mart, spark, start = writer.mart, writer.mart.spark, committed_cursor(commit)
    old, outputs = writer.old, writer.outputs
    first = FIRST_LOAD if not old and isinstance(source, ExtractInput) else []
    keep, stage, stage_parts = writer.keep, writer.stage, writer.stage_parts

    def previous(table: str, parts: set | None = None) -> DataFrame:
        return mart.read(table, commit, resolve=False, parts=parts)

    # 1. Incoming records and the batch's cursor.
    quarantine = released = gone = None
    withdrawing = isinstance(source, WithdrawalInput)
    if isinstance(source, ExtractInput):
        lower = source.lower if source.lower is not None else (start if source.use_committed_cursor else None)
        if lower is not None and source.look_back is not None:
            lower = lower.minus(source.look_back)
        rows = _numbered_versions(X.extract_incremental(src.assistance(), lower, source.upper))
        if old:
            rows = writer.land(rows.drop(*FIRST_LOAD), "extract")
            cursor = source.upper if source.commit_upper else X.next_cursor(rows, start)
            rows_in = rows.where("NOT _copy").count()
        # A first load passes its rows on to the routing, which stores them and says how many there were.
        candidates = with_version_columns(rows.where("_version = 1")).select(*RECORD_COLUMNS, *first)
    elif withdrawing:
        cursor = start
        undone = writer.land(_changes_to_undo(mart, commit, source.withdrawn), "undone")
        rows_in = undone.count()
        records = undone.where(F.col("_was").isNotNull()).select("_was.*")
        gone = undone.where(F.col("_was").isNull()).select("assistance_id", *BEFORE)
    else:
        cursor = start
        records = source.records.select(*RECORD_COLUMNS)
        rows_in = (source.rows_in if source.rows_in is not None else records).count()
        quarantine, released = source.quarantine, source.released
    if isinstance(source, ExtractInput) and source.find_deleted and old:
        gone = keep(_deleted_grants(mart, commit, src.assistance()))
    _stage(options.on_stage, "extracted")

    # 2. Latest record per grant in the batch, kept only when newer than the state or when it takes the place of a withdrawn
    # one. Only the buckets that hold these grants are compared.
    if not isinstance(source, ExtractInput):
        candidates = keep(latest_per_key(records, "assistance_id", RECORD_VERSION_ORDER).select(*RECORD_COLUMNS))
    buckets, oldest = candidates.agg(F.collect_set(state_bucket()), F.min("updated_at").cast("string")).first() if old else ((), None)
    # Only a version as new as the oldest candidate can tie with one; of all others the time of change says enough.
    may_tie = F.lit(not withdrawing) & (F.col("updated_at") >= F.lit(oldest).cast("timestamp_ntz"))
    tie_breaks = [c for c in RECORD_VERSION_ORDER if c != "updated_at"]
    st = mart.read_state(commit, set(buckets), [
        "assistance_id", F.col("updated_at").alias("s_updated_at"), *_before("outcome"),
        F.when(may_tie, F.struct(*tie_breaks, _fact_values().alias("_old_fact"))).alias("_tie")])
    newer = (candidates.join(st, "assistance_id", "left")
             .select("*", "_tie._old_fact", *[F.col(f"_tie.{c}").alias(f"s_{c}") for c in tie_breaks])
             .where(F.lit(withdrawing) | F.col("_old_outcome").isNull() | newer_than("", "s_"))
             .select(*RECORD_COLUMNS, *first, *BEFORE, "_old_fact", F.lit(False).alias("_retry")))
    if old:
        newer = writer.compute(newer, "newer")

    # 3. Open curation rows are retried, and so are grants whose beneficiary now lives elsewhere
    # or has another vulnerability index, unless a newer version supersedes them. The current registry and localities feed
    # this, routing and the dimensions: kept, not recomputed.
    ben = keep(beneficiaries_latest(src))
    loc = keep(localities_homologated(src))
    places = (ben.select("beneficiary_id", "locality_id",
                         vulnerability_index(F.col("vulnerability_raw")).alias("vulnerability_index"))
              .join(loc.select("locality_id", "province_code"), "locality_id", "left"))
    prev_curation = previous("curation")
    # Most of them stay in curation: what routing doesn't ask for is added once the others are known.
    retried = prev_curation.select(*[c for c in RECORD_COLUMNS if c not in NOT_ROUTED], *_before("reason"), F.lit(True).alias("_brief"))
    if "beneficiary_place" in old:
        changed_places = keep(_changed_places(previous("beneficiary_place"), places))
        n_changed, n_movers = changed_places.agg(F.count(F.lit(1)), F.count_if("_was")).first()
        if n_movers:
            movers = changed_places.where("_was").drop("_was")
            ids = previous("grant_state").select("assistance_id", "beneficiary_id").join(movers, "beneficiary_id", "left_semi")
            moved = (previous("grant_state", _buckets(ids)).join(movers, "beneficiary_id")
                     .where(~F.col("outcome").isin(*CURATION_REASONS)
                            & (~F.col("locality_id").eqNullSafe(F.col("_locality"))
                               | ~F.col("province_code").eqNullSafe(F.col("_province"))
                               | ((F.col("outcome") == ACCEPTED)
                                  & ~F.col("vulnerability_index").eqNullSafe(F.col("_vulnerability"))))))
            retried = retried.unionByName(moved.select(*RECORD_COLUMNS, *_before("outcome"),
                                                       _fact_values().alias("_old_fact")), allowMissingColumns=True)
    if "dim_programme" in old:
        followed = _grants_of_lost_programmes(mart, commit, src.programmes())
        if followed is not None:
            known = retried.select("assistance_id")
            retried = retried.unionByName(followed.join(known, "assistance_id", "left_anti"), allowMissingColumns=True)
    if gone is not None:
        retried = retried.join(gone.select("assistance_id"), "assistance_id", "left_anti")
    if "beneficiary_place" in old and not n_changed:
        outputs["beneficiary_place"] = old["beneficiary_place"]
    else:
        stage("beneficiary_place", places)
    retried = retried.withColumns({c: F.lit(None).cast(RECORD[c].dataType) for c in NOT_ROUTED if c not in retried.columns})
    incoming = newer.unionByName(retried.join(newer.select("assistance_id"), "assistance_id", "left_anti")
                                 .withColumn("_retry", F.lit(True)), allowMissingColumns=True)

    # 4. Dimensions: type 1 upserts with stable keys, staged first. One without a new or changed
    # member stays where it is.
    # Members are read by key numbering and by the merge: cleaned once and kept.
    ben_members = keep(beneficiary_members(ben, loc, options.allowed_provinces))
    dims = {
        "dim_locality": upsert_dimension(_prev(mart, "dim_locality", old), locality_members(loc, options.allowed_provinces),
                                         "locality_id", "locality_sk", LOCALITY_ATTRS, batch_id),
        "dim_beneficiary": upsert_dimension(_prev(mart, "dim_beneficiary", old), ben_members,
                                            "beneficiary_id", "beneficiary_sk", BENEFICIARY_ATTRS, batch_id),
        "dim_programme": upsert_dimension(_prev(mart, "dim_programme", old), programme_members(src.programmes()),
                                          "programme_code", "programme_sk", PROGRAMME_ATTRS, batch_id),
    }

    def stage_dimensions() -> dict[str, DataFrame]:
        for name, df in dims.items():
            if name in outputs:
                continue
            if name in old and keep(df).where(F.col("batch_id") == batch_id).isEmpty():
                outputs[name] = old[name]
            else:
                stage(name, df)
        return {name: spark.read.schema(TABLES[name]).parquet(outputs[name]) for name in dims}

    # 5. Route with the current registry and catalogues. People bring their surrogate key along, so grants meet them only once.
    staged = stage_dimensions()
    people = ben.join(staged["dim_beneficiary"].select("beneficiary_id", "beneficiary_sk"), "beneficiary_id", "left")
    routed = (route_grants(incoming, people, loc, src.programmes(), options.allowed_provinces, carried=("beneficiary_sk",),
                           grouped_by="_grant" if first else None)
              .withColumn("vulnerability_index", vulnerability_index(F.col("vulnerability_raw")))
              .withColumn("_same_fact", _fact_values().isNotNull() & _fact_values().eqNullSafe(F.col("_old_fact"))))

    # 6. Resolve keys; unresolved grants go to curation. The date dimension will hold the day of every accepted grant.
    outcome, reasons = F.col("outcome"), list(CURATION_REASONS)
    same_reason = outcome.isin(reasons) & outcome.eqNullSafe(F.col("_old_outcome"))
    # A fact that a later version leaves as it was stays with the batch that wrote it.
    fact_batch = F.when(F.col("_same_fact"), F.col("_old_batch")).otherwise(F.lit(batch_id))
    grants, layer = writer.write_layer(
        with_keys(routed, None, staged["dim_locality"], staged["dim_programme"], None)
        .withColumn("outcome", F.when((outcome == ACCEPTED) & ~F.col("_resolved"), F.lit(UNRESOLVED_KEY)).otherwise(outcome))
        .withColumn("batch_id", F.when(same_reason & (F.col("updated_at") == F.col("_old_updated_at")), F.col("_old_batch"))
                    .when(outcome == ACCEPTED, fact_batch).otherwise(F.lit(batch_id)))
        # A retried grant that stays in curation for the same reason changes nothing.
        .withColumn("_changed", ~(F.col("_retry") & same_reason))
        .withColumn("_brief", F.coalesce("_brief", F.lit(False)))
        .select(*GRANT_STATE.fieldNames(), *FACT_KEYS, "vulnerability_raw", *BEFORE, "_retry", "_brief", "_changed", *first[1:],
                F.lit(True).alias("_kept"), F.lit(writer.run_seq).cast("long").alias("_run_seq"),
                (F.col("_changed") & ~F.col("_brief")).alias("_layered")))

    accepted_dates = grants.where(outcome.isin(ACCEPTED, UNRESOLVED_KEY)).select(F.to_date("granted_at").alias("grant_date"))
    prev_dates = _prev(mart, "dim_date", old)
    days = date_members(accepted_dates, existing=prev_dates)
    if prev_dates is not None:
        days = (days.join(prev_dates.select("date_sk", "batch_id"), "date_sk", "left")
                .withColumn("batch_id", F.coalesce("batch_id", F.lit(batch_id))))
    else:
        days = days.withColumn("batch_id", F.lit(batch_id))
    dims["dim_date"] = days
    stage_dimensions()
    _stage(options.on_stage, "dimensions_staged")

    # 7. One pass gives the counts of the audit row and which parts of the tables change.
    if first:
        cursor = source.upper if source.commit_upper else X.next_cursor(grants, start)
        rows_in = grants.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    own, had_fact, has_fact = ~F.col("_retry"), F.col("_old_year").isNotNull(), outcome == ACCEPTED
    summary = grants.agg(
        F.count_if(own & has_fact).alias("rows_accepted"),
        F.count_if(own & (outcome == OUT_OF_SCOPE)).alias("rows_out_of_scope"),
        F.count_if(own & outcome.isin(reasons)).alias("rows_curated"),
        F.count_if(F.col("_retry")).alias("rows_retried"),
        F.count_if(has_fact & ~had_fact).alias("rows_inserted"),
        F.count_if(has_fact & had_fact).alias("rows_updated"),
        F.count_if(~has_fact & had_fact).alias("rows_removed"),
        F.count_if(F.col("_changed") & (outcome.isin(reasons) | F.col("_old_outcome").isin(reasons))).alias("curation"),
        F.count_if(F.col("_changed") & F.col("_brief")).alias("brief"),
        F.collect_set(F.when(F.col("_changed"), state_bucket())).alias("buckets"),
        F.collect_set("_old_year").alias("old_years"),
        F.collect_set(F.when(has_fact, F.year("granted_at"))).alias("new_years"),
    ).first().asDict()
    more = []
    if summary.pop("brief"):
        more.append(grants.where("_changed AND _brief").drop(*NOT_ROUTED, "_layered")
                    .join(prev_curation.select("assistance_id", *NOT_ROUTED), "assistance_id"))
    if gone is not None:
        left = gone.agg(F.count("_old_year").alias("rows_removed"), F.count_if(F.col("_old_outcome").isin(reasons)).alias("curation"),
                        F.collect_set(state_bucket()).alias("buckets"), F.collect_set("_old_year").alias("old_years")).first()
        summary = {k: v + left[k] if k in left else v for k, v in summary.items()}
        more.append(gone.select("assistance_id", F.lit(False).alias("_kept"), F.lit(writer.run_seq).cast("long").alias("_run_seq")))
    changed = grants.where("_layered").drop("_layered")
    for rows in more:
        rows.write.mode("append").parquet(layer, compression=COMPRESSION)
        changed = spark.read.schema(changed.schema).parquet(layer)

    # 8. Facts, grant state and curation: changed grants are replaced, in the parts that hold them.
    years = {*summary.pop("old_years"), *summary.pop("new_years")}
    facts = (shape_facts(changed, F.col("batch_id"), "outcome")
             .withColumn("_kept", F.coalesce(outcome == ACCEPTED, F.lit(False))).drop("outcome"))
    writer.merge_parts(FACT_TABLE, previous(FACT_TABLE, years), facts, years, ["assistance_id"])
    if options.daily_totals or Mart.parts_of(old, "daily_totals"):
        stage_daily_totals(writer, commit, batch_id, years, changed)
    _stage(options.on_stage, "facts_staged")

    buckets = set(summary.pop("buckets"))
    layer = writer.add_layer(lambda parts: previous("grant_state", parts).withColumn("bucket", state_bucket()),
                             changed.withColumn("bucket", state_bucket()), layer, buckets)

    curation_changed = summary.pop("curation")
    if curation_changed and layer and old.get("curation", NEXT_LAYER * MAX_LAYERS).count(NEXT_LAYER) + 1 < MAX_LAYERS:
        outputs["curation"] = NEXT_LAYER.join([old["curation"], layer])
    elif curation_changed or "curation" not in old:
        curated = changed.where(outcome.isin(reasons)).select(*RECORD_COLUMNS, outcome.alias("reason"), "batch_id")
        stage("curation", prev_curation.join(changed.select("assistance_id"), "assistance_id", "left_anti").unionByName(curated))
    else:
        outputs["curation"] = old["curation"]

    # 9. Lines read again leave the quarantine; lines not held there yet join those of their landing month.
    rows_quarantined, months = 0, set()
    month = F.coalesce(F.date_format("landed_at", "yyyy-MM"), F.lit("unknown"))
    line_key = ["file_name", "line_no"]
    gone = None if released is None else keep(released.select(*line_key, month.alias("month")))

    def held_lines(parts: set | None = None) -> DataFrame:
        lines = previous("feed_quarantine", parts).withColumn("month", month)
        return lines if gone is None else lines.join(gone.select(*line_key), line_key, "left_anti")

    if gone is not None:
        months |= {r[0] for r in gone.select("month").distinct().collect()}
    fresh = None
    if quarantine is not None:
        rows_quarantined = quarantine.count()
        fresh = keep(quarantine.withColumn("batch_id", F.lit(batch_id))
                     .join(held_lines().select(*line_key), line_key, "left_anti")
                     .select(*FEED_QUARANTINE.fieldNames()).withColumn("month", month))
        months |= {r[0] for r in fresh.select("month").distinct().collect()}
    lines = held_lines(months)
    stage_parts("feed_quarantine", lines if fresh is None else lines.unionByName(fresh), months)

    counts = {"rows_in": int(rows_in), "rows_quarantined": int(rows_quarantined),
              **{k: int(v) for k, v in summary.items()}}
    return cursor, {**counts, "withdrawn_batch": source.withdrawn} if withdrawing else counts


# Columns of a record that don't decide its outcome.
NOT_ROUTED = ["payment_channel", "entered_by", "notes", "extracted_at", *VERSION_COLUMNS]

# Surrogate keys of a fact.
FACT_KEYS = ["beneficiary_sk", "locality_sk", "programme_sk", "date_sk"]

# What the mart held of a grant before the batch.
BEFORE = ["_old_outcome", "_old_year", "_old_updated_at", "_old_batch"]


# What only a first load needs of extracted rows: the grant, never NULL, and how many different rows it has.
FIRST_LOAD = ["_grant", "_rows"]


def _numbered_versions(rows: DataFrame) -> DataFrame:
    """Extracted rows with ``_version``, 1 for the current one of a grant, ``_copy``, whether an equal row comes before it, and
    the columns of ``FIRST_LOAD``."""
    grant = Window.partitionBy("_grant")
    latest_first = grant.orderBy(*[F.col(c).desc_nulls_last() for c in [*GRANT_VERSION_ORDER, "assistance_id"]])
    # The order covers all columns. So only copies share a rank, and whatever follows from the rows needs the same ones: Spark reads
    # and deals them out once for all.
    return (rows.withColumn("_grant", F.coalesce("assistance_id", F.lit(-1))).repartition("_grant")
            .withColumn("_version", F.row_number().over(latest_first))
            .withColumn("_copy", F.rank().over(latest_first) < F.col("_version"))
            .withColumn("_rows", F.count_if(~F.col("_copy")).over(grant)))


def _before(outcome: str) -> list[Column]:
    values = [F.col(outcome), F.when(F.col(outcome) == ACCEPTED, F.year("granted_at")), F.col("updated_at"), F.col("batch_id")]
    return [v.alias(n) for n, v in zip(BEFORE, values, strict=True)]


def _fact_values() -> Column:
    """What an accepted grant's fact says, apart from surrogate keys; NULL for other outcomes."""
    return F.when(F.col("outcome") == ACCEPTED, F.struct(
        "beneficiary_id", "locality_id", "programme_canonical", "amount", "vulnerability_index", "status", "updated_at",
        F.to_date("granted_at").alias("day")))


def state_bucket() -> Column:
    """The bucket of ``grant_state`` that holds a grant."""
    return F.pmod(F.shiftright("assistance_id", ID_RUN_BITS), F.lit(STATE_BUCKETS)).cast("int")


def _buckets(grants: DataFrame) -> set[int]:
    return {r[0] for r in grants.select(state_bucket()).distinct().collect()}


def stage_daily_totals(writer: BatchWriter, commit: Row | None, batch_id: str, years: set, changed: DataFrame) -> None:
    """Brings the totals per locality, programme and day in line with the facts that ``writer`` staged.

    Only groups that hold or held a fact of ``changed(assistance_id)`` in ``years`` are computed again; the others keep their rows. A group
    keeps its ``batch_id`` as long as its totals stay the same. The first time all groups are computed.
    """
    mart, group = writer.mart, ["locality_id", "programme_code", "grant_date"]
    staged, totals = Mart.parts_of(writer.outputs, FACT_TABLE), Mart.parts_of(writer.old, "daily_totals")
    touched = {str(y) for y in years} if totals else set(staged)
    day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("grant_date")
    facts = lambda rows: rows.select("assistance_id", "beneficiary_id", "locality_id", "programme_code", day, "amount")
    now = facts(mart._read_facts({y: p for y, p in staged.items() if y in touched}))
    before = mart.read("daily_totals", commit, resolve=False, parts=touched)
    if totals:
        was = facts(mart.read(FACT_TABLE, commit, resolve=False, parts=touched))
        changed = writer.land(changed.select("assistance_id"), "changed-grants")
        again = writer.land(now.unionByName(was).join(changed, "assistance_id", "left_semi").select(*group).distinct(), "changed-groups")
        now, kept = now.join(again, group, "left_semi"), before.join(again, group, "left_anti")
    else:
        kept = before
    measures = ["n_grants", "n_beneficiaries", "total_amount"]
    held = before.select(*group, F.struct(*measures).alias("_held"), F.col("batch_id").alias("_batch"))
    batch = F.when(F.col("_held").eqNullSafe(F.struct(*measures)), F.col("_batch")).otherwise(F.lit(batch_id))
    fresh = conform_fact_daily(now).join(held, group, "left").select(*group, *measures, batch.alias("batch_id"))
    writer.stage_parts("daily_totals", kept.unionByName(fresh).withColumn("year", F.year("grant_date")), touched)


def _deleted_grants(mart: Mart, commit: Row, source: DataFrame) -> DataFrame:
    """What the mart holds of extracted grants without any row left in ``source``.

    A grant that an office file brought last stays: the source needn't know it.
    """
    state = mart.read("grant_state", commit)
    ranges = differing_ranges(state, source, "assistance_id", ID_RUN_BITS).persist()
    try:
        held = mart.read("grant_state", commit, parts={r[0] for r in ranges.select(
            F.pmod("_range", F.lit(STATE_BUCKETS)).cast("int")).distinct().collect()})
        return (within(held, "assistance_id", ID_RUN_BITS, ranges).where(F.col("feed_landed_at").isNull())
                .join(within(source, "assistance_id", ID_RUN_BITS, ranges), "assistance_id", "left_anti")
                .select("assistance_id", *_before("outcome")))
    finally:
        ranges.unpersist()


def _changes_of(mart: Mart, commit: Row) -> DataFrame:
    """Grants whose record a batch brought, replaced or removed: ``assistance_id``, ``_was`` before it and ``_brought``.

    Only buckets that the batch wrote are read.
    """
    before = mart.commit_before(commit)
    old, new = (Mart.parts_of(Mart.outputs_of(c), "grant_state") for c in (before, commit))
    written = {b for b in old.keys() | new.keys() if old.get(b) != new.get(b)}
    added = {new[b].split(NEXT_LAYER)[-1] if b in new and new[b].split(NEXT_LAYER)[:-1] == [*filter(None, old.get(b, "").split(NEXT_LAYER))]
             else None for b in written}
    if len(added) == 1 and None not in added:
        # All changes lie in one layer.
        layer = mart.spark.read.schema(T.StructType([*GRANT_STATE.fields, *LAYER])).parquet(*added)
        brought = layer.select("assistance_id", F.when(F.col("_kept"), F.struct(*RECORD_COLUMNS)).alias("_brought"))
        was = mart.read_state(before, written, ["assistance_id", F.struct(*RECORD_COLUMNS).alias("_was")])
        return (brought.join(was, "assistance_id", "left").where(~F.col("_was").eqNullSafe(F.col("_brought")))
                .select("assistance_id", "_was", "_brought"))

    def records(at: Row | None, name: str) -> DataFrame:
        return (mart.read("grant_state", at, resolve=False, parts=written)
                .select("assistance_id", F.struct(*RECORD_COLUMNS).alias(name)))

    return (records(before, "_was").join(records(commit, "_brought"), "assistance_id", "full_outer")
            .where(~F.col("_was").eqNullSafe(F.col("_brought"))))


def _changes_to_undo(mart: Mart, commit: Row, batch_id: str) -> DataFrame:
    """What ``_changes_of`` a batch still holds at ``commit``, with what the mart holds of these grants.

    A record of a batch that was withdrawn later isn't brought back; the one before it is.
    """
    target = mart.commit_of(batch_id)
    changes = _changes_of(mart, target)
    withdrawals = (mart.audit().where((F.col("status") == SUCCEEDED) & F.col("withdrawn_batch").isNotNull()
                                      & (F.col("run_seq") > target["run_seq"])).select("withdrawn_batch").distinct().collect())
    earlier = [c for c in (mart.commit_of(r[0]) for r in withdrawals) if c["run_seq"] < target["run_seq"]]
    for other in sorted(earlier, key=lambda c: c["run_seq"], reverse=True):
        undone = _changes_of(mart, other).select("assistance_id", F.col("_was").alias("_earlier"),
                                                 F.col("_brought").alias("_withdrawn"), F.lit(True).alias("_undone"))
        changes = (changes.join(undone, "assistance_id", "left")
                   .withColumn("_was", F.when(F.col("_undone") & F.col("_was").eqNullSafe(F.col("_withdrawn")), F.col("_earlier"))
                               .otherwise(F.col("_was"))).select("assistance_id", "_was", "_brought"))
    held = (mart.read("grant_state", commit, parts=_buckets(changes))
            .select("assistance_id", F.struct(*RECORD_COLUMNS).alias("_held"), *_before("outcome")))
    return (changes.join(held, "assistance_id", "left").where(F.col("_held").eqNullSafe(F.col("_brought")))
            .where(F.col("_held").isNotNull() | F.col("_was").isNotNull()).select("assistance_id", "_was", *BEFORE))


def _grants_of_lost_programmes(mart: Mart, commit: Row, programmes: DataFrame) -> DataFrame | None:
    """The records behind facts whose programme is no longer in the catalogue; None if every programme is."""
    lost = [r[0] for r in mart.read("dim_programme", commit).join(programmes, "programme_code", "left_anti")
            .select("programme_code").collect()]
    if not lost:
        return None
    ids = mart.read(FACT_TABLE, commit).where(F.col("programme_code").isin(lost)).select("assistance_id")
    return (mart.read("grant_state", commit, parts=_buckets(ids)).join(ids, "assistance_id", "left_semi")
            .select(*RECORD_COLUMNS, *_before("outcome"), _fact_values().alias("_old_fact")))


def lost_facts(mart: Mart, before: Row, after: Row) -> DataFrame:
    """Facts of commit ``before`` without one in ``after``: as they were, with ``fate``, the grant's outcome now or DELETED."""
    now = mart.read("grant_state", after).select("assistance_id", F.col("outcome").alias("fate"))
    return (mart.read(FACT_TABLE, before).join(mart.read(FACT_TABLE, after), "assistance_id", "left_anti")
            .join(now, "assistance_id", "left")
            .select("assistance_id", "beneficiary_id", "programme_code", "amount", F.coalesce("fate", F.lit(DELETED)).alias("fate")))


# What a grant takes from its beneficiary, and the names of the current values next to the earlier ones.
PLACE = {"locality_id": "_locality", "province_code": "_province", "vulnerability_index": "_vulnerability"}


def _changed_places(before: DataFrame, now: DataFrame) -> DataFrame:
    """People who came, went, moved or have another index: ``beneficiary_id``, the current values of
    ``PLACE``, and ``_was``, whether they were there before."""
    was = before.select("beneficiary_id", *[F.col(c).alias(f"_old{n}") for c, n in PLACE.items()], F.lit(True).alias("_was"))
    now = now.select("beneficiary_id", *[F.col(c).alias(n) for c, n in PLACE.items()], F.lit(True).alias("_is"))
    changed = [~F.col(f"_old{n}").eqNullSafe(F.col(n)) for n in PLACE.values()]
    return (now.join(was, "beneficiary_id", "full_outer")
            .where(reduce(lambda a, b: a | b, changed, F.col("_is").isNull() | F.col("_was").isNull()))
            .select("beneficiary_id", *PLACE.values(), F.coalesce("_was", F.lit(False)).alias("_was")))


def _prev(mart: Mart, table: str, old: dict[str, str]) -> DataFrame | None:
    if table not in old:
        return None
    return mart.spark.read.schema(TABLES[table]).parquet(old[table])
