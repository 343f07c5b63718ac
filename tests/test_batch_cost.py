"""A batch rewrites the parts of the mart that its changes touch, and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardon.operators.routing import ACCEPTED
from cardon.plans import loads, mart as M
from cardon.plans.reconcile import reconcile_mart
from cardon.plans.repair import repair_mart
from cardon.sources.tables import Sources


@pytest.fixture(scope="module")
def loaded(spark, sf0001):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(M, "ID_RUN_BITS", 8)
        mart = loads.new_mart(spark)
        loads.run_full_load(mart, Sources(spark, sf0001), "b1")
        yield mart


def rewritten(before, after) -> set[str]:
    a, b = M.Mart.outputs_of(before), M.Mart.outputs_of(after)
    return {k for k in a.keys() | b.keys() if a.get(k) != b.get(k)}


def test_one_changed_grant_rewrites_one_bucket_and_one_year(spark, sf0001, loaded):
    first = loaded.last_commit()
    assert len(M.Mart.parts_of(M.Mart.outputs_of(first), "grant_state")) > 3
    grant = loaded.read("grant_state").where(F.col("outcome") == ACCEPTED).orderBy("assistance_id").limit(1)
    row = grant.withColumn("_bucket", M.state_bucket()).withColumn("_year", F.year("granted_at")).first()
    newer = grant.withColumns({"updated_at": F.expr("updated_at + INTERVAL 1 DAY"), "amount": F.lit(7).cast("decimal(19,4)")})
    facts = loaded.read("fact_assistance").drop("batch_id", "amount", "updated_at").collect()
    commit = M.load_batch(loaded, Sources(spark, sf0001), "b2", M.RecordInput(newer))
    assert rewritten(first, commit) == {f"grant_state/bucket={row['_bucket']}", f"fact_assistance/year={row['_year']}"}
    assert (commit["rows_updated"], commit["rows_inserted"], commit["rows_removed"]) == (1, 0, 0)
    changed = loaded.read("fact_assistance").where("batch_id = 'b2'").collect()
    assert [(r["assistance_id"], r["amount"]) for r in changed] == [(row["assistance_id"], 7)]
    assert sorted(loaded.read("fact_assistance").drop("batch_id", "amount", "updated_at").collect()) == sorted(facts)


def test_batch_without_changes_rewrites_nothing(spark, sf0001, loaded):
    before = loaded.last_commit()
    again = loaded.read("grant_state").limit(50)
    assert rewritten(before, M.load_batch(loaded, Sources(spark, sf0001), "b3", M.RecordInput(again))) == set()


def test_batches_write_only_the_grants_they_change(spark, sf0001, loaded, monkeypatch):
    """The grants' state grows by layers; a bucket with too many of them is written anew. Amounts below zero go to curation."""
    monkeypatch.setattr(M, "MAX_LAYERS", 3)
    src, row = Sources(spark, sf0001), ["assistance_id", "amount", "outcome", "batch_id"]
    first = loaded.read("grant_state").where(F.col("outcome") == ACCEPTED).orderBy("assistance_id").first()["assistance_id"]
    others = sorted(loaded.read("grant_state").where(F.col("assistance_id") != first).select(*row).collect())
    curated = sorted(r[0] for r in loaded.read("curation").select("assistance_id").collect())
    layers = []
    for i, amount in enumerate([-1, 5, -2, -3, 6]):
        grant = loaded.read("grant_state").where(F.col("assistance_id") == first)
        newer = grant.withColumns({"updated_at": F.expr("updated_at + INTERVAL 1 DAY"), "amount": F.lit(amount).cast("decimal(19,4)")})
        commit = M.load_batch(loaded, src, f"layer{i}", M.RecordInput(newer))
        bucket = loaded.read("grant_state").where(F.col("assistance_id") == first).select(M.state_bucket()).first()[0]
        folders = M.Mart.parts_of(M.Mart.outputs_of(commit), "grant_state")[str(bucket)].split(M.NEXT_LAYER)
        layers.append(len(folders))
        if len(folders) > 1:
            assert spark.read.parquet(folders[-1]).count() == 1
        outcome = ACCEPTED if amount > 0 else "INVALID_AMOUNT"
        state = loaded.read("grant_state").select(*row)
        assert [tuple(r) for r in state.where(F.col("assistance_id") == first).collect()] == [(first, amount, outcome, f"layer{i}")]
        assert sorted(state.where(F.col("assistance_id") != first).collect()) == others
        now = sorted(r[0] for r in loaded.read("curation").select("assistance_id").collect())
        assert now == sorted(curated + [first] * (amount < 0))
    assert max(layers) == 3 and 1 in layers


def test_first_load_reads_and_stores_each_grant_once(spark, sf0001, monkeypatch):
    """What routing writes is the state of the grants; nothing is put aside before or after it."""
    computed = []
    compute = M.BatchWriter.compute
    monkeypatch.setattr(M.BatchWriter, "compute", lambda self, df, name: computed.append(name) or compute(self, df, name))
    mart, src = loads.new_mart(spark), Sources(spark, sf0001)
    reads = spark.sparkContext.accumulator(0)
    # Counts every row that leaves the source.
    seen = F.udf(lambda i: reads.add(1) or i, "long").asNondeterministic()
    table = src.assistance()
    twice = table.unionByName(table.limit(5))
    commit = loads.run_full_load(mart, src.with_table("assistance", twice.withColumn("assistance_id", seen("assistance_id"))), "b1", None)
    assert computed == [] and reads.value == twice.count()
    newest = table.orderBy(F.desc("updated_at"), F.desc("assistance_id")).first()
    assert commit["rows_in"] == table.distinct().count()
    assert (commit["cursor_ts"], commit["cursor_id"]) == (newest["updated_at"], newest["assistance_id"])


def test_missing_tables_cost_no_shuffle(spark):
    """A first load joins its grants with tables that don't exist yet."""
    rows = spark.range(1000).withColumnRenamed("id", "assistance_id")
    state = loads.new_mart(spark).read("grant_state").select("assistance_id", "outcome")
    for how in ("left", "left_anti"):
        assert "Exchange" not in rows.join(state, "assistance_id", how)._jdf.queryExecution().executedPlan().toString()


def test_repair_reads_its_source_once(spark, sf0001):
    """All tables are compared with one computation of what the source implies."""
    mart, src = loads.new_mart(spark), Sources(spark, sf0001)
    commit = loads.run_full_load(mart, src, "b1", None)
    reads = spark.sparkContext.accumulator(0)
    # Counts every row that leaves the source.
    seen = F.udf(lambda i: reads.add(1) or i, "long").asNondeterministic()
    table = src.assistance()
    watched = src.with_table("assistance", table.withColumn("assistance_id", seen("assistance_id")))
    assert repair_mart(mart, watched, "r1")["batch_id"] == commit["batch_id"]
    assert reads.value == table.count()


def test_reconciling_reads_its_source_once(spark, sf0001, loaded):
    """All checks share one routing of the source's grants."""
    src = Sources(spark, sf0001)
    reads = spark.sparkContext.accumulator(0)
    # Counts every row that leaves the source.
    seen = F.udf(lambda i: reads.add(1) or i, "long").asNondeterministic()
    table = src.assistance().where(F.col("updated_at") < F.lit("2020-01-01 00:00:00").cast("timestamp_ntz"))
    watched = src.with_table("assistance", table.withColumn("assistance_id", seen("assistance_id")))
    assert reconcile_mart(loaded, watched).count() == 6
    assert reads.value == table.count()
