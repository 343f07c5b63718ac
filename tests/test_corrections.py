"""Late corrections: people who move, copies of loaded records, deviating files, and the rows set aside."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardon.operators.extract import pages
from cardon.operators.routing import ACCEPTED, OUT_OF_SCOPE, UNRESOLVED_KEY
from cardon.plans import curation, loads
from cardon.plans.extraction import HISTORICAL_BOUND
from cardon.plans.mart import ExtractInput, RecordInput, load_batch
from cardon.plans.model import localities_homologated
from cardon.sources.tables import ASSISTANCE, SchemaMismatch, Sources, read_typed


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return Sources(spark, sf0001)


@pytest.fixture(scope="module")
def loaded(spark, src):
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, src, "b1", HISTORICAL_BOUND)
    return mart


def test_facts_leave_with_a_person_who_moves_away(src, loaded):
    facts = loaded.read("fact_assistance")
    person = facts.select("beneficiary_id").first()[0]
    abroad = localities_homologated(src).where("province_code <> 1").select("locality_id").first()[0]
    people = src.beneficiaries()
    gone = F.col("beneficiary_id") == person
    moved = people.withColumn("locality_id", F.when(gone, F.lit(abroad)).otherwise(F.col("locality_id")))
    before = loaded.read("grant_state").where(gone).where(F.col("outcome") == ACCEPTED).count()
    total = facts.count()
    load_batch(loaded, src.with_table("beneficiaries", moved), "b2", ExtractInput(upper=HISTORICAL_BOUND))
    state = loaded.read("grant_state").where(gone)
    assert before > 0 and loaded.read("fact_assistance").count() == total - before
    assert state.where(F.col("outcome") == OUT_OF_SCOPE).count() >= before
    load_batch(loaded, src, "b3", ExtractInput(upper=HISTORICAL_BOUND))
    assert loaded.read("fact_assistance").count() == total


def test_landed_copy_of_a_loaded_version_changes_nothing(loaded):
    state = loaded.read("grant_state").where(F.col("outcome") == ACCEPTED).limit(20)
    copies = state.withColumns({"feed_landed_at": F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"),
                                "feed_file_name": F.lit("office/copy.txt"), "feed_line_no": F.lit(2), "amount": F.lit(1).cast("decimal(19,4)")})
    before = sorted(loaded.read("fact_assistance").select("assistance_id", "amount", "batch_id").collect())
    load_batch(loaded, Sources(loaded.spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")), "copies", RecordInput(copies))
    assert sorted(loaded.read("fact_assistance").select("assistance_id", "amount", "batch_id").collect()) == before


def test_pages_of_very_large_and_negative_keys(spark):
    keys = [100000000000099999, 100000000000100000, -1, -100000, -100001, 0, 99999]
    got = pages(spark.createDataFrame([(k,) for k in keys], "k long"), "k", 100000, 2).collect()
    assert {r["page"]: r["n_rows"] for r in got} == {1000000000000: 1, 1000000000001: 1, -1: 2, -2: 1, 0: 2}


def test_one_deviating_file_fails_the_read(spark, src, tmp_path):
    path = str(tmp_path / "assistance.parquet")
    some = src.assistance().limit(10)
    some.write.parquet(path)
    assert read_typed(spark, path, ASSISTANCE, "assistance").count() == 10
    some.drop("amount").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="amount"):
        read_typed(spark, path, ASSISTANCE, "assistance")
    with pytest.raises(SchemaMismatch, match="amount"):
        curation.validate_contract(spark, str(tmp_path))


def test_rows_set_aside_are_written(spark, sf0001, tmp_path):
    side = str(tmp_path)
    outcomes = {r["outcome"]: r["count"] for r in curation.route_curation(spark, sf0001, side).groupBy("outcome").count().collect()}
    curated = spark.read.parquet(os.path.join(side, "curation"))
    assert {r["reason"]: r["count"] for r in curated.groupBy("reason").count().collect()} == {
        k: n for k, n in outcomes.items() if k not in (ACCEPTED, OUT_OF_SCOPE)}
    assert spark.read.parquet(os.path.join(side, "out_of_scope")).first()["n_grants"] == outcomes[OUT_OF_SCOPE]
    rules = {r["rule"]: r["n_rows"] for r in curation.validate_contract(spark, sf0001, side).collect()}
    broken = spark.read.parquet(os.path.join(side, "violations")).select(F.explode("rules").alias("rule"), "copies")
    assert {r[0]: r[1] for r in broken.groupBy("rule").agg(F.sum("copies")).collect()} == {k: n for k, n in rules.items() if n}
    loads.resolve_fact_keys(spark, sf0001, os.path.join(side, "keys"))
    unresolved = spark.read.parquet(os.path.join(side, "keys", "curation"))
    assert unresolved.where(F.col("reason") != UNRESOLVED_KEY).count() == 0
