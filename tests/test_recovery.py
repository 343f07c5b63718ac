"""Recovering what a mart lacks: quarantined lines read again, changed vulnerability, damaged facts, late landings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardon.plans import loads
from cardon.plans.feeds import landed_input
from cardon.plans.mart import FACT_TABLE, ExtractInput, Mart, RecordInput, load_batch
from cardon.plans.repair import repair_mart
from cardon.sources.tables import ASSISTANCE_FEED, Sources


@pytest.fixture(scope="module")
def src(spark, sf0001):
    return Sources(spark, sf0001)


@pytest.fixture
def loaded(spark, src):
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, src, "b1", None)
    return mart


def test_lines_in_local_notation_are_recovered_once(spark, src, loaded):
    fact = loaded.read("fact_assistance").orderBy("assistance_id").first()
    # Made-up office lines: one amount in local notation, one that no notation explains.
    lines = [f"{fact['assistance_id']};{fact['beneficiary_id']};{fact['programme_code']};{amount};2024-05-06 10:00:00;{changed};PAID"
             for amount, changed in (("1.234,50", "2031-01-01 00:00:00"), ("N/D", "2032-01-01 00:00:00"))]
    landed = dt.datetime(2031, 1, 2)
    feed = spark.createDataFrame([("north/a.txt", n, landed, line) for n, line in enumerate(lines, start=2)], ASSISTANCE_FEED)
    load_batch(loaded, src, "b3", landed_input(spark, feed))
    assert loaded.read("feed_quarantine").count() == 2
    loads.reprocess_quarantine(loaded, src, "b4")
    got = loaded.facts().where(F.col("assistance_id") == fact["assistance_id"]).select("amount", "year", "batch_id").collect()
    assert [(float(r["amount"]), r["year"], r["batch_id"]) for r in got] == [(1234.5, 2024, "b4")]
    assert [(r["line_no"], r["reason"], r["line"]) for r in loaded.read("feed_quarantine").collect()] == [(3, "BAD_AMOUNT", lines[1])]
    before = Mart.outputs_of(loaded.last_commit())
    assert Mart.outputs_of(loads.reprocess_quarantine(loaded, src, "b5")) == before


def test_facts_follow_a_changed_vulnerability(src, loaded):
    person = loaded.facts().where("vulnerability_index < 0.5").select("beneficiary_id").first()[0]
    theirs = F.col("beneficiary_id") == person
    people = src.beneficiaries()
    worse = people.withColumn("vulnerability_raw", F.when(theirs, F.lit(1000).cast("decimal(7,2)")).otherwise(F.col("vulnerability_raw")))
    load_batch(loaded, src.with_table("beneficiaries", worse), "b2", ExtractInput())
    facts = loaded.facts()
    assert {float(r[0]) for r in facts.where(theirs).select("vulnerability_index").collect()} == {1.0}
    assert facts.where(theirs & (F.col("batch_id") != "b2")).count() == 0
    assert facts.where(~theirs & (F.col("batch_id") != "b1")).count() == 0


def test_later_extraction_wins_at_equal_change_time(src, loaded):
    state = loaded.read("grant_state").where("outcome = 'ACCEPTED'").orderBy("assistance_id").limit(2)
    first = state.agg(F.min("assistance_id")).first()[0]
    again = state.withColumns({
        "extracted_at": F.expr("extracted_at + INTERVAL 1 DAY"),
        "amount": F.when(F.col("assistance_id") == first, F.lit(3).cast("decimal(19,4)")).otherwise(F.col("amount"))})
    load_batch(loaded, src, "b2", RecordInput(again))
    # The other grant was extracted again without a change, so its fact stays with its batch.
    assert [(r[0], float(r[1])) for r in loaded.facts().where("batch_id = 'b2'").select("assistance_id", "amount").collect()] == [(first, 3.0)]


def test_repair_restores_the_faulty_year_only(spark, src, loaded, tmp_path):
    sound, commit = loaded.facts(), loaded.last_commit()
    year = sound.agg(F.max("year")).first()[0]
    facts = loaded.read(FACT_TABLE, parts={year}).orderBy("assistance_id")
    lost, doubled = [r[0] for r in facts.select("assistance_id").limit(2).collect()]
    damaged = facts.where(F.col("assistance_id") != lost).unionByName(facts.where(F.col("assistance_id") == doubled))
    damaged.drop("year").write.parquet(str(tmp_path / "damaged"))
    row, part = commit.asDict(recursive=True), f"{FACT_TABLE}/year={year}"
    row["outputs"] = [{**o, "path": str(tmp_path / "damaged")} if o["table"] == part else o for o in row["outputs"]]
    mart = loads.new_mart(spark)
    mart.append_audit(row)
    repaired = repair_mart(mart, src, "r1")
    before, after = Mart.outputs_of(commit), Mart.outputs_of(repaired)
    assert {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)} == {part}
    assert sorted(r[0] for r in mart.facts().where("batch_id = 'r1'").select("assistance_id").collect()) == sorted([lost, doubled])
    assert mart.facts().drop("batch_id").exceptAll(sound.drop("batch_id")).count() == 0
    assert mart.facts().count() == sound.count()
    logged = mart.audit().count()
    assert repair_mart(mart, src, "r2")["batch_id"] == "r1" and mart.audit().count() == logged
