"""Deletions in the source reach the mart, and the source is read once per batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardon.operators.key_ranges import differing_ranges, within
from cardon.plans.loads import load_landed_files, new_mart, run_full_load
from cardon.plans.mart import ExtractInput, load_batch, lost_facts
from cardon.plans.repair import repair_mart
from cardon.sources.tables import Sources

FACT = ["assistance_id", "beneficiary_id", "locality_id", "programme_code", "amount", "vulnerability_index", "status", "updated_at", "year"]


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def deleted(spark, sf0001):
    src = Sources(spark, sf0001)
    last = src.programmes().agg(F.max("programme_code")).first()[0]
    less = (src.with_table("assistance", src.assistance().where("assistance_id % 97 <> 0"))
            .with_table("beneficiaries", src.beneficiaries().where("beneficiary_id % 29 <> 0"))
            .with_table("programmes", src.programmes().where(F.col("programme_code") != last)))
    mart = new_mart(spark)
    before = run_full_load(mart, src, "b1", None)
    after = load_batch(mart, less, "b2", ExtractInput(find_deleted=True))
    return mart, less, before, after


def test_mart_equals_a_load_of_what_is_left(spark, deleted):
    mart, less, before, after = deleted
    fresh = new_mart(spark)
    run_full_load(fresh, less, "b1", None)
    assert rows(mart.facts(), FACT) == rows(fresh.facts(), FACT)
    for table, columns in (("curation", ["assistance_id", "reason"]), ("grant_state", ["assistance_id", "outcome"])):
        assert rows(mart.read(table), columns) == rows(fresh.read(table), columns)
    assert after["rows_removed"] == lost_facts(mart, before, after).count() > 0


def test_fates_of_lost_facts(spark, deleted):
    mart, less, before, after = deleted
    fates = {r["assistance_id"]: r["fate"] for r in lost_facts(mart, before, after).collect()}
    assert {i for i, fate in fates.items() if fate == "DELETED"} == {
        r[0] for r in mart.read("fact_assistance", before).where("assistance_id % 97 = 0").select("assistance_id").collect()}
    assert {"DELETED", "ORPHAN_BENEFICIARY", "UNKNOWN_PROGRAMME"} == set(fates.values())


def test_nothing_deleted_rewrites_nothing(spark, deleted):
    mart, less, _, after = deleted
    again = load_batch(mart, less, "b3", ExtractInput(find_deleted=True))
    same = lambda c: {o["table"]: o["path"] for o in c["outputs"]}
    assert same(again) == same(after) and again["rows_removed"] == 0


def test_one_missing_key_is_found_in_its_range(spark):
    held = spark.range(100_000).withColumnRenamed("id", "k")
    source = held.where("k <> 54321").union(held.limit(10))
    ranges = differing_ranges(held, source, "k", 10)
    assert [r[0] for r in ranges.collect()] == [54321 >> 10]
    assert within(held, "k", 10, ranges).count() == 1024
    assert differing_ranges(held, held, "k", 10).isEmpty()


def test_source_is_read_once_and_only_after_the_cursor(spark, sf0001, monkeypatch):
    """The next batch evaluates one filter on the source's change time, and reads its rows once."""
    from cardon.plans import mart as M
    src = Sources(spark, sf0001)
    mart = new_mart(spark)
    run_full_load(mart, src, "b1")
    read = []
    land = M.BatchWriter.land
    monkeypatch.setattr(M.BatchWriter, "land", lambda self, df, name: read.append(name) or land(self, df, name))
    reads = spark.sparkContext.accumulator(0)
    # Counts every row that leaves the source.
    seen = F.udf(lambda i: reads.add(1) or i, "long").asNondeterministic()
    table = src.assistance().where(F.col("updated_at") > F.lit("2025-06-30 23:59:59").cast("timestamp_ntz"))
    watched = table.withColumn("assistance_id", seen("assistance_id"))
    load_batch(mart, src.with_table("assistance", watched), "b2", ExtractInput())
    assert read == ["extract"] and reads.value == table.count()


def test_repairing_a_sound_mart_writes_nothing(spark, sf0001):
    """Also where the extract brings again what an office file brought first, with the same change time."""
    mart, src = load_landed_files(spark, sf0001)
    landed = mart.read("grant_state").where("feed_landed_at IS NOT NULL").select(*src.assistance().columns)
    both = src.with_table("assistance", src.assistance().unionByName(landed.withColumn("extracted_at", F.col("updated_at")).withColumn("notes", F.lit("extracted"))))
    commit = load_batch(mart, both, "b4", ExtractInput())
    assert repair_mart(mart, both, "r1")["batch_id"] == commit["batch_id"]
