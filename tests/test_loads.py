"""Laws of mart loads: two batches equal one, repeats change nothing, failures stay invisible."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardon.plans import loads
from cardon.plans.feeds import landed_input
from cardon.plans.mart import BatchFailed, ExtractInput, LoadOptions, load_batch
from cardon.sources.tables import Sources


def _same(a, b):
    a, b = a.drop("batch_id"), b.drop("batch_id")
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def one_batch(spark, sf0001):
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, Sources(spark, sf0001), "all", bound=None)
    return mart


def test_two_batches_equal_one(spark, sf0001, one_batch):
    _same(loads.incremental_load_mart(spark, sf0001), one_batch.facts())
    src = Sources(spark, sf0001)
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, src, "b1")
    load_batch(mart, src, "b2", ExtractInput())
    curated = mart.read("curation").select("assistance_id", "reason")
    assert curated.exceptAll(one_batch.read("curation").select("assistance_id", "reason")).count() == 0


def test_repeated_batch_changes_nothing(spark, sf0001):
    src = Sources(spark, sf0001)
    mart = loads.new_mart(spark)
    first = loads.run_full_load(mart, src, "b1")
    again = loads.run_full_load(mart, src, "b1")
    assert first["run_seq"] == again["run_seq"]
    assert mart.audit().where(F.col("batch_id") == "b1").count() == 2  # RUNNING and SUCCEEDED, once


def test_failed_batch_leaves_last_commit_visible(spark, sf0001):
    src = Sources(spark, sf0001)
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, src, "b1", loads.end_of_day(dt.date(2023, 12, 31)))
    before = mart.facts().collect()

    def fail_after_facts(stage):
        if stage == "facts_staged":
            raise RuntimeError("made-up failure for the test")

    with pytest.raises(BatchFailed):
        load_batch(mart, src, "b2", ExtractInput(), LoadOptions(on_stage=fail_after_facts))
    assert sorted(mart.facts().collect()) == sorted(before)
    assert mart.last_commit()["batch_id"] == "b1"
    retry = load_batch(mart, src, "b2", ExtractInput())
    assert retry["attempt"] == 2 and retry["status"] == "SUCCEEDED"


def test_landed_files_loaded_twice_change_nothing(spark, sf0001):
    src = Sources(spark, sf0001)
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, src, "b1")
    load_batch(mart, src, "f1", landed_input(spark, src.assistance_feed()))
    after_first = mart.facts()
    snapshot = after_first.collect()
    second = load_batch(mart, src, "f2", landed_input(spark, src.assistance_feed()))
    assert second["rows_inserted"] == 0 and second["rows_updated"] == 0 and second["rows_removed"] == 0
    assert sorted(mart.facts().collect()) == sorted(snapshot)
