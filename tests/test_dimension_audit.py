"""Attribute change log and curation backlog against brute-force Python."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardon.operators.dimensions import attribute_changes
from cardon.plans import loads
from cardon.plans.model import beneficiaries_latest
from cardon.sources.tables import Sources


def test_attribute_changes_count_changes_to_and_from_null(spark):
    schema = "k int, a string, b decimal(3,2), c date"
    d = dt.date(2020, 1, 1)
    before = spark.createDataFrame([(1, "x", None, d), (2, "y", None, None), (3, "z", Decimal("0.50"), d), (4, "gone", None, None)],
                                   schema)
    after = spark.createDataFrame([(1, "x", Decimal("0.25"), d), (2, None, None, None), (3, "z", Decimal("0.50"), d),
                                   (5, "new", None, None)],
                                  schema)
    got = sorted(tuple(r) for r in attribute_changes(before, after, "k", ["a", "b", "c"]).collect())
    assert got == [(1, "b", None, "0.25"), (2, "a", "y", None)]


def test_change_log_matches_pairwise_comparison(spark, sf0001):
    log = loads.dimension_change_log(spark, sf0001)
    src = Sources(spark, sf0001)
    as_of = dt.datetime(2024, 12, 31, 23, 59, 59)
    before = {r["beneficiary_id"]: r for r in loads.beneficiary_dimension_rows(src, as_of).collect()}
    after = {r["beneficiary_id"]: r for r in loads.beneficiary_dimension_rows(src).collect()}
    want = set()
    for k in before.keys() & after.keys():
        for a in loads.BENEFICIARY_ATTRS:
            if before[k][a] != after[k][a]:
                want.add((k, a))
    got = {(r["beneficiary_id"], r["attribute"]) for r in log.collect()}
    assert got == want
    assert log.where(F.col("batch_id") != "b2").count() == 0


def test_backlog_counts_every_open_row_once(spark, sf0001):
    src = Sources(spark, sf0001)
    mart = loads.new_mart(spark)
    loads.run_full_load(mart, src)
    backlog = loads.curation_backlog(mart, src).collect()
    curation = mart.read("curation").collect()
    assert sum(r["n_open"] for r in backlog) == len(curation)
    people = {r["beneficiary_id"]: r["locality_id"] for r in beneficiaries_latest(src).collect()}
    as_of = mart.last_commit()["cursor_ts"].date()
    want = {}
    for r in curation:
        key = (r["reason"], people.get(r["beneficiary_id"]))
        age = (as_of - r["updated_at"].date()).days
        n, oldest = want.get(key, (0, None))
        want[key] = (n + 1, age if oldest is None else max(oldest, age))
    assert {(r["reason"], r["locality_id"]): (r["n_open"], r["oldest_days"]) for r in backlog} == want
