"""Following the source batch by batch, the totals kept on the way, why totals change, and even pages."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardon.functions.cursor import Cursor
from cardon.operators.differences import explain_totals
from cardon.operators.extract import even_pages
from cardon.plans.follow import follow_source
from cardon.plans.loads import new_mart, run_full_load
from cardon.plans.mart import BatchFailed, ExtractInput, LoadOptions, load_batch
from cardon.sources.tables import Sources

FACT = ["assistance_id", "beneficiary_id", "locality_id", "programme_code", "amount", "vulnerability_index", "status", "updated_at"]
BOUND = Cursor(dt.datetime(2024, 12, 31, 23, 59, 59))
GROUP = ("locality_id", "programme_code", "grant_date")


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def plain_totals(mart) -> dict:
    groups = collections.defaultdict(list)
    for r in mart.facts().select("locality_id", "programme_code", "date_sk", "beneficiary_id", "amount").collect():
        groups[r[0], r[1], dt.datetime.strptime(str(r[2]), "%Y%m%d").date()].append(r)
    return {g: (len(own), len({r[3] for r in own}), sum(r[4] for r in own)) for g, own in groups.items()}


def test_following_with_a_stop_equals_one_load(spark, sf0001):
    """Grants follow people who moved, keys never change, the totals fit after every batch, and nothing is loaded twice."""
    src, mart = Sources(spark, sf0001), new_mart(spark)
    early = src.beneficiaries().where(F.col("updated_at") <= F.lit("2024-12-31 23:59:59").cast("timestamp_ntz"))
    load_batch(mart, src.with_table("beneficiaries", early), "b1", ExtractInput(upper=BOUND), LoadOptions(daily_totals=True))
    expected = {g: (*t, "b1") for g, t in plain_totals(mart).items()}
    keys = set(rows(mart.read("dim_beneficiary"), ["beneficiary_id", "beneficiary_sk"]))

    def stop(stage):
        if stage == "facts_staged":
            raise RuntimeError("stopped in the middle of a batch")

    with pytest.raises(BatchFailed):
        next(follow_source(mart, src, 200, LoadOptions(on_stage=stop)))
    for commit in follow_source(mart, src, 200):
        now = plain_totals(mart)
        expected = {g: expected[g] if expected.get(g, (0,) * 4)[:3] == t else (*t, commit["batch_id"]) for g, t in now.items()}
        assert {tuple(r[:3]): tuple(r[3:]) for r in mart.read("daily_totals").collect()} == expected
    fresh = new_mart(spark)
    run_full_load(fresh, src, "b1", None)
    assert rows(mart.facts(), FACT) == rows(fresh.facts(), FACT)
    assert rows(mart.read("curation"), ["assistance_id", "reason"]) == rows(fresh.read("curation"), ["assistance_id", "reason"])
    assert keys <= set(rows(mart.read("dim_beneficiary"), ["beneficiary_id", "beneficiary_sk"]))
    assert len({t[3] for t in expected.values()}) > 2
    n = mart.audit().count()
    assert list(follow_source(mart, src, 200)) == [] and mart.audit().count() == n
    # Deletions empty some groups, which then disappear.
    gone = src.with_table("assistance", src.assistance().where("assistance_id % 3 <> 0"))
    load_batch(mart, gone, "b9", ExtractInput(find_deleted=True))
    assert {tuple(r[:3]): tuple(r[3:6]) for r in mart.read("daily_totals").collect()} == plain_totals(mart)


def test_every_change_of_a_total_has_its_cause(spark):
    money = lambda x: None if x is None else Decimal(x)
    fact = "id long, place int, year int, amount decimal(19,4)"
    before = spark.createDataFrame([(i, p, y, money(a)) for i, p, y, a in [(1, 1, 2020, 10), (2, 1, 2020, 5), (3, 1, 2020, 7), (4, 2, 2021, 1)]], fact)
    after = spark.createDataFrame([(i, p, y, money(a)) for i, p, y, a in [(1, 1, 2020, 12), (3, 2, 2020, 8), (4, 2, 2021, 1), (5, 2, 2021, 3)]], fact)
    got = {tuple(r[:2]): [int(x) for x in r[2:]] for r in explain_totals(before, after, "id", ["place", "year"]).collect()}
    # before, added, removed, moved in, moved out, corrected, after
    assert got == {(1, 2020): [22, 0, 5, 0, 7, 2, 12], (2, 2020): [0, 0, 0, 8, 0, 0, 8], (2, 2021): [1, 3, 0, 0, 0, 0, 4]}
    assert explain_totals(before.where("false"), after.where("false"), "id", ["place"]).count() == 0


def test_pages_are_even_over_uneven_keys(spark):
    """90 % of the rows lie in 1 % of the key range, and one key has more rows than a page."""
    dense = spark.range(9000).select((F.col("id") % 5000 + 500_000).alias("k"))
    made = dense.union(spark.range(1000).select(F.col("id") * 500)).union(spark.range(900).select(F.lit(777_777).cast("long")))
    table = made.withColumn("amount", F.when(F.col("k") % 2 == 0, F.lit(1).cast("decimal(19,4)")))
    pages = even_pages(table, "k", "amount", 64, 4).orderBy("page").collect()
    assert [p["page"] for p in pages] == list(range(1, len(pages) + 1)) and len(pages) <= 64
    assert sum(p["n_rows"] for p in pages) == 10900
    assert all(p["n_rows"] <= 2 * 10900 / 64 or p["first_id"] == p["last_id"] for p in pages)
    assert all(a["last_id"] < b["first_id"] for a, b in zip(pages, pages[1:]))
    assert sum(p["total_amount"] or 0 for p in pages) == table.agg(F.sum("amount")).first()[0]
    assert even_pages(table.where("false"), "k", "amount", 64, 4).count() == 0
