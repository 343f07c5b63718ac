"""Approximate reports checked against exact answers computed from the same facts."""

import pytest
from pyspark.sql import functions as F

from cardon.plans import reports
from cardon.plans.model import current_facts
from cardon.sources.tables import Sources


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return current_facts(Sources(spark, sf001)).cache()


def test_distinct_estimates_close_to_exact(facts):
    est = reports.approx_distinct(facts)
    exact = facts.groupBy("locality_id", "month").agg(F.countDistinct("beneficiary_id").alias("exact"))
    rows = est.join(exact, ["locality_id", "month"], "full").collect()
    assert rows
    for r in rows:
        assert r["exact"] is not None and r["approx_beneficiaries"] is not None
        assert abs(r["approx_beneficiaries"] - r["exact"]) <= max(1.0, 0.05 * r["exact"])


def test_quantiles_within_rank_error(facts):
    got = {r["programme_code"]: r for r in reports.amount_quantiles(facts).collect()}
    amounts = {}
    for r in facts.select("programme_code", "amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(amounts)
    for code, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[code]["n_grants"] == n
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            rank = sum(1 for v in values if v <= got[code][name])
            assert abs(rank / n - q) <= 0.01 + 1.0 / n


def test_frequent_beneficiaries_find_every_heavy_holder(facts):
    share = 0.001
    got = {r["beneficiary_id"] for r in reports.frequent_beneficiaries(facts, share).collect()}
    total = facts.count()
    counts = facts.groupBy("beneficiary_id").count().collect()
    heavy = {r[0] for r in counts if r[1] >= share * total}
    light = {r[0] for r in counts if r[1] < 0.5 * share * total}
    assert heavy <= got
    assert not (got & light)
