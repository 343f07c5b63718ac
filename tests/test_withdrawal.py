"""Withdrawing a committed batch: its changes go, those of later batches stay."""

from __future__ import annotations

import datetime as dt

from cardon.functions.cursor import Cursor
from cardon.plans.loads import new_mart
from cardon.plans.mart import ExtractInput, WithdrawalInput, load_batch
from cardon.sources.tables import Sources

FACT = ["assistance_id", "beneficiary_id", "locality_id", "programme_code", "date_sk", "amount", "status", "updated_at"]
FIRST, SECOND = Cursor(dt.datetime(2024, 12, 31, 23, 59, 59)), Cursor(dt.datetime(2025, 6, 30, 23, 59, 59))


def content(mart) -> tuple[list, list]:
    return tuple(sorted((tuple(r) for r in rows.collect()), key=repr)
                 for rows in (mart.facts().select(*FACT), mart.read("curation").select("assistance_id", "reason", "updated_at")))


def test_withdrawn_batches_leave_no_trace_and_can_be_loaded_again(spark, sf0001):
    src, mart = Sources(spark, sf0001), new_mart(spark)
    load_batch(mart, src, "b1", ExtractInput(upper=FIRST))
    only_first = content(mart)
    load_batch(mart, src, "b2", ExtractInput(upper=SECOND))
    load_batch(mart, src, "b3", ExtractInput())
    everything = content(mart)
    before = mart.last_commit()
    keys = {tuple(r) for r in mart.read("dim_beneficiary").select("beneficiary_id", "beneficiary_sk").collect()}
    commit = load_batch(mart, src, "w1", WithdrawalInput("b2"))
    kept = src.assistance().where("updated_at <= timestamp_ntz'2024-12-31 23:59:59' OR updated_at > timestamp_ntz'2025-06-30 23:59:59'")
    other = new_mart(spark)
    load_batch(other, src.with_table("assistance", kept), "all", ExtractInput())
    assert content(mart) == content(other)
    assert (commit["withdrawn_batch"], commit["cursor_ts"]) == ("b2", before["cursor_ts"])
    assert commit["rows_in"] > 0 and mart.facts().where("batch_id = 'b2'").isEmpty()
    # A grant that both batches changed goes back to the first one's version, not to the withdrawn one.
    load_batch(mart, src, "w2", WithdrawalInput("b3"))
    assert content(mart) == only_first
    load_batch(mart, src, "b4", ExtractInput(lower=FIRST))
    assert content(mart) == everything
    assert keys <= {tuple(r) for r in mart.read("dim_beneficiary").select("beneficiary_id", "beneficiary_sk").collect()}
    assert mart.last_commit()["cursor_ts"] == before["cursor_ts"]
