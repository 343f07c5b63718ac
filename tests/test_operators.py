"""DataFrame operators against brute-force Python on small built rows (odd rows included)."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardon.operators import extract as X
from cardon.operators import keys as K
from cardon.operators.selection import kth_smallest
from cardon.operators.versions import latest_per_key
from cardon.plans import reports, runlog
from cardon.sources.tables import Sources


def test_new_keys_follow_existing_in_key_order_across_ranges(spark):
    rnd = random.Random(3)
    existing_ids = rnd.sample(range(1, 5000), 300)
    existing = spark.createDataFrame([(i, n) for n, i in enumerate(sorted(existing_ids), start=1)],
                                     "id bigint, sk bigint")
    incoming_ids = [rnd.randint(1, 6000) for _ in range(2000)] + [None, None]
    incoming = spark.createDataFrame([(i,) for i in incoming_ids], "id bigint").repartition(5)
    # A tiny range size forces many ranges, each numbered in its own partition.
    new = K.number_new_keys(incoming.where(F.col("id").isNotNull()).distinct()
                            .join(existing, "id", "left_anti"), "id", "sk", 300, keys_per_range=97)
    got = dict(tuple(r) for r in new.collect())
    fresh = sorted({i for i in incoming_ids if i is not None} - set(existing_ids))
    assert got == {i: 300 + n for n, i in enumerate(fresh, start=1)}
    merged = K.assign_keys(incoming, existing, "id", "sk")
    assert merged.where("NOT is_new").count() == len(existing_ids)
    assert merged.select("sk").distinct().count() == merged.count()


def test_kth_smallest_matches_sorting(spark):
    rnd = random.Random(11)
    rows = []
    for g in ["a", "b", "hot"]:
        n = 2000 if g == "hot" else rnd.randint(1, 40)
        for _ in range(n):
            rows.append((g, Decimal(rnd.choice([-1, 1]) * rnd.randint(0, 10**7)) / 100))
    rows += [("a", Decimal("0.00"))] * 5
    df = spark.createDataFrame(rows, "g string, v decimal(19,2)")
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    ks = {g: [1, (len(vs) + 1) // 2, len(vs)] for g, vs in by_group.items()}
    for pick in range(3):
        k_df = spark.createDataFrame([(g, ks[g][pick]) for g in ks], "g string, k long")
        got = {r["g"]: r["x"] for r in kth_smallest(df, ["g"], "v", k_df, "x").collect()}
        assert got == {g: sorted(vs)[ks[g][pick] - 1] for g, vs in by_group.items()}


def test_latest_per_key_orders_nulls_lowest(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, t, "a"), (1, t + dt.timedelta(days=1), None), (1, t + dt.timedelta(days=1), "b"),
            (2, t, None), (3, t, "z"), (3, t, "z")]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, s string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", ["ts", "s"]).collect())
    assert got == [(1, t + dt.timedelta(days=1), "b"), (2, t, None), (3, t, "z")]


def _brute_episodes(rows, gap):
    out = []
    for b in sorted({r[0] for r in rows}):
        times = sorted((r[1], r[2]) for r in rows if r[0] == b)
        episodes = []
        for at, amount in times:
            if episodes and at - episodes[-1]["end"] <= gap:
                e = episodes[-1]
                e["end"], e["n"], e["sum"] = at, e["n"] + 1, e["sum"] + amount
            else:
                episodes.append({"start": at, "end": at, "n": 1, "sum": amount})
        out += [(b, i, e["start"], e["end"], e["n"], e["sum"]) for i, e in enumerate(episodes, start=1)]
    return sorted(out)


def test_episodes_match_sequential_scan(spark):
    rnd = random.Random(5)
    start = dt.datetime(2020, 1, 1)
    rows = []
    for b in range(1, 30):
        for _ in range(rnd.randint(1, 25)):
            rows.append((b, start + dt.timedelta(days=rnd.randint(0, 1500), seconds=rnd.randint(0, 86399)),
                         Decimal(rnd.randint(1, 10**6)) / 100))
    # Two grants exactly 90 days apart stay in one episode; one second more splits.
    rows += [(99, start, Decimal("1.00")), (99, start + dt.timedelta(days=90), Decimal("1.00")),
             (99, start + dt.timedelta(days=180, seconds=1), Decimal("1.00"))]
    facts = (spark.createDataFrame(rows, "beneficiary_id long, granted_at timestamp_ntz, amount decimal(19,4)")
             .withColumn("grant_date", F.to_date("granted_at")))
    got = sorted(tuple(r) for r in reports.episodes(facts).collect())
    assert got == _brute_episodes(rows, dt.timedelta(days=90))
    dealt = reports.episodes(facts, tasks=5)
    assert sorted(tuple(r) for r in dealt.collect()) == got


def test_episode_tasks_grow_in_number_with_the_grants(spark, sf0001, monkeypatch):
    """However many grants there are, one task finds the episodes of about ``GRANTS_PER_TASK`` of them."""
    monkeypatch.setattr(reports, "GRANTS_PER_TASK", 50)
    grants = Sources(spark, sf0001).assistance().count()
    assert reports.assistance_episodes(spark, sf0001).rdd.getNumPartitions() >= grants // 50


def test_late_rows_match_running_watermark(spark):
    rnd = random.Random(9)
    base = dt.datetime(2025, 1, 1)
    runs = [base + dt.timedelta(days=d) for d in range(6)]
    rows = []
    for n in range(300):
        ext = rnd.choice(runs)
        rows.append((n, ext - dt.timedelta(hours=rnd.randint(1, 80)), ext))
    df = spark.createDataFrame(rows, "assistance_id long, updated_at timestamp_ntz, extracted_at timestamp_ntz")
    got = sorted((r["assistance_id"], r["watermark"]) for r in X.late_rows(df).collect())
    want = []
    for aid, upd, ext in rows:
        earlier = [u for _, u, e in rows if e < ext]
        if earlier and upd <= max(earlier):
            want.append((aid, max(earlier)))
    assert got == sorted(want)


def test_resume_point_on_built_logs(spark):
    schema = "batch_id string, attempt int, run_seq long, status string, cursor_ts timestamp_ntz, cursor_id long"
    t = dt.datetime(2025, 6, 1)
    log = [("b1", 1, 1, "RUNNING", None, None), ("b1", 1, 2, "SUCCEEDED", t, 10),
           ("b2", 1, 3, "RUNNING", t, 10), ("b2", 1, 4, "FAILED", t, 10), ("b2", 2, 5, "RUNNING", t, 10),
           ("b2", 2, 5, "RUNNING", t, 10)]
    row = runlog.resume_point(spark.createDataFrame(log, schema)).first()
    assert tuple(row) == ("b1", t, 10, "b2", 3)
    done = log[:2]
    assert tuple(runlog.resume_point(spark.createDataFrame(done, schema)).first()) == ("b1", t, 10, None, 1)
    assert tuple(runlog.resume_point(spark.createDataFrame([], schema)).first()) == (None, None, None, None, 1)
