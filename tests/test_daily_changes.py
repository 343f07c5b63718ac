"""Changed grants per day, against a plain count that knows all landings."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from cardon.session import fresh_folder
from cardon.streaming.daily_changes import read_daily_changes

START = dt.datetime(2025, 3, 1)


def made_files(seed: int) -> list[list[tuple]]:
    """Made-up office files in landing order: (file, line, landed, text, grant, changed). Some land at the same instant."""
    rng, files = random.Random(seed), []
    for n in range(9):
        landed = START + dt.timedelta(days=n - n % 3 // 2, hours=12)
        rows = [(f"north/{n}.csv", 1, landed, "header", None, None)]
        for line in range(2, 14):
            grant, changed = rng.randint(1, 9), landed - dt.timedelta(hours=rng.choice([1, 5, 20, 30, 47, 80, 200]))
            text = f"{grant};7;P1;10.00;2025-01-01 00:00:00;{changed:%Y-%m-%d %H:%M:%S};PAID"
            rows.append((f"north/{n}.csv", line, landed, text, grant, changed))
        rows.append((f"north/{n}.csv", 14, landed, "unreadable", None, None))
        files.append(rows + rows[3:5])  # repeated lines count once
    return files


def plain_counts(files: list[list[tuple]]) -> dict:
    valid = {r for rows in files for r in rows if r[4] is not None}
    grants, late = collections.defaultdict(set), collections.Counter()
    for _, _, landed, _, grant, changed in valid:
        earlier = [r[5] for r in valid if r[2] < landed]
        if earlier and changed < max(earlier) - dt.timedelta(days=1):
            late[changed.date()] += 1
        else:
            grants[changed.date()].add(grant)
    return {d: (len(grants[d]), late[d]) for d in {*grants, *late}}


def test_nothing_landed_gives_no_rows(spark):
    assert read_daily_changes(spark, fresh_folder(spark, "days")).count() == 0
