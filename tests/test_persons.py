"""People from several registers, and suggestions for misspelt provinces. The people are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import re

import pytest
from helpers import duckdb_rows

from cardon.operators.linkage import link_people
from cardon.operators.registers import merge_registers
from cardon.plans.model import ROUTED_GRANTS_SQL, _fold_sql
from cardon.plans.persons import person_records
from cardon.plans.suggestions import suggest_provinces

PEOPLE = "beneficiary_id long, full_name string, birth_date date, sex string, locality_id int, household_size int"


def test_each_value_comes_from_the_most_trusted_register(spark):
    day = dt.date(1980, 5, 1)
    made = {"CIVIL": [(1, "  ", None, "F", None, None), (2, " Ana  Paz", day, None, None, 3), (2, "Zoe", None, None, None, None)],
            "OFFICE": [(1, "ana", day, "", 7, None), (3, None, None, None, None, None)], "HEALTH": [(1, "Ana P", None, "M", 8, 4), (2, "x", None, "M", 9, None)]}
    expected = {(1, "ana", day, "F", 7, 4, "OFFICE", "OFFICE"), (2, "Ana Paz", day, "M", 9, 3, "CIVIL", "HEALTH"), (3, *[None] * 7)}
    for order in itertools.permutations(made):
        got = person_records({name: spark.createDataFrame(made[name][::-1], PEOPLE) for name in order})
        assert {tuple(r) for r in got.collect()} == expected and got.count() == 3
    with pytest.raises(ValueError, match="OTHER"):
        merge_registers({"CIVIL": got}, "beneficiary_id", {"sex": ("OTHER",)})


def test_people_are_recognised_despite_errors(spark):
    """Typing errors are bridged, a stranger and a person without a birth date stay unlinked, and a default date shared by many splits blocks."""
    syllables = ["ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pe"]
    chance = random.Random(7)
    surnames = ["".join(chance.choices(syllables, k=5)).title() for _ in range(1700)]
    name = lambda i: surnames[i] + ", " + ("Ana", "Luis", "Eva")[i % 3]
    day = lambda i: dt.date(1900, 1, 1) if i % 3 == 0 else dt.date(1950, 1, 1) + dt.timedelta(days=i * 37 % 20000)
    people = [(i, name(i), day(i), "FM"[i % 2], i % 40, None) for i in range(1700)]
    typed = [(i, p[1][:1] + p[1][2:], *p[2:]) for i, p in enumerate(people) if i % 5 == 0]
    others = [*typed, (5001, "Wrzyxen, Olaf", dt.date(1960, 1, 1), "M", 3, None), (5002, name(1), None, "M", 1, None)]
    got = {r["other"]: r["linked_id"] for r in link_people(spark.createDataFrame(people, PEOPLE), spark.createDataFrame(
        others, PEOPLE.replace("beneficiary_id", "other")), "beneficiary_id", "other").collect()}
    assert len(got) == len(others) and got[5001] is None and got[5002] is None
    assert sum(got[i] == i for i, *_ in typed) > 0.95 * len(typed) and sum(got[i] not in (i, None) for i, *_ in typed) < 0.02 * len(typed)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark, sf001):
    rows = lambda sql: duckdb_rows(sf001, sql)[1]
    aliases = rows(f"SELECT {_fold_sql('alias')}, province_code FROM province_aliases")
    texts = rows(ROUTED_GRANTS_SQL + f""", w AS (SELECT locality_id, count(*) AS n FROM r WHERE outcome = 'UNKNOWN_PROVINCE' GROUP BY 1)
        SELECT {_fold_sql('province')} AS t, count(*), coalesce(sum(n), 0) FROM l LEFT JOIN w USING (locality_id)
        WHERE province_code IS NULL AND {_fold_sql('province')} IS NOT NULL GROUP BY 1""")
    names, expected = dict(rows("SELECT province_code, province_name FROM provinces")), set()
    for text, n_localities, n_grants in texts:
        words = re.split(" ", text)
        runs = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
        distance = {}
        for alias, code in aliases:
            distance[code] = min(distance.get(code, 99), *(edits(run, alias) for run in runs))
        for code, d in distance.items():
            rank = 1 + sum(other < d for other in distance.values())
            if rank <= 3:
                expected.add((text, code, names[code], d, rank, n_localities, int(n_grants)))
    got = suggest_provinces(spark, sf001)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected) >= 3
    assert os.path.isdir(sf001)
