"""The dataset manifest against a tree built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from llm.corpus import documents
from pyspark.sql import functions as F

from cardon.llm import manifest
from cardon.llm.manifest import dataset_manifest, siblings

FIELDS = ["doc_id", "source", "text"]


def H(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf what stands before and after its node in each run."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            paths[i].append(("".join(level[run:place]), "".join(level[place + 1 : run + 16])))
        level, at = [H(*level[i : i + 16]) for i in range(0, len(level), 16)], [place // 16 for place in at]
    return level[0], paths


def brute_force(rows: list[tuple], received) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = {g: tree([leaf(*r) for r in own]) for g, own in groups.items()}
    root, above = tree([t[0] for t in trees.values()])
    expected = {}
    for (group, own), up in zip(groups.items(), above, strict=True):
        for row, path in zip(own, trees[group][1], strict=True):
            now = leaf(row[0], row[1], received(row))
            for before, after in path + up:
                now = H(before, now, after)
            expected[row[0]] = (leaf(*row), trees[group][0], root, "".join(a + b for a, b in path + up), now, now == root)
    return expected


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "b": 16, "ä": 1, "a": 300}, {"hot": 4500, "z": 20},
                                   {f"s{i}": 2 for i in range(20)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    """One leaf, runs of one, more rows than a block holds, and more groups than a run."""
    rows, n = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7919 % 10007, group, None if n % 10 == 3 else f"Text É {n}"))
            n += 1
    changed = lambda r: r[2].lower() if r[2] and r[0] % 5 == 0 else r[2]
    table = spark.createDataFrame([(*r, changed(r)) for r in rows], "doc_id long, source string, text string, received string").repartition(5)
    got = dataset_manifest(table, FIELDS, "source", "doc_id", {"text": "received"})
    got = got.select("doc_id", "leaf", "subroot", "root", siblings(F.col("proof")), "folded_root", "verified").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute_force(rows, changed)
    assert len(got) == len(rows) and 0 <= sum(r["verified"] for r in got) <= len(rows)


def test_odd_rows(spark):
    """Repeated rows and NULL ids have places of their own, and nothing received means that all is verified."""
    docs = documents(spark)
    got = dataset_manifest(docs, FIELDS, "source", "doc_id").collect()
    assert len(got) == docs.count() and all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1
    again = dataset_manifest(docs.repartition(7), FIELDS, "source", "doc_id").first()
    assert again["root"] == got[0]["root"]
    assert dataset_manifest(docs.where("false"), FIELDS, "source", "doc_id").count() == 0


def test_lengths_tell_rows_apart(spark):
    rows = spark.createDataFrame([("a", "1:b"), ("a1:", "b"), (None, "-"), ("-", None)], "x string, y string")
    assert rows.select(manifest.leaf([F.col("x"), F.col("y")])).distinct().count() == 4
