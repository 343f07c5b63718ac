"""Removing shared lines, against plain sets. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random

import duckdb
import numpy as np
from helpers import normalized
from llm.corpus import SCHEMA, documents
from pyspark.sql import functions as F

from cardon.llm import shared_lines
from cardon.llm.shared_lines import ASCII_SPACE, SHARED_LINES_SQL, drop_shared_lines, perfect_hash, places


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(ASCII_SPACE))


def made_rows() -> list[tuple]:
    """Documents from a pool of lines: some in nearly all of them, some twice in one, some too short to count."""
    chance = random.Random(3)
    pool = [f"A passage number {i} that several documents may hold, É{i}" for i in range(40)] + ["short", "", "x" * 39, "x" * 40]
    rows = []
    for i in range(120):
        lines = [chance.choice(pool[: 3 + i % 42]) for _ in range(i % 9)] + [pool[0]] * (i % 3) + [f"A line of document {i} alone, and of no other one"]
        rows.append((i, "\n".join(chance.choice(["", " \t", "\r"]) + (x.upper() if i % 7 == 0 else x) + chance.choice(["", "\x0b"]) for x in lines)))
    return [*rows, (500, None), (501, ""), (502, "\n\n"), (503, pool[0] + "\n" + "y " * 60000)]


def brute_force(rows: list[tuple]) -> collections.Counter:
    holders = collections.defaultdict(list)
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(-1 if doc_id is None else doc_id)
    found = collections.Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [len(k := key(x)) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != (-1 if doc_id is None else doc_id) for x in lines]
        found[doc_id, "\n".join(x for x, g in zip(lines, gone, strict=True) if not g), len(lines), sum(gone)] += 1
    return found


def result(df) -> collections.Counter:
    return collections.Counter(tuple(r) for r in df.select("doc_id", "text", "n_lines", "n_dropped").collect())


def test_lines_equal_brute_force(spark, monkeypatch):
    """Also with several shards, and copies of those that hold common lines."""
    rows = made_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sum(n for *_, n in brute_force(rows)) > 100
    assert result(drop_shared_lines(table)) == brute_force(rows)
    monkeypatch.setattr(shared_lines.line_index, "__defaults__", (7, 20))
    lines = shared_lines.hashed_lines(table.select(F.col("doc_id").alias("_id"), F.lit(0).alias("_text"), F.coalesce("text", F.lit("")).alias("_whole")), 40)
    index, shards = shared_lines.line_index(lines)
    assert shards > 3 and index.agg(F.max("_copies")).first()[0] > 2
    assert result(drop_shared_lines(table)) == brute_force(rows)


def test_odd_rows_and_clashing_columns(spark):
    """NULL and repeated ids, repeated rows, and columns named like those the job adds."""
    line = "a line that all of these made up documents have in common"
    rows = [(None, line), (None, f"{line}\nb"), (1, line), (2, line), (2, line), (2, f"c\n{line}"), (1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("own"))
    assert result(drop_shared_lines(table)) == brute_force(rows)
    docs = documents(spark)
    kept = drop_shared_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"] and kept.count() == docs.count()
    assert drop_shared_lines(docs.where("false")).count() == 0


def test_query_equals_reference_sql(spark, tmp_path):
    spark.createDataFrame([(i, t, None, None, None) for i, t in made_rows()], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    got = shared_lines.documents_without_shared_lines(spark, str(tmp_path)).collect()
    assert normalized(got) == normalized(con.sql(SHARED_LINES_SQL).fetchall())


def test_perfect_hash_is_minimal():
    a, b = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    slots, sizes = perfect_hash(a, b)
    assert sorted(places(slots, sizes, a, b)) == list(range(5000))
    none = perfect_hash(a[:0], b[:0])
    assert set(places(*none, a, b)) == {-1}
