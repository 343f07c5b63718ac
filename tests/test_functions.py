"""Column functions on hand-built odd values, checked against plain Python."""

import datetime as dt
import random
import unicodedata

from pyspark.sql import functions as F

from cardon.functions import cursor as C
from cardon.functions import text as TX


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def _apply(spark, values, fn):
    rows = _one_column(spark, values).select("i", fn(F.col("v")).alias("out")).collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


def test_clean_text_collapses_unicode_space_and_composes_accents(spark):
    decomposed = unicodedata.normalize("NFD", "José Peña")
    values = ["  Ana  María\t", decomposed, " 　", "", None, "Ñandú  del\nSur"]
    assert _apply(spark, values, TX.clean_text) == ["Ana María", "José Peña", None, None, None, "Ñandú del Sur"]


def test_fold_name_matches_accent_and_case_variants(spark):
    values = ["Santa  María", "SANTA MARIA", unicodedata.normalize("NFD", "santa maría"), " Güemes ", "Ñandú"]
    assert _apply(spark, values, TX.fold_name) == ["SANTA MARIA", "SANTA MARIA", "SANTA MARIA", "GUEMES", "ÑANDU"]


def test_programme_and_document_keys(spark):
    assert _apply(spark, ["alim-01", " ALIM‑01 ", "Alim 01"], TX.programme_key) == ["ALIM01"] * 3
    assert _apply(spark, ["20.123.456-7", " 20 123 456 ", ".", None], TX.document_key) == \
        ["201234567", "20123456", None, None]


def test_cursor_predicates_equal_tuple_comparison(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = [(base + dt.timedelta(seconds=rnd.randint(0, 5)), rnd.randint(1, 6)) for _ in range(200)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, id bigint")
    lower = C.Cursor(base + dt.timedelta(seconds=2), 3)
    upper = C.Cursor(base + dt.timedelta(seconds=4), 2)
    got = sorted(tuple(r) for r in df.where(C.between(F.col("ts"), F.col("id"), lower, upper)).collect())
    want = sorted(r for r in rows if (lower.ts, lower.id) < r <= (upper.ts, upper.id))
    assert got == want
    assert df.where(C.between(F.col("ts"), F.col("id"), None, None)).count() == len(rows)
    looked_back = lower.minus(dt.timedelta(seconds=1))
    got = df.where(C.after(F.col("ts"), F.col("id"), looked_back)).count()
    assert got == sum(1 for r in rows if r[0] >= base + dt.timedelta(seconds=1))
