"""Corpus jobs against brute force on small tables with odd rows."""

from __future__ import annotations

import collections
import itertools
import os
import re
import struct
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from llm.corpus import SCHEMA, documents, rows
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardon.llm import exact_dedup, licenses, mixing, ngram_join, packing, quality_model, repetition, sharding, token_counts
from cardon.llm.components import components
from cardon.llm.tokens import tokenizer_path
from cardon.llm.words import word_blocks


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def words(text):
    return (text or "").encode().split()


def test_words_of_blocks_equal_split_words():
    texts = [r[1] for r in rows()]
    sizes, seen = [], {}
    for block in word_blocks(pa.array(texts, pa.string()), block_bytes=500):
        sizes += np.diff(block.offsets).tolist()
        for a, b, h in zip(block.starts, block.ends, block.hashes, strict=True):
            seen.setdefault(bytes(block.data[a:b]), set()).add(int(h))
    assert sizes == [len(words(t)) for t in texts]
    assert all(len(h) == 1 for h in seen.values()) and len(set().union(*seen.values())) == len(seen)


def test_mix_reaches_every_target(docs):
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows())
    size, by = collections.Counter(), collections.defaultdict(list)
    for r in got:
        assert r["size"] == len(words(r["text"])) and 0 <= r["taken"] <= 2 * r["size"]
        size[r["source"]] += r["size"]
        by[r["source"]].append(r)
    budget, names = 1.5 * sum(size.values()), [*sorted(s for s in size if s is not None), None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:
        level = (budget - sum(2 * size[s] for s in full)) / sum(weight[s] for s in names if s not in full)
        above = {s for s in names if s not in full and level * weight[s] > 2 * size[s]}
        if not above:
            break
        full |= above
    for s, of in by.items():
        target = 2 * size[s] if s in full else level * weight[s]
        assert all(r["source_size"] == size[s] and r["target"] == pytest.approx(target) for r in of)
        assert sum(r["taken"] for r in of) == pytest.approx(target, abs=4)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    key = lambda r: (r["doc_id"] is None, r["doc_id"], r["taken"])
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == mixing.mix_sources(docs).agg(F.sum("copies")).first()[0]


def test_near_copies_equal_all_pairs(docs):
    texts = {tuple(words(r[1])) for r in rows()} - {()}
    sets = {t: {t[i : i + 5] for i in range(max(1, len(t) - 4))} for t in texts}
    links = collections.defaultdict(set)
    for a, b in itertools.combinations(texts, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a].add(b)
            links[b].add(a)
    assert len(links) >= 7
    got = ngram_join.near_copies(docs).collect()
    assert len(got) == len(rows())
    text_of = {r[0]: tuple(words(r[1])) for r in rows()}
    ids = collections.defaultdict(list)
    for i, t in text_of.items():
        ids[t].append(i)
    for r in got:
        mine = text_of[r["doc_id"]]
        assert r["n_links"] == len(links[mine])
        if not mine:
            assert r["class_id"] == r["doc_id"]
            continue
        reached, more = set(), {mine}
        while more:
            reached |= more
            more = set().union(*(links[t] for t in more)) - reached
        assert r["class_id"] == min((i for t in reached for i in ids[t] if i is not None), default=None)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Near copies of one text, more than a block holds: every pair is counted once."""
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    base = [f"w{i}" for i in range(60)]
    made = [" ".join(base[:k] + [f"x{k}"] + base[k:]) for k in range(0, 60, 3)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string")
    sets = [{tuple(t.split()[i : i + 5]) for i in range(57)} for t in made]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    got = ngram_join.near_copies(table).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == expected and {r["class_id"] for r in got} == {0}


def test_one_document_of_every_class_stays(docs):
    kept = ngram_join.one_per_class(docs)
    classes = {(r["class_id"], r["class_id"] is None and r["doc_id"]) for r in ngram_join.near_copies(docs).collect()}
    assert kept.columns == docs.columns and kept.count() == len(classes)


def test_rows_that_share_an_id_stand_for_themselves(spark):
    """Unrelated texts with one id both stay, and near copies without an id leave one."""
    own = [" ".join(f"{c}{i}" for i in range(60)) for c in "abcd"]
    near = lambda t: t + " more"
    rows = [(1, own[0]), (1, own[1]), (2, near(own[0])), (2, own[2]), (None, own[3]), (None, near(own[3])), (3, None), (3, ""), (4, own[2]), (4, own[2])]
    kept = ngram_join.one_per_class(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    ids = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept)
    assert [i for i in ids if i[0]] == sorted([(1, own[0]), (1, own[1]), (2, own[2]), (3, ""), (3, "")])
    assert len([i for i in ids if not i[0]]) == 1


def test_longest_repeat_equals_brute_force(spark):
    """Texts over two words, in which passages stand many times and overlap."""
    texts = [" ".join(np.random.default_rng(seed).choice(["a", "b"], 20 + seed)) for seed in range(150)]
    got = repetition.judge_repetition(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()
    for r in got:
        own = r["text"].split()
        longest = max(next((n for n in range(len(own) - j) if own[i + n] != own[j + n]), len(own) - j) for j in range(len(own)) for i in range(j))
        assert r["longest_repeat"] == (longest if longest >= 8 else 0)


def test_pipeline_stages_keep_rows_and_columns(spark, docs):
    """What the filtering stages leave of odd rows, with columns named like the measures, equals brute force."""
    table = docs.withColumn("n_words", F.lit("mine"))
    expected = {(r["doc_id"], r["text"]) for r in repetition.judge_repetition(docs).where("kept").collect()}
    stage = corpus_pipeline.drop_repetitive(spark, table, "")
    assert stage.columns == table.columns and {(r["doc_id"], r["text"]) for r in stage.collect()} == expected
    assert {(r["n_words"], r["kept"], r["size"]) for r in stage.collect()} == {("mine", 1, "own")}
    first = {}
    for doc_id, text in sorted(expected, key=lambda r: (r[0] is None, r[0])):
        first.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text), doc_id)
    stage = corpus_pipeline.drop_exact_copies(spark, stage, "")
    assert stage.columns == table.columns and sorted(r["doc_id"] or -1 for r in stage.collect()) == sorted(i or -1 for i in first.values())
    classes = {r["doc_id"]: r["class_id"] for r in ngram_join.near_copies(stage).collect()}
    stage = corpus_pipeline.drop_near_copies(spark, stage, "")
    assert stage.columns == table.columns and {r["doc_id"] for r in stage.collect()} == set(classes.values())


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    got = components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in got} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}
    assert len(got) == 81


def test_repetition_equals_window_counts(docs):
    got = repetition.judge_repetition(docs).collect()
    assert len(got) == len(rows())
    for r in got:
        own = words(r["text"])
        windows = collections.defaultdict(list)
        for i in range(len(own) - 7):
            windows[tuple(own[i : i + 8])].append(i)
        inside = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in (r["text"] or "").split("\n") if x.encode().split()]
        assert (r["n_words"], r["word_chars"]) == (len(own), sum(len(w.decode()) for w in own))
        assert (r["n_repeat_words"], r["n_dup_lines"]) == (len(inside), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(own) < 20 or 100 * len(inside) > 30 * len(own))
        assert not (r["kept"] and r["base_failed"])


def test_longest_repeat_and_its_rule(spark):
    """A passage of 60 words twice in 500 covers too little for the base rule, but is too long a repeat."""
    own = [f"w{i}" for i in range(440)]
    text = " ".join(own + own[100:160])
    row = repetition.judge_repetition(spark.createDataFrame([(text,), (" ".join(own),)], "text string")).collect()
    assert [(r["longest_repeat"], r["n_repeat_words"], r["base_failed"], r["kept"]) for r in row] == [
        (60, 120, False, False), (0, 0, False, True)]


def test_exact_copies_equal_reference_sql(spark, tmp_path):
    plain = spark.createDataFrame([r for r in rows() if r[0] is not None], SCHEMA)
    plain.write.parquet(str(tmp_path / "documents.parquet"))
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    expected = con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, str(tmp_path)).collect())) == sorted(expected)


def test_directory_splits_only_overfull_buckets():
    cells = {0: 5, 1: 5, 2: 90, 9: 30}
    buckets = exact_dedup.directory(cells, capacity=40, max_depth=4)
    assert [(p << (4 - d), (p + 1) << (4 - d)) for p, d in buckets] == [(0, 2), (2, 3), (3, 4), (4, 8), (8, 16)]


def test_one_row_of_each_text_stays(docs):
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub("[\x20\x09-\x0d]+", " ", r[1] or "") for r in rows()})


def test_texts_under_one_key_are_told_apart(spark, monkeypatch):
    """With keys of two bits nearly every text collides with others."""
    wide = exact_dedup.F.xxhash64
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: F.shiftleft(F.pmod(wide(*c), F.lit(4)), 62))
    texts = [f"text {i % 17}" for i in range(60)] + ["alone", None, ""]
    got = exact_dedup.find_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    same = lambda t: [i for i, other in enumerate(texts) if (other or "") == (t or "")]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == [
        (i, same(t)[0], len(same(t)), same(t)[0] == i) for i, t in enumerate(texts)]


def test_copies_share_a_shard(spark):
    """300 texts with ten copies each among single ones, and one text that outweighs three shards."""
    texts = [f"copied {i % 300} " * (1 + i % 300 % 40) for i in range(3000)] + [f"single {i} " * 20 for i in range(4000)]
    texts += ["everywhere " * 20] * 1500
    table = spark.createDataFrame([(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)], "doc_id int, text string, lang string, source string")
    homes, loads = collections.defaultdict(set), collections.Counter()
    for r in sharding.shard_documents(table).collect():
        homes[r["text"]].add(r["shard"])
        loads[r["shard"]] += len(r["text"]) + 8
    assert {t for t, s in homes.items() if len(s) > 1} == {"everywhere " * 20}
    assert len(loads) == 24 and max(loads.values()) < 1.02 * min(loads.values())


def test_shards_hold_near_equal_bytes(spark, docs):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), F.pmod(F.hash("id"), F.lit(90))).alias("text"),
                                     F.lit("en").alias("lang"), F.pmod("id", F.lit(3)).cast("string").alias("source"))
    got = sharding.shard_documents(table).toPandas()
    got["size"] = [len(t.encode()) + 8 for t in got["text"]]
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 24 and sizes.max() < 1.1 * sizes.min()
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_shards_hold_whole_documents(spark, docs, tmp_path):
    """Also those with a repeated or NULL id, and with columns of their own."""
    odd = sharding.shard_documents(docs)
    assert odd.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(repr, odd.drop("shard", "slot").collect())) == sorted(map(repr, docs.collect()))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    places = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in places) == sorted(
        (len(t) + 8, zlib.crc32(t)) for t in ((r[1] or "").encode() for r in rows()))
    assert len({(r["shard"], r["slot"]) for r in places}) == len(places)


def test_license_phrases_equal_a_plain_scan(spark):
    texts = ["All rights reserved. ALL-RIGHTS reserved", "GNU General Public License, version 3", None, "", "cc by", "CC BY-NC 4.0 cc",
             "Released under the MIT License.", "general public  public license", "by cc by", "éall rights reserved", "all rights reserved" * 2]
    got = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    for r in got:
        own = re.findall("[a-z0-9\x80-\U0010ffff]+", (r["text"] or "").lower())
        at = sorted(i for t in licenses.PHRASES for i in range(len(own)) if own[i : i + len(t.phrase.split())] == t.phrase.split())
        assert (r["n_words"], r["places"]) == (len(own), at)
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert got[5]["labels"] == "cc-by,cc-by-nc" and got[6]["labels"] == "mit"


def test_token_counts_equal_the_tokenizer(docs, tokenizer):
    got = token_counts.count_tokens(docs, tokenizer_path()).collect()
    expected = [(r[0], len((r[1] or "").encode()), len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows()]
    order = lambda x: (x[0] is None, x)
    assert sorted(((r[0], r["n_bytes"], r["n_tokens"]) for r in got), key=order) == sorted(expected, key=order)


def test_packing_returns_every_id_once(spark, tokenizer, tmp_path):
    made = [r for r in rows() if r[0] is not None][:-2]
    table = spark.createDataFrame(made, SCHEMA)
    got = packing.pack_documents(table, tokenizer_path()).collect()
    of, bins = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        of[r["doc_id"]].append(r)
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, *_ in made:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(of[doc_id], key=lambda r: r["start"]):
            part = struct.pack(f"<{r['length']}I", *ids[at : at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids"]) == (at, len(ids), part)
            at += r["length"]
        assert at == len(ids)
    for pieces in bins.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
    table.write.parquet(str(tmp_path / "documents.parquet"))
    places = packing.packed_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, places)) == sorted(tuple(r[:3]) + (zlib.crc32(r["ids"]),) + tuple(r[4:]) for r in got)


def test_best_filling_equals_all_multisets():
    for seed in range(30):
        chance = np.random.default_rng(seed)
        counts = {int(k): int(chance.integers(1, 4)) for k in chance.integers(1, 40, 4)}
        used = packing.best_filling(counts, 50)
        sums = {sum(k * n for k, n in zip(counts, many, strict=True)) for many in itertools.product(*(range(n + 1) for n in counts.values()))
                if many[list(counts).index(max(counts))]}
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 50)
        assert all(n <= counts[k] for k, n in used.items())


def test_pair_sum_identity():
    """The linear-time score equals the sum over all pairs of features."""
    block = next(word_blocks(pa.array(["aa bb aa cc! 12", "dd"])))
    of = quality_model.features(block, np.array([15.0, -1.0]))
    chance = np.random.default_rng(1)
    n = quality_model.HASHED + quality_model.STRUCTURE
    model = quality_model.Model(0.3, chance.normal(size=n), chance.normal(size=(n, 8)), np.zeros(12), np.ones(12))
    x = np.zeros((2, n))
    x[of.text, of.word] = of.share
    x[:, quality_model.HASHED :] = np.clip(of.structure, -4, 4) / np.sqrt(12)
    for row, score in zip(x, quality_model.scores(model, of), strict=True):
        at = np.flatnonzero(row)
        pairs = sum(model.vectors[i] @ model.vectors[j] * row[i] * row[j] for i, j in itertools.combinations(at, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-(0.3 + model.weights @ row + pairs))), abs=1e-9)


def test_quality_on_held_out_labels(spark, sf001):
    got = quality_model.document_quality(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id")
    held = got.where("held_out").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.9 and held["score"].between(0, 1).all()


def test_quality_scores_odd_rows(docs, spark):
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(30)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels)).collect()
    assert len(scored) == len(rows()) and all(0 <= r["score"] <= 1 for r in scored)
    unlabelled = quality_model.learn_quality(docs, labels.where("false"))
    assert {r["score"] for r in quality_model.score_quality(docs, unlabelled).collect()} == {0.5}


def test_empty_tables(spark, docs):
    empty = docs.where("false").select("doc_id", "text", "lang", "source")
    for job in (mixing.mix_sources, mixing.mixed_documents, ngram_join.near_copies, ngram_join.one_per_class, repetition.judge_repetition,
                exact_dedup.find_copies, sharding.shard_documents, licenses.scan_licenses,
                lambda d: token_counts.count_tokens(d, tokenizer_path()), lambda d: packing.pack_documents(d, tokenizer_path())):
        assert job(empty).count() == 0
