"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest
from llm.corpus import documents

from cardon.llm import spelling
from cardon.llm.spelling import near_words, spelling_variants, text_words


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(occurrences: list[str]) -> set[tuple]:
    n = {w: c for w, c in collections.Counter(occurrences).items() if len(w) >= 5 and c >= 3}
    links = collections.defaultdict(list)
    for a, b in itertools.combinations(n, 2):
        if near(a, b):
            links[a].append(b)
            links[b].append(a)
    best = {w: min(links[w], key=lambda v: (-n[v], v)) for w in n if links[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(links[w]), n[form[w]] if w in form else None) for w in n}


def words(seed: int) -> list[str]:
    """Few letters, so that many words are near, with runs of equal letters and an accent."""
    chance = random.Random(seed)
    known = ["".join(chance.choice("aabé") for _ in range(chance.randint(4, 8))) for _ in range(150)] + ["long" * 500, "long" * 500 + "a"]
    return [w for w in known for _ in range(chance.choice([2, 3, 4, 8, 20, 60]))]


@pytest.mark.parametrize("seed", [1, 3])
def test_variants_equal_all_pairs(spark, seed):
    made = words(seed)
    got = spelling_variants(spark.createDataFrame([(w,) for w in made] + [(None,)], "word string"))
    expected = brute_force(made)
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert any(r[1] and r[1] != r[2] for r in expected)


def test_crowded_filters_lose_nothing(spark, monkeypatch):
    """With hardly any room most edits pass by chance, and the join removes them."""
    distinct = sorted(set(words(1)))
    table = spark.createDataFrame([(w,) for w in distinct], "word string")
    monkeypatch.setattr(spelling.layout, "__defaults__", (16,))
    got = [tuple(r) for r in near_words(table).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in distinct for b in distinct if near(a, b)}


def test_words_of_odd_texts(spark):
    docs = documents(spark)
    expected = collections.Counter(
        re.sub("[A-Z]", lambda c: c[0].lower(), w) for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""))
    assert collections.Counter(r["word"] for r in text_words(docs).collect()) == expected
    assert spelling_variants(text_words(docs.where("false"))).count() == 0
