"""Recognising people of one register in another without a shared number.

Pairs are compared where both registers have the same birth date and a word of the name in common, or the same words in the name and the
same day and month of birth. How much each kind of agreement says is learnt from the data: how often
it occurs by chance, from random pairs, and how often among matches, by expectation maximisation over
the counts of all agreement patterns. There are at most 108 patterns, whatever the number of people.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardon.functions.text import fold_name
from cardon.operators.lookup import bounded_broadcast
from cardon.session import written

FIELDS = {"name": 4, "birth": 3, "sex": 3, "place": 3}
# Blocks with more people of one register are divided by sex and locality too.
BLOCK = 500
# People drawn from each register for random pairs, and the pairs made with each of them.
SAMPLE, PARTNERS = 5000, 20
MIN_PROBABILITY = 0.8
ROUNDS = 200


def comparable(people: DataFrame, key: str) -> DataFrame:
    """``_id, _name, _words, birth_date, sex, locality_id``; the name in capitals, without accents and punctuation."""
    name = F.trim(F.regexp_replace(fold_name(F.regexp_replace("full_name", r"[^\p{L}\p{M}]+", " ")), " +", " "))
    return (people.select(F.col(key).alias("_id"), name.alias("_name"), "birth_date", "sex", "locality_id")
            .withColumn("_words", F.array_join(F.array_sort(F.split("_name", " ")), " ")))


def _blocks(people: DataFrame) -> DataFrame:
    """``people`` once per block it belongs to (``_key``)."""
    by_word = F.transform(F.array_distinct(F.split("_name", " ")), lambda w: F.concat_ws("|", F.col("birth_date").cast("string"), w))
    by_name = F.concat_ws("|", F.date_format("birth_date", "MM-dd"), F.col("_words"))
    return (people.where("_name IS NOT NULL AND birth_date IS NOT NULL")
            .withColumn("_key", F.explode(F.array_append(by_word, by_name))))


def agreement(a: str, b: str) -> list[Column]:
    """How the people ``a`` and ``b`` agree in each field, 0 being the best."""
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    typed = F.least(F.levenshtein(x("_name"), y("_name"), 2), F.levenshtein(x("_words"), y("_words"), 2))
    alike = F.greatest(F.levenshtein(x("_name"), y("_name"), 2), F.levenshtein(x("_words"), y("_words"), 2))
    name = (F.when(x("_name") == y("_name"), 0).when(x("_words") == y("_words"), 1)
            .when((typed >= 0) | (alike >= 0), 2).otherwise(3))
    years = F.abs(F.year(x("birth_date")) - F.year(y("birth_date")))
    same_day = F.date_format(x("birth_date"), "MM-dd") == F.date_format(y("birth_date"), "MM-dd")
    birth = F.when(x("birth_date") == y("birth_date"), 0).when(same_day & (years == 1), 1).otherwise(2)
    known = lambda c: F.when(x(c) == y(c), 0).when(x(c).isNull() | y(c).isNull(), 1).otherwise(2)
    return [name.alias("name"), birth.alias("birth"), known("sex").alias("sex"), known("locality_id").alias("place")]


def candidate_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """``_a, _b`` and the agreement of every pair of people that share a block, once."""
    a, b = _blocks(a), _blocks(b)
    heavy = bounded_broadcast(a.groupBy("_key").count().where(F.col("count") > BLOCK).select("_key", F.lit(True).alias("_heavy")))
    finer = F.when(F.col("_heavy"), F.concat_ws("|", "_key", F.coalesce("sex", F.lit("-")), F.coalesce(F.col("locality_id").cast("string"), F.lit("-"))))
    person = F.struct("_id", "_name", "_words", "birth_date", "sex", "locality_id")
    a, b = (side.join(heavy, "_key", "left").select(F.coalesce(finer, "_key").alias("_key"), person.alias(name))
            for side, name in ((a, "a"), (b, "b")))
    return (a.join(b, "_key").select(F.col("a._id").alias("_a"), F.col("b._id").alias("_b"), *agreement("a", "b"))
            .dropDuplicates(["_a", "_b"]))


def chance_agreement(a: DataFrame, b: DataFrame) -> dict[str, list[float]]:
    """How often each field agrees in pairs of people drawn at random, from a bounded sample."""
    def drawn(people: DataFrame, name: str) -> DataFrame:
        some = people.orderBy(F.xxhash64("_id", F.lit(name)), "_id").limit(SAMPLE)
        return some.select(F.row_number().over(Window.orderBy(F.xxhash64("_id", F.lit(name)), "_id")).alias("_place"), F.struct(*people.columns).alias(name))

    partners = F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1)))
    left = drawn(a, "a").withColumn("_at", partners).withColumn("_place", F.pmod(F.col("_place") + F.col("_at") * 37, F.lit(SAMPLE)))
    counts = left.join(drawn(b, "b"), "_place").select(*agreement("a", "b")).groupBy(*FIELDS).count().collect()
    return {f: _shares(((r[f], r["count"]) for r in counts), levels) for f, levels in FIELDS.items()}


def _shares(weights: Iterable[tuple[int, float]], levels: int) -> list[float]:
    """The share of each level; one that never occurred counts as half an occurrence."""
    sums = [0.5] * levels
    for level, weight in weights:
        sums[level] += weight
    return [s / sum(sums) for s in sums]


def match_odds(patterns: list, chance: dict[str, list[float]], n_pairs: int) -> dict[tuple, float]:
    """The odds of each agreement pattern to be a match, given the counts of the patterns among ``n_pairs`` pairs in all."""
    match = {f: [0.9, *[0.1 / (levels - 1)] * (levels - 1)] for f, levels in FIELDS.items()}
    share = min(0.5, 1 / max(2, n_pairs) ** 0.5)
    odds: dict[tuple, float] = {}
    for _ in range(ROUNDS):
        ratio = {r[: len(FIELDS)]: prod(match[f][r[f]] / chance[f][r[f]] for f in FIELDS) for r in patterns}
        odds = {p: share / (1 - share) * x for p, x in ratio.items()}
        weight = {r[: len(FIELDS)]: r["count"] * odds[r[: len(FIELDS)]] / (1 + odds[r[: len(FIELDS)]]) for r in patterns}
        before, share = share, min(0.5, max(1e-15, sum(weight.values()) / max(1, n_pairs)))
        match = {f: _shares(((p[i], w) for p, w in weight.items()), levels) for i, (f, levels) in enumerate(FIELDS.items())}
        if abs(share - before) < 1e-9 * before:
            break
    return odds


def link_people(known: DataFrame, others: DataFrame, known_id: str, other_id: str, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per row of ``others``: ``other_id, linked_id, probability``.

    Both tables have ``full_name, birth_date, sex, locality_id``, and an id that is unique. ``linked_id`` is the person of ``known`` that the row
    most probably is, if that probability is at least ``min_probability``, else NULL. It weighs the best person against all other
    candidates and against being unknown. People of ``known`` who agree in every field count as one, with the smallest id. Rows without a
    name or birth date are never linked.
    """
    others = written(comparable(others, other_id), "linkage-others")
    same = ["_name", "_words", "birth_date", "sex", "locality_id"]
    people = written(comparable(known, known_id).groupBy(*same).agg(F.min("_id").alias("_id")).select("_id", *same), "linkage-people")
    pairs = written(candidate_pairs(people, others), "linkage-pairs")
    patterns = pairs.groupBy(*FIELDS).count().collect()
    odds = match_odds(patterns, chance_agreement(people, others), people.count() * others.count())
    table = known.sparkSession.createDataFrame([(*p, o) for p, o in odds.items()], ", ".join(f"{f} int" for f in FIELDS) + ", odds double")
    best = (pairs.join(F.broadcast(table), list(FIELDS)).groupBy("_b")
            .agg(F.max(F.struct("odds", (-F.col("_a")).alias("_minus"))).alias("_best"), F.sum("odds").alias("_sum"))
            .select(F.col("_b").alias("_id"), (-F.col("_best._minus")).alias("linked_id"),
                    (F.col("_best.odds") / (1 + F.col("_sum"))).alias("probability")).where(F.col("probability") >= min_probability))
    return others.select("_id").join(best, "_id", "left").withColumnRenamed("_id", other_id)
