"""Spelling variants: words that differ by one letter, grouped under the form that is written most.

Every word tries all words one edit away against Bloom filters of the vocabulary, one filter per word length. The
filters are small enough to be sent to every task. Few edits pass, and only those are
joined with the vocabulary, which removes the ones that passed by chance.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardon.llm.tables import read_table, stored
from cardon.llm.words import mixed

# Runs of letters: A to Z and the upper part of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS = 5
MIN_COUNT = 3
# A form must be written this many times as often as its variant.
DOMINANCE = 2
# Bits of the filters per word, and the most bytes of all filters. With more words than that allows, more edits
# pass by chance and are removed by the join; no variant is lost.
BITS_PER_WORD = 16
MAX_FILTER_BYTES = 32 << 20
# Words whose edits one task tries, and the edits it tries at once.
TASK_WORDS = 4000
EDITS_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Filters(NamedTuple):
    """Blocked Bloom filters: the words of each length share the 64-bit blocks from ``first`` on, ``size`` of them."""

    blocks: np.ndarray
    first: dict[int, int]
    size: dict[int, int]


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row per word."""
    return np.array(words, dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


def place(sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a word in its filter, and the four bits it sets there."""
    h = mixed(sums)
    bits = mixed(h)
    mask = np.zeros_like(h)
    for i in range(4):
        mask |= np.uint64(1) << ((bits >> np.uint64(6 * i)) & np.uint64(63))
    return (h % np.uint64(size)).astype(np.int64), mask


def layout(lengths: dict[int, int], max_bytes: int = MAX_FILTER_BYTES) -> tuple[dict[int, int], dict[int, int]]:
    """Where the filter of each word length begins and how many blocks it has, from the number of words."""
    share = min(1.0, max_bytes * 8 / max(1, BITS_PER_WORD * sum(lengths.values())))
    size = {n: max(1, int(share * BITS_PER_WORD * words / 64)) for n, words in sorted(lengths.items())}
    ends = np.cumsum(list(size.values())).tolist()
    return dict(zip(size, [0, *ends[:-1]], strict=True)) if size else {}, size


def build_filters(vocabulary: DataFrame) -> Filters:
    """The filters of ``vocabulary(word)``. Their blocks are filled by Spark; at most ``MAX_FILTER_BYTES`` of them reach the driver."""
    first, size = layout({r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()})

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words in by_length(batch.column("word").to_pylist()):
                sums = (letters_of(words, length).astype(np.uint64) * _powers(length)).sum(axis=1, dtype=np.uint64)
                block, mask = place(sums, size[length])
                yield pa.RecordBatch.from_arrays([pa.array(block + first[length]), pa.array(mask.view(np.int64))], ["block", "mask"])

    rows = vocabulary.select("word").mapInArrow(filled, "block long, mask long").groupBy("block").agg(F.bit_or("mask").alias("mask"))
    table = rows.toArrow()
    blocks = np.zeros(sum(size.values()), dtype=np.uint64)
    blocks[table["block"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
    return Filters(blocks, first, size)


def by_length(words: list[str]) -> Iterator[tuple[int, list[str]]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    yield from groups.items()


def passing_edits(words: list[str], length: int, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words one edit away that pass the filters, as (which words, edited words).

    Letters are only taken out or replaced by greater ones, so every pair of near words comes from one of the two.
    """
    rows = letters_of(words, length)
    powers, inverse = _powers(length), np.uint64(_INVERSE)
    terms = rows.astype(np.uint64) * powers
    total = terms.sum(axis=1, dtype=np.uint64)

    def passed(sums: np.ndarray, size: int, first: int) -> np.ndarray:
        block, mask = place(sums, size)
        return filters.blocks[first + block] & mask == mask

    before = np.zeros(len(rows), dtype=np.uint64)
    for i in range(length):
        if length - 1 in filters.size:
            # Of a run of equal letters, taking out any one gives the same word.
            new = np.ones(len(rows), dtype=bool) if i == 0 else rows[:, i] != rows[:, i - 1]
            rest = before + (total - before - terms[:, i]) * inverse
            at = np.flatnonzero(new & passed(rest, filters.size[length - 1], filters.first[length - 1]))
            if len(at) and length > 1:
                yield at, np.delete(rows[at], i, axis=1).copy().view(f"<U{length - 1}").ravel().tolist()
        change = (alphabet.astype(np.uint64)[None, :] - rows[:, i, None].astype(np.uint64)) * powers[i]
        hit = passed(total[:, None] + change, filters.size[length], filters.first[length]) & (alphabet[None, :] > rows[:, i, None])
        at, letter = np.nonzero(hit)
        if len(at):
            edited = rows[at].copy()
            edited[:, i] = alphabet[letter]
            yield at, edited.view(f"<U{length}").ravel().tolist()
        before = before + terms[:, i]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near`` for every word of ``vocabulary(word)`` and each other one that is one edit away."""
    spark = vocabulary.sparkSession
    filters = spark.sparkContext.broadcast(build_filters(vocabulary))
    # One row per letter in use; words are made of a bounded set of letters.
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("l")).where("l <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters), dtype=np.uint32)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words in by_length(batch.column("word").to_pylist()):
                step = max(1, EDITS_AT_ONCE // max(length, len(alphabet)))
                for first in range(0, len(words), step):
                    some = words[first : first + step]
                    for at, edited in passing_edits(some, length, alphabet, filters.value):
                        yield pa.RecordBatch.from_arrays([pa.array([some[i] for i in at], pa.string()), pa.array(edited, pa.string())],
                                                         ["word", "near"])

    tasks = max(1, -(-vocabulary.count() // TASK_WORDS))
    found = vocabulary.select("word").repartition(tasks, "word").mapInArrow(edits, "word string, near string")
    exact = stored(found.join(vocabulary.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near"), "near-words")
    return exact.unionByName(exact.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow_forms(words: DataFrame) -> DataFrame:
    """``word, root`` of ``words(word, form)``: the last word that the forms lead to.

    Every round doubles the distance looked ahead. A form is written at least twice as often as its variant, so
    chains are short and end.
    """
    ahead = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(ahead.join(after, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                  F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        ahead = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return ahead


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """One row per distinct word: ``word, form, root, n, n_near, form_n``.

    ``words(word)`` has a row per occurrence; words of fewer than ``min_chars`` code points or ``min_count`` occurrences are left out, and so is NULL.
    ``n_near`` counts the words that differ by one inserted, deleted or replaced code point. ``form`` is the most frequent of them (of equal
    ones the smallest by code point) if it occurs ``dominance`` times as often, else NULL. ``root`` is where forms lead in the end, the word
    itself without one. Words of any length count whole, an empty table gives an empty one, and other columns are ignored.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants, or forms could lead in circles")
    vocabulary = stored(words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= min_count), "vocabulary")
    counts = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (near_words(vocabulary).join(counts, "near").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("_n"), F.col("near").alias("_form"))).alias("_best")))
    rows = vocabulary.join(best, "word", "left")
    leads = -F.col("_best._n") >= dominance * F.col("n")
    formed = stored(rows.select("word", F.when(leads, F.col("_best._form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                F.when(leads, -F.col("_best._n")).alias("form_n")), "spelling-forms")
    return (formed.join(follow_forms(formed), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def text_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, once per run of letters, with the run as ``word``, A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    others = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*others, F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def document_spelling(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spelling variants in all texts of ``documents``."""
    return spelling_variants(text_words(read_table(spark, source_dir, "documents").select("text")))
