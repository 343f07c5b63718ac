"""Quality rules on repetition inside a text.

A suffix array over a text's words, with the longest common prefixes of neighbours, gives its repeated
passages. The union of their spans says how much of the text they cover. Texts that are mostly
repetition, or that repeat one passage of great length, are rejected together with very short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardon.llm.tables import read_table
from cardon.llm.words import Block, mixed, word_blocks

# The shortest repeated passage that counts, in words.
PASSAGE = 8
MIN_WORDS = 20
# Words in repeated passages, in percent of all words.
MAX_COVERED = 30
# The longest repeated passage, in percent of all words, for passages of LONG words or more.
MAX_LONGEST, LONG = 10, 50
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeats(hashes: np.ndarray, texts: np.ndarray, passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated passages of each text: where they begin, their length, and the other place they stand at.

    ``hashes`` are the words of several texts in a row and ``texts`` says to which each belongs. Only texts in which some
    ``passage`` words occur twice are sorted. Suffixes are ranked by their first word, then by twice as many words each time,
    until the ranks tell all apart. Neighbours in that order have the longest common prefixes, which the ranks
    of each length give from the longest down.
    """
    none = np.zeros(0, dtype=np.int64)
    n = len(hashes)
    if n <= passage:
        return none, none, none
    window = np.zeros(n - passage + 1, dtype=np.uint64)
    for i in range(passage):
        window = mixed(window + hashes[i : n - passage + 1 + i])
    at = np.flatnonzero(texts[: n - passage + 1] == texts[passage - 1 :])
    keys = mixed(window[at] ^ mixed(texts[at].astype(np.uint64) + np.uint64(1)))
    _, rank, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeating = np.zeros(int(texts[-1]) + 1, dtype=bool)
    repeating[texts[at[times[rank] > 1]]] = True
    words = np.flatnonzero(repeating[texts])
    m, owner = len(words), texts[words]
    if not m:
        return none, none, none

    def numbered(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((second, first))
        new = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
        ranks = np.full(m + 1, -1, dtype=np.int32)
        ranks[order] = np.concatenate([[0], np.cumsum(new)])
        return order, ranks

    # ranks[k][i] is the place of the 2**k words from i on among all of their text; place m is past the end.
    order, now = numbered(owner, hashes[words])
    ranks = [now]
    while now.max() < m - 1:
        ahead = np.minimum(np.arange(m) + (1 << len(ranks) - 1), m)
        inside = np.append(owner, -1)[ahead] == owner
        order, now = numbered(now[:m], np.where(inside, now[ahead], -1))
        ranks.append(now)
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(m - 1, dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        step = np.where(ranks[k][left] == ranks[k][right], 1 << k, 0)
        common, left, right = common + step, np.minimum(left + step, m), np.minimum(right + step, m)
    found = common >= passage
    return words[order[:-1][found]], common[found], words[order[1:][found]]


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the union of the spans."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
    return len(lines) - len(set(lines))


def measure(block: Block) -> dict[str, np.ndarray]:
    """The measures of every text of a block, but for its lines."""
    n_texts, n = len(block.offsets) - 1, len(block.hashes)
    n_words = np.diff(block.offsets)
    texts = np.repeat(np.arange(n_texts), n_words)
    leads = (block.data & 0xC0) != 0x80
    in_word = _word_flags(block)
    symbols = np.isin(block.data, np.frombuffer(SYMBOLS, dtype=np.uint8))
    starts, lengths, others = repeats(block.hashes, texts)
    spans = covered(np.concatenate([starts, others]), np.concatenate([lengths, lengths]), n)
    longest = np.zeros(n_texts, dtype=np.int64)
    if len(starts):
        np.maximum.at(longest, texts[starts], lengths)
    return {"n_words": n_words, "word_chars": _per_text(leads & in_word, block.bounds),
            "n_symbols": _per_text(symbols, block.bounds),
            "n_repeat_words": _per_text(spans, block.offsets), "longest_repeat": longest}


def _word_flags(block: Block) -> np.ndarray:
    edges = np.zeros(len(block.data) + 1, dtype=np.int8)
    edges[block.starts] += 1
    edges[block.ends] -= 1
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def judge_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with the measures, ``base_failed`` and ``kept``.

    A text fails the base rule with fewer than 20 words, or with over 30 % of its words in passages of eight words
    that occur twice or more. It is kept if it passes and no long passage repeats over too much of it. NULL and blank
    texts have no words and fail. Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop(*MEASURES, "base_failed", "kept")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(m, T.LongType()) for m in MEASURES),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            for block in word_blocks(texts):
                part = batch.slice(block.first, len(block.offsets) - 1)
                m = measure(block)
                m["n_dup_lines"] = np.array([repeated_lines(t.as_py()) for t in part.column(text)], dtype=np.int64)
                words = m["n_words"]
                failed = (words < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_COVERED * words)
                long = (m["longest_repeat"] >= LONG) & (100 * m["longest_repeat"] > MAX_LONGEST * words)
                kept = ~failed & ~long
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(m[k], pa.int64()) for k in MEASURES), pa.array(failed), pa.array(kept)],
                    schema.names)

    return docs.mapInArrow(judged, schema)


def without_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge_repetition`` keeps, with their own columns, whatever these are called."""
    plain = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))
    kept = judge_repetition(plain, plain.columns[docs.columns.index(text)]).where("kept")
    return kept.select(*plain.columns).toDF(*docs.columns)


def document_repetition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repetition measures and the verdict for every document."""
    rows = judge_repetition(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", *MEASURES, "base_failed", "kept")
