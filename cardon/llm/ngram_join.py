"""Near-duplicate texts: a similarity join on word n-grams.

Texts are linked when the Jaccard similarity of their sets of five-word passages is 0.8 or more. MinHash signatures
are cut into bands, and texts that agree on a band meet in a bucket. Every pair of a bucket is verified on
the full sets, once, in the first band the two share. Large buckets are dealt into blocks, and tasks
compare two blocks at a time. They return link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.llm.components import components
from cardon.llm.tables import read_table, stored
from cardon.llm.words import Block, mixed, word_blocks
from cardon.operators.lookup import bounded_broadcast

NGRAM = 5
THRESHOLD = 0.8
# The share of pairs at the threshold that must meet in some bucket, and the most hash functions for it.
RECALL = 0.9995
MAX_HASHES = 128
# Members of a block; a task compares the texts of two blocks.
BLOCK = 256
# Texts per group of buckets that one call verifies.
GROUP = 1500


def band_shape(threshold: float = THRESHOLD, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows per band, hence the fewest false candidates, that reach ``recall``."""
    shapes = ((math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)), rows) for rows in range(1, max_hashes))
    return max((s for s in shapes if s[0] * s[1] <= max_hashes), key=lambda s: s[1])


def ngrams(block: Block, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's n-grams and where each text's begin; a shorter text is one n-gram, a blank one has none."""
    hashes, sizes = block.hashes, np.diff(block.offsets)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    grams = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(n):
        # Beyond a text's end nothing is added: only the first word of a short text keeps such an n-gram.
        here = hashes[i:] if i else hashes
        same = texts[i:] == texts[: len(texts) - i] if i else np.ones(len(texts), dtype=bool)
        grams[: len(here)] = np.where(same, mixed(grams[: len(here)] + here), grams[: len(here)])
    place = np.arange(len(hashes)) - block.offsets[:-1][texts]
    keep = place < np.maximum(sizes - n + 1, 1)[texts]
    return grams[keep], np.concatenate([[0], np.cumsum(np.where(sizes > 0, np.maximum(sizes - n + 1, 1), 0))])


def signatures(grams: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per text and band; texts without n-grams get zeros."""
    filled = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, bands), dtype=np.uint64)
    if not len(filled):
        return result
    short, starts = grams.astype(np.uint32), offsets[filled]
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32)
    for band in range(bands):
        key = np.full(len(filled), band, dtype=np.uint64)
        for row in range(rows):
            k = 2 * (band * rows + row)
            least = np.minimum.reduceat((short ^ seeds[k]) * (seeds[k + 1] | np.uint32(1)), starts)
            key = mixed(key + least.astype(np.uint64))
        result[filled, band] = key
    return result


def fingerprints(block: Block) -> list[bytes | None]:
    """A 128-bit key per text that equal word sequences share; None for a blank text."""
    ends = block.offsets
    return [hashlib.blake2b(block.hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None
            for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64), pa.int64()))


def sketch(docs: DataFrame, doc_id: str, text: str, bands: int, rows: int) -> DataFrame:
    """``doc_id, _row, _text, _bands`` per row: a hash of its text, the key of its words and its band hashes."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("_whole")):
                n = len(block.offsets) - 1
                signature = signatures(*ngrams(block), bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, n), batch.column("_row").slice(block.first, n),
                     pa.array(fingerprints(block), pa.binary()), _lists(signature.reshape(-1), np.arange(n + 1) * bands)],
                    ["doc_id", "_row", "_text", "_bands"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("_row", T.LongType()),
                           T.StructField("_text", T.BinaryType()), T.StructField("_bands", T.ArrayType(T.LongType()))])
    return docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("_row"), F.col(text).alias("_whole")).mapInArrow(sketched, schema)


def gram_sets(docs: DataFrame, text: str) -> DataFrame:
    """``_text, _grams`` per row that has words: its key and its sorted set of n-grams."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(text)):
                grams, offsets = ngrams(block)
                own = [np.unique(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in own])])
                yield pa.RecordBatch.from_arrays([pa.array(fingerprints(block), pa.binary()),
                                                  _lists(np.concatenate(own), bounds)], ["_text", "_grams"])

    return docs.select(text).mapInArrow(sets, "_text binary, _grams array<long>").where("_text IS NOT NULL")


def similar(sets: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of sets have at least the Jaccard similarity ``threshold``, as a square of flags."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.array([[0, 1], [1, 0]]) * len(np.intersect1d(*sets, assume_unique=True))
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times > 1
        column_of = np.cumsum(common) - 1
        owner, column = owner[common[column]], column_of[column[common[column]]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for first in range(0, int(common.sum()), 4096):  # so many n-grams at a time bound the memory
            a, b = np.searchsorted(column, [first, first + 4096])
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            shared += has @ has.T
    return shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6


def verify(members: pa.Table, threshold: float = THRESHOLD) -> pa.Table:
    """Compares the texts of every bucket in ``members``.

    Returns per text with links: the number of links, and the first text of its part of the bucket.
    """
    keys = members.column("_text").to_pylist()
    cell = members.column("_cell").to_numpy()
    band, side = members.column("_band").to_numpy(), members.column("_side").to_numpy()
    same_block = members.column("_same").to_numpy(zero_copy_only=False)
    bands = np.stack(members.column("_bands").to_numpy(zero_copy_only=False))
    grams = members.column("_grams").to_numpy(zero_copy_only=False)
    order = np.argsort(cell, kind="stable")
    texts, roots, links = [], [], []
    for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
        if len(rows) < 2:
            continue
        linked = similar([grams[i] for i in rows], threshold)
        np.fill_diagonal(linked, False)
        if not same_block[rows[0]]:
            linked &= side[rows][:, None] != side[rows][None, :]
        for earlier in range(band[rows[0]]):
            own = bands[rows, earlier]
            linked &= own[:, None] != own[None, :]
        counts = linked.sum(axis=1)
        root = np.full(len(rows), -1)
        for i in np.flatnonzero(counts):
            if root[i] < 0:
                reached = linked[i].copy()
                reached[i] = True
                edge = reached
                while edge.any():
                    edge = linked[edge].any(axis=0) & ~reached
                    reached = reached | edge
                root[reached] = i
        for i in np.flatnonzero(counts):
            texts.append(keys[rows[i]])
            roots.append(keys[rows[root[i]]])
            links.append(int(counts[i]))
    return pa.table({"a": pa.array(texts, pa.binary()), "b": pa.array(roots, pa.binary()),
                     "links": pa.array(links, pa.int64())})


def bucket_members(texts: DataFrame) -> DataFrame:
    """The texts of every bucket with two or more, dealt into cells of at most two blocks.

    A bucket with the same members as one of an earlier band has nothing to add and is left out.
    """
    placed = texts.select("_text", "_bands", F.posexplode("_bands").alias("_band", "_hash"))
    member = F.xxhash64("_text")
    buckets = (placed.groupBy("_band", "_hash")
               .agg(F.count(F.lit(1)).alias("_n"), F.bit_xor(member).alias("_x"),
                    F.bit_xor(F.xxhash64(member, F.lit(1))).alias("_y")).where("_n > 1")
               .groupBy("_n", "_x", "_y").agg(F.min(F.struct("_band", "_hash")).alias("_b")).select("_n", "_b.*"))
    buckets = stored(buckets, "ngram-buckets")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    return (placed.join(bounded_broadcast(buckets), ["_band", "_hash"])
            .withColumn("_side", F.pmod(member, blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("_text", "_bands", "_band", "_side", (F.col("_side") == F.col("_other")).alias("_own"),
                    F.xxhash64("_band", "_hash", F.least("_side", "_other"), F.greatest("_side", "_other")).alias("_cell")))


def classified(docs: DataFrame, doc_id: str, text: str, threshold: float) -> DataFrame:
    """``doc_id, _row, _text, _first, n_links, n_copies`` per row of ``docs``; ``_first`` is the row that stands for its class.

    It has the smallest id, NULL being the largest, and of equal ids the smallest ``_row``. Rows without words have none.
    """
    bands, rows = band_shape(threshold)
    sketches = stored(sketch(docs, doc_id, text, bands, rows), "ngram-sketches")
    texts = (sketches.where("_text IS NOT NULL").groupBy("_text")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")).alias("_least"), F.count(F.lit(1)).alias("n_copies"), F.first("_bands").alias("_bands")))
    texts = stored(texts, "ngram-texts")
    members = stored(bucket_members(texts), "ngram-members")
    wanted = stored(members.select("_text").distinct(), "ngram-wanted")
    # Copies have the same set; the n-grams travel only for texts that share a bucket.
    sets = (gram_sets(docs, text).join(bounded_broadcast(wanted), "_text")
            .groupBy("_text").agg(F.first("_grams").alias("_grams")))
    groups = max(1, math.ceil(members.count() / GROUP))
    found = (members.withColumnRenamed("_own", "_same").join(sets, "_text")
             .groupBy(F.pmod("_cell", F.lit(groups)).alias("_group"))
             .applyInArrow(lambda table: verify(table, threshold), "a binary, b binary, links long"))
    found = stored(found, "ngram-links")
    roots = components(found)
    links = found.groupBy(F.col("a").alias("_text")).agg(F.sum("links").alias("n_links"))
    placed = (texts.drop("_bands").join(links, "_text", "left")
              .join(roots.withColumnRenamed("node", "_text"), "_text", "left")
              .withColumn("root", F.coalesce("root", "_text")))
    placed = stored(placed, "ngram-placed")
    classes = placed.groupBy("root").agg(F.min("_least").alias("_first"))
    by_text = placed.join(classes, "root").select("_text", "_first", "n_links", "n_copies")
    return (sketches.drop("_bands").join(by_text, "_text", "left")
            .withColumns({"n_links": F.coalesce("n_links", F.lit(0)), "n_copies": F.coalesce("n_copies", F.lit(1))}))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links, n_copies``.

    Rows are in one class when a chain of links joins their texts; ``class_id`` is the smallest id in it. ``n_links``
    counts the other texts that the row's text is linked to, ``n_copies`` the rows with the same words. Two
    texts at the threshold miss each other with a probability of 0.0005, more similar ones with less. Texts of one to four words
    are linked only to their copies. NULL and blank texts are in a class of their own.
    """
    rows = classified(docs, doc_id, text, threshold)
    return rows.select("doc_id", F.when(F.col("_text").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id")).alias("class_id"),
                       "n_links", "n_copies")


def one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of every class the row with the smallest id stays.

    Rows are told apart by id and text, so rows that share an id but not a class don't touch each other. Of rows with the same id and
    text one stays. A NULL id counts as the largest.
    """
    rows = classified(docs, doc_id, text, THRESHOLD).groupBy("doc_id", "_row").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_first").alias("_first"))
    stays = F.col("_first").isNull() | (F.col("_first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_first._row") == F.col("_row")))
    marks = stored(rows.select(F.col("doc_id").alias("_id"), F.col("_row").alias("_hash"), stays.alias("_stays"), "_n")
                   .where("NOT _stays OR _n > 1"), "ngram-marks")
    marked = docs.join(bounded_broadcast(marks), docs[doc_id].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_hash")), "left")
    own = [docs[c] for c in docs.columns]
    twins = marked.where("_stays").withColumn("_row", F.struct(*own)).dropDuplicates(["_id", "_hash"]).select("_row.*")
    return marked.where("_hash IS NULL").select(*own).unionByName(twins)


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near copies of every document, with its number of links."""
    return near_copies(read_table(spark, source_dir, "documents"))
