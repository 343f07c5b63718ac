"""Lines that many documents share, removed from all documents but one.

Repeated lines are indexed in shards. A shard holds a minimal perfect hash, which numbers its lines without storing
them, and three arrays in that order: a fingerprint that tells listed lines from others, the number of documents with
the line, and the document that keeps it. Documents ask the shards about the hashes of their lines; the lines
themselves never meet each other. A shard that is asked much, because it holds a very common line, is
copied, and each copy answers a bounded number of questions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.llm.tables import read_table, stored, whole_text
from cardon.llm.words import mixed
from cardon.operators.lookup import bounded_broadcast

# Shorter lines, in code points, always stay; so do lines found in fewer documents.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Lines listed in a shard, and questions put to one copy of it, on average.
SHARD_LINES = 10_000
QUESTIONS = 100_000
# Slots per line at each level of the perfect hash: more place lines sooner, fewer take less room.
SLOTS = 2
ASCII_SPACE = " \t\n\x0b\x0c\r"


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(a + mixed(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def perfect_hash(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct 128-bit keys, given as two halves: the slots of all levels, and their numbers.

    A key that has a slot of a level to itself is placed there; the others go on to the next level.
    """
    levels, sizes = [np.zeros(0, dtype=bool)], []
    while len(a):
        size = SLOTS * len(a)
        at = _slots(a, b, len(sizes), size)
        single = np.bincount(at, minlength=size) == 1
        levels.append(single)
        sizes.append(size)
        left = ~single[at]
        a, b = a[left], b[left]
    return np.concatenate(levels), np.array(sizes, dtype=np.int64)


def places(slots: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of each key, from 0; a key that was not listed gets the number of any key, or -1."""
    number = np.cumsum(slots) - 1
    found, left, first = np.full(len(a), -1, dtype=np.int64), np.arange(len(a)), 0
    for level, size in enumerate(sizes.tolist()):
        at = first + _slots(a[left], b[left], level, size)
        hit = slots[at]
        found[left[hit]] = number[at[hit]]
        left, first = left[~hit], first + size
    return found


def _halves(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.asarray(table.column(c)).view(np.uint64) for c in ("_a", "_b"))


def line_keys(texts: pa.Array, min_chars: int = MIN_CHARS) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The keys of all lines of ``min_chars`` or more, with the text and the line number of each."""
    lines = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = pc.ascii_lower(pc.ascii_trim(pc.list_flatten(lines), characters=ASCII_SPACE))
    long = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    return keys.take(pa.array(long)), pa.array(owner[long]), pa.array(number[long], pa.int32())


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``_id, _text, _a, _b, _lines``: per row of ``docs(_id, _text, _whole)`` and long line, its hash and where it stands."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owner, number = line_keys(batch.column("_whole"), min_chars)
            digests = b"".join(hashlib.blake2b(k.encode(), digest_size=16).digest() for k in keys.to_pylist())
            halves = np.frombuffer(digests, dtype=np.int64).reshape(-1, 2)
            rows = pa.table({"_owner": owner, "_a": halves[:, 0].copy(), "_b": halves[:, 1].copy(), "_lines": number})
            rows = rows.group_by(["_owner", "_a", "_b"], use_threads=False).aggregate([("_lines", "list")])
            rows = rows.combine_chunks()
            own = batch.select(["_id", "_text"]).take(rows["_owner"].combine_chunks())
            yield from pa.table([*own.columns, rows["_a"], rows["_b"], rows["_lines_list"]],
                                names=["_id", "_text", "_a", "_b", "_lines"]).to_batches()

    schema = T.StructType([docs.schema["_id"], docs.schema["_text"], T.StructField("_a", T.LongType()),
                           T.StructField("_b", T.LongType()), T.StructField("_lines", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(hashed, schema)


def line_index(lines: DataFrame, shard_lines: int = SHARD_LINES, questions: int = QUESTIONS) -> tuple[DataFrame, int]:
    """The index of all lines found in two documents or more, and its number of shards.

    One row per shard: ``_shard, _copies, _slots, _sizes, _prints, _counts, _keeps``.
    """
    counted = stored(lines.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_n"), F.max("_id").alias("_keep")).where("_n > 1"),
                     "line-counts")
    listed, asked = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("_n"), F.lit(0))).first()
    shards = max(1, -(-listed // shard_lines))
    others = (lines.count() - asked) / shards
    keep = counted.schema["_keep"].dataType

    def shard(rows: pa.Table) -> pa.Table:
        a, b = _halves(rows)
        slots, sizes = perfect_hash(a, b)
        order = np.argsort(places(slots, sizes, a, b))
        rows = rows.take(pa.array(order))
        copies = -(-int(others + pc.sum(rows["_n"]).as_py()) // questions)
        whole = lambda column: [rows[column].to_pylist()]
        return pa.table([pa.array([rows["_shard"][0].as_py()], pa.int64()), pa.array([max(copies, 1)], pa.int32()),
                         pa.array([np.packbits(slots).tobytes()], pa.binary()), pa.array([sizes.tolist()], pa.list_(pa.int64())),
                         pa.array(whole("_b"), pa.list_(pa.int64())), pa.array(whole("_n"), pa.list_(pa.int64())),
                         pa.array(whole("_keep"), pa.list_(rows.schema.field("_keep").type))], schema.names)

    long_list = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("_shard", T.LongType()), T.StructField("_copies", T.IntegerType()),
                           T.StructField("_slots", T.BinaryType()), T.StructField("_sizes", long_list),
                           T.StructField("_prints", long_list), T.StructField("_counts", long_list),
                           T.StructField("_keeps", T.ArrayType(keep))])
    index = counted.withColumn("_shard", F.pmod("_a", F.lit(shards))).groupBy("_shard").applyInArrow(shard, schema)
    return stored(index, "line-index"), shards


def answers(asked: pa.Table, shard: pa.Table, min_documents: int) -> pa.Table:
    """The questions whose line is listed with enough documents and kept by another one."""
    asked = asked.select(["_id", "_text", "_a", "_b", "_lines"])
    if not shard.num_rows or not asked.num_rows:
        return asked.slice(0, 0).select(["_id", "_text", "_lines"])
    own = {c: shard[c].combine_chunks().values for c in ("_sizes", "_prints", "_counts", "_keeps")}
    sizes = own["_sizes"].to_numpy()
    slots = np.unpackbits(np.frombuffer(shard["_slots"][0].as_py(), dtype=np.uint8), count=int(sizes.sum())).astype(bool)
    a, b = _halves(asked)
    at = places(slots, sizes, a, b)
    listed = (at >= 0) & (own["_prints"].to_numpy().view(np.uint64)[at] == b) & (own["_counts"].to_numpy()[at] >= min_documents)
    asked, at = asked.filter(pa.array(listed)), at[listed]
    stays = pc.fill_null(pc.equal(asked["_id"], own["_keeps"].take(pa.array(at))), False)
    return asked.filter(pc.invert(stays)).select(["_id", "_text", "_lines"])


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All rows of ``docs``, their text without shared lines, with ``n_lines`` (before) and ``n_dropped``.

    Lines are equal when they differ only in ASCII white space at their ends and in the case of A-Z. A line of at least
    ``min_chars`` code points found in ``min_documents`` rows or more stays only in the row with the greatest id that
    holds it, there as often as it stands; rows that share that id all keep it. NULL ids count as the smallest. A NULL
    or empty text is one empty line and comes back empty. Texts of any length are read whole, and a repeated row counts as
    a document of its own. An empty table gives an empty one. Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # The hash of the text tells rows apart that share an id.
    keyed = docs.withColumn(text, whole_text(text)).withColumn("_text", F.xxhash64(text))
    lines = stored(hashed_lines(keyed.select(F.col(doc_id).alias("_id"), "_text", F.col(text).alias("_whole")), min_chars), "lines")
    index, shards = line_index(lines)
    copies = index.select("_shard", F.col("_copies").alias("_among"))
    asked = (lines.withColumn("_shard", F.pmod("_a", F.lit(shards))).join(bounded_broadcast(copies), "_shard")
             .withColumn("_copy", F.pmod(F.xxhash64("_id", "_text"), "_among").cast("int"))
             .select("_shard", "_copy", "_id", "_text", "_a", "_b", "_lines"))
    copied = index.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    dropped_schema = T.StructType([lines.schema[c] for c in ("_id", "_text", "_lines")])
    dropped = (asked.groupBy("_shard", "_copy").cogroup(copied.groupBy("_shard", "_copy"))
               .applyInArrow(lambda q, s: answers(q, s, min_documents), dropped_schema)
               .select("_id", F.col("_text").alias("_of"), F.explode("_lines").alias("_line")).distinct()
               .groupBy("_id", "_of").agg(F.collect_list("_line").alias("_gone")))
    marked = keyed.join(dropped, keyed[doc_id].eqNullSafe(F.col("_id")) & (keyed["_text"] == F.col("_of")), "left")
    at = docs.columns.index(text)

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = batch.column(text), batch.column("_gone")
            kept = texts.to_pylist()
            for i in np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False)):
                out = set(gone[i].as_py())
                kept[i] = "\n".join(line for n, line in enumerate(kept[i].split("\n")) if n not in out)
            columns = batch.columns[:-1]
            columns[at] = pa.array(kept, texts.type)
            n_dropped = pc.fill_null(pc.list_value_length(gone), 0).cast(pa.int64())
            n_lines = pc.add(pc.count_substring(texts, "\n").cast(pa.int64()), 1)
            yield pa.RecordBatch.from_arrays([*columns, n_lines, n_dropped], schema.names)

    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return marked.select(*(keyed[c] for c in docs.columns), "_gone").mapInArrow(without, schema)


def documents_without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines every document loses, and the checksum of what it keeps."""
    kept = drop_shared_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# What documents_without_shared_lines computes, for DuckDB.
SHARED_LINES_SQL = r"""
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS ls FROM documents),
l AS (SELECT doc_id, unnest(ls) AS line, generate_subscripts(ls, 1) AS i FROM d),
k AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
s AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper IS NOT NULL AND doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM k LEFT JOIN s USING (key) GROUP BY doc_id
"""
