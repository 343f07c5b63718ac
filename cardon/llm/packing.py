"""Packing documents into training sequences with minimum bin slack.

Documents are cut into full sequences and one shorter rest. How the rests go together depends on
their lengths alone, and there are fewer lengths than the sequence has tokens. So the plan is made from counts per length: a
subset-sum over the lengths left finds the multiset that fills a sequence best, and it is repeated as long as
its lengths last. Pieces are then numbered within their length and look up their place in the plan.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.llm.numbering import number_rows
from cardon.llm.tables import read_table, stored
from cardon.llm.tokens import load_vocabulary, piece_ids, tokenizer_path

CAPACITY = 2048
# The id that ends every document.
END_ID = 1
_ROWS = 500


def cut_documents(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                  capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document in pieces of ``capacity`` and one rest.

    Returns the id, ``start`` (the document's tokens before the piece), ``length``, ``doc_tokens`` and ``ids``, as
    little-endian unsigned 32-bit numbers. NULL and empty texts give one piece that holds only ``end_id``.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))
    end, width = struct.pack("<I", end_id), 4 * capacity
    schema = T.StructType([docs.schema[doc_id], *(T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens")),
                           T.StructField("ids", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_ids(vocabulary.value).encode
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                of, start, length, total, ids = [], [], [], [], []
                for row, t in enumerate(part.column(text)):
                    whole = encode(t.as_py()) + end
                    for at in range(0, len(whole), width):
                        piece = whole[at : at + width]
                        of.append(row)
                        start.append(at // 4)
                        length.append(len(piece) // 4)
                        total.append(len(whole) // 4)
                        ids.append(piece)
                yield pa.RecordBatch.from_arrays(
                    [part.column(doc_id).take(pa.array(of, pa.int32())), *(pa.array(c, pa.int64()) for c in (start, length, total)),
                     pa.array(ids, pa.binary())], schema.names)

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def best_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, the longest one among them, whose sum comes closest to ``capacity``.

    Sums that can be reached are the set bits of one integer, kept after every length for the way back.
    """
    longest = max(counts)
    reached, steps = 1 << longest, []
    mask, full = (1 << (capacity + 1)) - 1, 1 << capacity
    for length in sorted(counts, reverse=True):
        if reached & full:
            break
        left = min(counts[length] - (length == longest), (capacity - longest) // length)
        steps.append((length, left, reached))
        chunk = 1
        while left > 0:  # 1, 2, 4, ... copies and the remainder give every count up to the limit
            take = min(chunk, left)
            reached |= (reached << (take * length)) & mask
            left, chunk = left - take, 2 * chunk
    total = reached.bit_length() - 1
    used = {longest: 1}
    for length, left, before in reversed(steps):
        n = next(n for n in range(left + 1) if total >= n * length and before >> (total - n * length) & 1)
        if n:
            used[length] = used.get(length, 0) + n
            total -= n * length
    return used


def filling_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Rows ``(length, first, last, each, sequence, offset)`` that place every piece.

    The pieces of a length numbered ``first`` to ``last`` go into sequences from ``sequence`` on, ``each`` of them
    side by side in one sequence from ``offset`` on.
    """
    left, given = {k: n for k, n in counts.items() if n > 0}, dict.fromkeys(counts, 0)
    plan, sequence = [], 0
    while left:
        used = best_filling(left, capacity)
        repeats = min(left[k] // n for k, n in used.items())
        offset = 0
        for length, each in sorted(used.items(), reverse=True):
            n = each * repeats
            plan.append((length, given[length], given[length] + n - 1, each, sequence, offset))
            given[length] += n
            left[length] -= n
            if not left[length]:
                del left[length]
            offset += each * length
        sequence += repeats
    return plan


def pack(pieces: DataFrame, order: tuple[str, ...] = ("doc_id", "start"), capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` is read several times and should be a stored table. Repeated rows are packed each. A full piece needs no
    partner, so it is a sequence where it lies and never shuffled; the numbers of such sequences are unique, with gaps.
    """
    rests = pieces.where(F.col("length") < capacity)
    counts = {r[0]: r[1] for r in rests.groupBy("length").count().collect()}  # fewer than ``capacity`` rows
    places = filling_plan(counts, capacity)
    plan = pieces.sparkSession.createDataFrame(
        places, "length long, _first long, _last long, _each long, _sequence long, _offset long")
    numbered = number_rows(rests, "length", F.struct(*order), [F.col(c) for c in order], "_n")
    # The plan has a few rows per length, whatever the number of pieces.
    packed = (numbered.join(F.broadcast(plan), "length").where("_n BETWEEN _first AND _last")
              .withColumn("sequence_id", F.expr("_sequence + (_n - _first) div _each"))
              .withColumn("offset", F.expr("_offset + (_n - _first) % _each * length"))
              .select(*pieces.columns, "sequence_id", "offset"))
    used = max((sequence + (last - first) // each + 1 for _, first, last, each, sequence, _ in places), default=0)
    full = pieces.where(F.col("length") == capacity).select(
        *pieces.columns, (F.monotonically_increasing_id() + used).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, path: str) -> DataFrame:
    """Every piece of every document with its ``ids`` and its place.

    A training sequence is the ids of the pieces with its ``sequence_id``, one after the other by ``offset``.
    """
    pieces = stored(cut_documents(docs, path), "pack-pieces")
    return pack(pieces).select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of all documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    return (pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
