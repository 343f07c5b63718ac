"""Exact removal of repeated texts with an extendible-hash index.

Every text gets a 64-bit key. The index holds each key with its number of rows, in files that cover
contiguous key ranges. Its directory starts with one bucket and doubles while a bucket holds too many keys, so buckets
follow the keys and every owner task gets a bounded range. Keys with one row need no further look.

The texts of the other keys are compared byte by byte. Each bucket's owner chains the different texts it finds under a
key, and every document looks up its text in the chain of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.llm.tables import SPACES, read_table, stored, whole_text
from cardon.operators.lookup import bounded_broadcast

# A bucket with more keys is split in two, down to prefixes of MAX_DEPTH bits.
BUCKET_KEYS = 20_000
MAX_DEPTH = 14


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(whole_text(text), SPACES, " ")


def directory(cells: dict[int, int], capacity: int = BUCKET_KEYS, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """Buckets as (prefix, depth) in key order, from the number of keys per ``max_depth``-bit prefix.

    Each bucket has at most ``capacity`` keys, unless it already has the longest prefix.
    """
    counts = [dict(cells)]
    for _ in range(max_depth):
        shorter: dict[int, int] = {}
        for prefix, n in counts[-1].items():
            shorter[prefix >> 1] = shorter.get(prefix >> 1, 0) + n
        counts.append(shorter)
    buckets, to_split = [], [(0, 0)]
    while to_split:
        prefix, depth = to_split.pop()
        if depth < max_depth and counts[max_depth - depth].get(prefix, 0) > capacity:
            to_split += [(2 * prefix + 1, depth + 1), (2 * prefix, depth + 1)]
        else:
            buckets.append((prefix, depth))
    return buckets


def key_index(keys: DataFrame, capacity: int = BUCKET_KEYS) -> DataFrame:
    """The stored index of a column ``_key``: ``_bucket, _key, _rows``, one row per key, sorted by range."""
    spark = keys.sparkSession
    counted = stored(keys.groupBy("_key").agg(F.count(F.lit(1)).alias("_rows")), "dedup-keys")
    prefix = F.shiftrightunsigned("_key", 64 - MAX_DEPTH).cast("int")
    # At most 2 ** MAX_DEPTH counts reach the driver, whatever the number of keys.
    cells = {r[0]: r[1] for r in counted.groupBy(prefix).count().collect()}
    slots = [(slot, bucket) for bucket, (start, depth) in enumerate(directory(cells, capacity))
             for slot in range(start << (MAX_DEPTH - depth), (start + 1) << (MAX_DEPTH - depth))]
    slot_table = spark.createDataFrame(slots, "_slot int, _bucket int")
    owned = (counted.withColumn("_slot", prefix).join(F.broadcast(slot_table), "_slot")
             .repartitionByRange(max(b for _, b in slots) + 1, "_bucket").sortWithinPartitions("_bucket", "_key"))
    return stored(owned.select("_bucket", "_key", "_rows"), "dedup-index")


def chain_texts(shared: DataFrame, doc_id: str) -> DataFrame:
    """The index entries of repeated keys: ``_key, _chain``, with one link for each different text of the key.

    ``shared`` has ``_bucket``, ``_key`` and ``_text``. Copies are compared byte by byte and merged within each task before
    anything is shuffled, so a text that fills a third of the table reaches its owner once a task. Links name their text by its
    digest, which keeps an entry small however long the text is.
    """
    texts = shared.groupBy("_bucket", "_key", "_text").agg(F.min(doc_id).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    links = texts.select("_bucket", "_key", F.struct(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size").alias("_link"))
    # Ranges of buckets are the owners; the chains are built there without another shuffle.
    return links.repartitionByRange("_bucket").groupBy("_bucket", "_key").agg(F.collect_list("_link").alias("_chain")).drop("_bucket")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they differ only in the kind and length of their ASCII white space. The row with the
    smallest id of each group is kept; of repeated rows with that id, one. NULL texts equal the empty text; a
    NULL id counts as the largest. Very long texts are compared whole. An empty table gives no rows. Columns of ``docs`` named like an added one are replaced.
    """
    added = ("keep_id", "group_size", "kept", "text_sha256")
    docs = docs.drop(*added)
    keyed = docs.withColumn("_text", normalised(text)).withColumn("_key", F.xxhash64("_text"))
    index = key_index(keyed.select("_key"))
    # Texts stay where they are as long as the repeated keys are few enough to broadcast.
    repeated = bounded_broadcast(index.where("_rows > 1").select("_bucket", "_key"))
    alone = (keyed.join(repeated, "_key", "left_anti")
             .withColumns({"keep_id": F.col(doc_id), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))
    shared = keyed.join(repeated, "_key")
    chains = bounded_broadcast(stored(chain_texts(shared, doc_id), "dedup-chains"))
    # A single link stands for every row of its key; only colliding keys need the row's own digest.
    own = F.filter("_chain", lambda link: link["text_sha256"] == F.sha2("_text", 256))
    link = F.when(F.size("_chain") == 1, F.get("_chain", F.lit(0))).otherwise(F.get(own, F.lit(0)))
    grouped = (keyed.join(chains, "_key").withColumn("_link", link)
               .select(*docs.columns, "_key", *(F.col(f"_link.{c}").alias(c) for c in ("keep_id", "group_size", "text_sha256"))))
    stays = F.col(doc_id).eqNullSafe(F.col("keep_id"))
    twins = Window.partitionBy("_key", "text_sha256").orderBy(doc_id)
    heads = grouped.where(stays).withColumn("kept", F.row_number().over(twins) == 1)
    rest = grouped.where(~stays).withColumn("kept", F.lit(False))
    columns = [*docs.columns, *added]
    return (alone.withColumn("text_sha256", F.sha2("_text", 256)).select(*columns)
            .unionByName(heads.select(*columns)).unionByName(rest.select(*columns)))


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    row = docs.withColumn("_row", F.struct(*docs.columns))
    return find_copies(row, **options).where("kept").select("_row.*")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, the one that stays for its text."""
    return (find_copies(read_table(spark, source_dir, "documents"))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


# What exact_copies computes, for DuckDB.
EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY t) AND row_number() OVER (PARTITION BY t ORDER BY doc_id) = 1 AS kept,
       sha256(t) AS text_sha256
FROM d
"""
