"""Shards of near-equal bytes by a k-d tree over the documents' metadata.

A node of the tree that stands for several shards is split along its widest metadata dimension, at the point that
divides its bytes as its shards divide, so documents of alike size, language and source lie together. Split points are weighted
quantiles found by summing bytes over ranges and looking again inside the range that holds the point. No
node's rows are ever sorted or gathered.

Copies of a text share a shard unless they weigh more than one. Groups of copies so heavy that a split point could fall
inside them get their shard first, and the tree divides everything else over the room that is left.
"""

from __future__ import annotations

import heapq
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.llm.numbering import number_rows
from cardon.llm.tables import read_table, stored, whole_text
from cardon.operators.lookup import bounded_broadcast

SHARDS = 24
# A position along a dimension has five digits of 12 bits: the value, twice the text's hash, twice the row's.
DIGITS, BITS = 5, 12
# A range lighter than this share of a shard isn't split further, so lighter groups of equal texts stay together.
TOLERANCE = 0.002


def position(kind: str, column: str) -> Column:
    """The first digit of a value: numbers by magnitude, text by hash, NULL as 0."""
    if kind in ("string", "boolean", "binary", "date"):
        digit = F.pmod(F.xxhash64(F.col(column)), F.lit((1 << BITS) - 1)) + 1
    else:
        digit = F.least(F.floor(F.log2(F.abs(F.col(column).cast("double")) + 1) * 64) + 1, F.lit((1 << BITS) - 1))
    return F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.coalesce(digit, F.lit(0))).cast("long")


def text_size(text: str) -> Column:
    """The text's UTF-8 bytes plus eight for the id; a NULL text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def split_points(rows: DataFrame, axes: dict[int, str], shares: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each node, the position along its axis that leaves ``shares`` of its bytes below.

    ``rows`` has ``_node``, ``size`` and the axes. One aggregation per digit covers all nodes.
    """
    along = reduce(lambda other, n: F.when(F.col("_node") == n, F.col(axes[n])).otherwise(other), axes,
                   F.lit(None).cast("long"))
    placed = rows.select("_node", "size", along.alias("_at"))
    found: dict[int, int] = {}
    # node: bytes to leave below the point, the digits known so far
    open_nodes: dict[int, tuple[float | None, int]] = {n: (None, 0) for n in axes}
    for digit in range(1, DIGITS + 1):
        shift = BITS * (DIGITS - digit)
        inside = reduce(lambda a, b: a | b, ((F.col("_node") == n) & (F.shiftright("_at", shift + BITS) == start)
                                             for n, (_, start) in open_nodes.items()))
        by_cell = Window.partitionBy("_node").orderBy("_cell")
        cells = (placed.where(inside).groupBy("_node", F.shiftright("_at", shift).alias("_cell"))
                 .agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
                 .withColumn("_upto", F.sum("_bytes").over(by_cell))
                 .withColumn("_all", F.sum("_bytes").over(Window.partitionBy("_node"))))
        goal = reduce(lambda other, n: F.when(F.col("_node") == n,
                                              F.lit(open_nodes[n][0]) if open_nodes[n][0] is not None
                                              else F.col("_all") * F.lit(shares[n])).otherwise(other),
                      open_nodes, F.lit(0.0))
        crossing = (cells.withColumn("_goal", goal).where("_upto >= _goal").groupBy("_node")
                    .agg(F.min(F.struct("_cell", "_bytes", "_rows", "_upto", "_goal")).alias("c")).select("_node", "c.*"))
        for r in crossing.collect():  # one row per node
            below = r["_upto"] - r["_bytes"]
            if r["_bytes"] <= tolerance or r["_rows"] == 1 or digit == DIGITS:
                nearer_above = r["_upto"] - r["_goal"] <= r["_goal"] - below
                found[r["_node"]] = (r["_cell"] + nearer_above) << shift
                del open_nodes[r["_node"]]
            else:
                open_nodes[r["_node"]] = (r["_goal"] - below, r["_cell"])
        if not open_nodes:
            break
    return found


def place_groups(groups: DataFrame, even: float, shards: int) -> tuple[list[tuple[int, int]], list[float]]:
    """A shard for each group of copies that a split point could divide, and the bytes left free in every shard.

    ``groups`` have ``_text`` and ``_weight``; a shard should hold ``even`` bytes. The heaviest group goes first, each to the
    emptiest shard. Groups too light to be divided and groups heavier than a shard are left to the tree, so at most
    ``1 / TOLERANCE`` groups for each shard reach the driver, whatever the number of documents.
    """
    heavy = groups.where((F.col("_weight") > TOLERANCE * even) & (F.col("_weight") <= even)).select("_weight", "_text").collect()
    loads, homes = [(0, shard) for shard in range(shards)], []
    for weight, key in sorted(heavy, reverse=True):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + weight, shard))
        homes.append((key, shard))
    return homes, [max(even - load, 0.0) for load, _ in sorted(loads, key=lambda x: x[1])]


def grow_tree(rows: DataFrame, axes: list[str], room: list[float], tolerance: float) -> Column:
    """The shard of a row, as an expression over ``axes``.

    ``rows`` have ``size`` and a position along each of ``axes``; their bytes are divided as ``room``, the free bytes of each
    shard. A node is named after its first shard. Each level of the tree halves the shards of all nodes at once. A dimension
    is as wide in a node as the part of its whole range that the node covers.
    """
    def lower_share(first: int, total: int) -> float:
        free = sum(room[first : first + total])
        return sum(room[first : first + total // 2]) / free if free else (total // 2) / total

    shards, whole = len(room), None
    nodes = {0: shards}
    points: dict[tuple[int, int], tuple[str, int]] = {}
    rows = rows.withColumn("_node", F.lit(0))
    while max(nodes.values()) > 1:
        digits = {a: F.shiftright(a, BITS * (DIGITS - 1)) for a in axes}
        widths = {r["_node"]: r for r in rows.groupBy("_node").agg(
            *((F.max(d) - F.min(d)).alias(a) for a, d in digits.items())).collect()}  # one row per node
        whole = whole or widths.get(0)
        split = {n: k for n, k in nodes.items() if k > 1}
        widest = {n: max(axes, key=lambda a, n=n: widths[n][a] / (whole[a] or 1) if n in widths else 0) for n in split}
        cuts = split_points(rows, widest, {n: lower_share(n, k) for n, k in split.items()}, tolerance)
        points |= {(n, split[n]): (widest[n], cut) for n, cut in cuts.items()}
        nodes = {n: k for n, k in nodes.items() if k == 1} | {
            first: k for n, total in split.items() for first, k in ((n, total // 2), (n + total // 2, total - total // 2))}
        if max(nodes.values()) > 1:
            moved = reduce(lambda other, n: F.when((F.col("_node") == n) & (F.col(widest[n]) >= cuts[n]),
                                                   F.lit(n + split[n] // 2)).otherwise(other), cuts, F.col("_node"))
            rows = stored(rows.withColumn("_node", moved), "shard-tree")

    def below(first: int, total: int) -> Column:
        if total == 1:
            return F.lit(first)
        half = total // 2
        if (first, total) not in points:  # no rows came here
            return below(first, half)
        axis, cut = points[first, total]
        return F.when(F.col(axis) >= cut, below(first + half, total - half)).otherwise(below(first, half))

    return below(0, shards)


def shard_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    dimensions: tuple[str, ...] = ("lang", "source"), shards: int = SHARDS) -> DataFrame:
    """All rows of ``docs``, whole, with their ``shard`` and ``slot``.

    Shards weigh the same by the texts' UTF-8 bytes plus eight a row for the id. That size is a dimension
    beside ``dimensions``. Copies of a text share a shard, unless all of them together weigh more than one; their
    place follows the metadata of the one with the smallest id. A very long text is one row like any other and never
    cut. Slots number each shard's rows from 0 without gaps, by id within ranges of a hash; the rows of a
    shard are spread over many tasks. An empty table gives no rows; with fewer documents than shards some shards stay
    empty. Columns of ``docs`` named like an added one are replaced. ``docs`` is read several times, so it should be a
    stored table or cheap to compute.
    """
    docs = docs.drop("shard", "slot")
    kinds = dict(docs.dtypes)
    values = {f"_{i}": position(kinds[d], d) for i, d in enumerate(dimensions)}
    measured = {"_bytes": text_size(text), "_text": F.xxhash64(whole_text(text)), **values}
    rows = stored(docs.select(F.col(doc_id).alias("_id"), *(v.alias(n) for n, v in measured.items())), "shard-rows")
    even = (rows.agg(F.sum("_bytes")).first()[0] or 0) / shards
    groups = stored(rows.groupBy("_text").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_bytes").alias("_weight"),
                                              F.min(F.struct("_id", *values)).alias("_of")).where("_rows > 1"), "shard-groups")
    homes, room = place_groups(groups, even, shards)
    homes = docs.sparkSession.createDataFrame(homes, "_text long, _home int")
    copies = bounded_broadcast(stored(groups.join(F.broadcast(homes), "_text", "left").select("_text", "_of", "_home"), "shard-copies"))
    tail = (F.shiftright("_text", 16).bitwiseAND((1 << 2 * BITS) - 1) * F.lit(1 << 2 * BITS)
            + F.xxhash64("_id").bitwiseAND((1 << 2 * BITS) - 1))
    first = F.lit(1 << BITS * (DIGITS - 1))
    axes = {"_size": position("bigint", "_bytes") * first + tail,
            **{f"_axis{n}": F.coalesce(F.col(f"_of.{n}"), F.col(n)) * first + tail for n in values}}
    placed = stored(rows.join(copies, "_text", "left").where("_home IS NULL")
                    .select(F.col("_bytes").alias("size"), *(c.alias(n) for n, c in axes.items())), "shard-axes")
    shard = F.coalesce("_home", grow_tree(placed, list(axes), room, TOLERANCE * even))
    # The tree was grown from sizes and positions alone; the documents themselves move once, to their slots.
    dealt = (docs.withColumns({"_id": F.col(doc_id), **measured}).join(copies, "_text", "left").withColumns(axes)
             .select(*docs.columns, "_text", shard.alias("shard")))
    return (number_rows(dealt, "shard", F.struct(doc_id, "_text"), [F.col(doc_id), F.col("_text")], "slot")
            .select(*docs.columns, "shard", "slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes, with the size and a checksum of its text."""
    return (shard_documents(read_table(spark, source_dir, "documents"))
            .select("doc_id", text_size("text").alias("size"),
                    F.crc32(whole_text("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
