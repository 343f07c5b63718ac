"""A Merkle manifest of a dataset: one checksum for all of it, and for every row a proof that it belongs there.

Rows are the leaves of one hash tree per group (such as a source), and the roots of the groups are the leaves of one
more tree. Sixteen neighbouring nodes share a parent, so a node's place is the hexadecimal digits of its rank.
Blocks of 4,096 nodes are rolled up by grouping one digit after the other away, which nests the
nodes of a block in one row. Taking that row apart again gives every node its siblings, without joining nodes.
Only whole blocks are joined, with the proof of their own place in the tree above them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardon.llm.tables import stored

# Children of a node, as bits of its rank, and the digits of a rank that a block covers.
DIGIT_BITS = 4
DIGITS = 3
BLOCK = 1 << DIGIT_BITS * DIGITS
NO_PROOF = "array<struct<before:string,after:string>>"


def checksum(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: Sequence[Column]) -> Column:
    """The checksum of a row: each value with its length in bytes, so no two rows read alike, or ``-`` for NULL."""
    values = [f.cast("string") for f in fields]
    return checksum(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``_rank``, from 0 within each ``_tree`` by ``order`` (NULL first), and ``_n``, the nodes of the tree.

    Rows are sorted in ranges over the whole table, so a tree with most of the rows is numbered by many tasks.
    """
    part = F.spark_partition_id().alias("_part")
    ranges = stored(nodes.repartitionByRange("_tree", *order).select("*", part), "manifest-ranges")
    earlier = Window.partitionBy("_tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranges.groupBy("_tree", "_part").agg(F.count(F.lit(1)).alias("_own"))
              .select(F.col("_tree").alias("_t"), F.col("_part").alias("_p"),
                      F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_shift"),
                      F.sum("_own").over(Window.partitionBy("_tree")).alias("_n")))
    place = F.row_number().over(Window.partitionBy("_part", "_tree").orderBy(*order))
    return (ranges.withColumn("_place", place)
            .join(shifts, (F.col("_part") == F.col("_p")) & F.col("_tree").eqNullSafe(F.col("_t")))
            .withColumn("_rank", F.col("_shift") + F.col("_place") - 1).drop("_part", "_place", "_shift", "_t", "_p"))


def _digests(nodes: str) -> Column:
    return F.transform(nodes, lambda node: node["digest"])


def _has_siblings(level: int) -> Column:
    """Whether a tree still has several nodes ``level`` digits above those counted by ``_n``."""
    return F.col("_n") > (1 << DIGIT_BITS * level)


def blocks(nodes: DataFrame) -> DataFrame:
    """``nodes(_tree, _n, _rank, digest, below)`` as one row per block: ``_tree, _n, _block, digest, below``.

    ``below`` nests the digits of the block: an array of nodes, each with its own ``below``.
    """
    digits = [f"_d{level}" for level in range(DIGITS)]
    keys = ["_tree", "_n", "_block", *reversed(digits)]
    rows = nodes.select("_tree", "_n", F.shiftright("_rank", DIGIT_BITS * DIGITS).alias("_block"), "digest", "below", *(
        F.shiftright("_rank", DIGIT_BITS * level).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int").alias(d)
        for level, d in enumerate(digits)))
    # Placed by block once; every grouping below keeps the rows where they are.
    rows = rows.repartition("_tree", "_block")
    for level, digit in enumerate(digits):
        keys.pop()
        run = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "below")))
        rows = rows.groupBy(*keys).agg(run.alias("below"))
        joined = F.when(_has_siblings(level), checksum(F.array_join(_digests("below"), ""))).otherwise(F.col("below")[0]["digest"])
        rows = rows.withColumn("digest", joined)
    return rows


def roll_up(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of all nodes, the blocks of those blocks, and so on, until every tree is one block."""
    stages = []
    while True:
        stages.append(stored(blocks(nodes), "manifest-blocks"))
        if stages[-1].where(F.col("_n") > BLOCK).isEmpty():
            return stages
        nodes = stages[-1].select("_tree", F.ceil(F.col("_n") / BLOCK).alias("_n"), F.col("_block").alias("_rank"), "digest",
                                  F.struct("_tree", "_block").alias("below"))


def unfold(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every node below ``tops(_tree, _block, proof, ...)`` with its proof: the fields of its ``below``, ``digest``, the rest of ``tops``.

    A proof lists, from the node upwards, the digests ``before`` and ``after`` it in each run.
    """
    carried = [c for c in tops.columns if c not in ("_tree", "_block", "proof")]
    for stage in reversed(stages):
        above = tops.select(F.col("_tree").alias("_t"), F.col("_block").alias("_b"), "proof", *carried)
        rows = stage.join(above, F.col("_tree").eqNullSafe(F.col("_t")) & (F.col("_block") == F.col("_b")))
        for level in reversed(range(DIGITS)):
            all_of, at = _digests("below"), F.col("_at")
            rows = rows.select("_n", "proof", *carried, all_of.alias("_run"), F.posexplode("below").alias("_at", "_node"))
            siblings = F.struct(F.array_join(F.slice("_run", F.lit(1), at), "").alias("before"),
                                F.array_join(F.slice("_run", at + 2, F.lit(1 << DIGIT_BITS)), "").alias("after"))
            rows = rows.select("_n", *carried, "_node.digest", "_node.below",
                               F.when(_has_siblings(level), F.concat(F.array(siblings), "proof")).otherwise(F.col("proof")).alias("proof"))
        tops = rows.select("below.*", "digest", "proof", *carried)
    return tops


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, run: checksum(run["before"], below, run["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one string, from the leaf upwards and from left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), "")


def dataset_manifest(rows: DataFrame, fields: Sequence[str], group: str, order: str,
                     received: Mapping[str, str] | None = None) -> DataFrame:
    """One row per row of ``rows``: its ``order`` column, ``leaf, subroot, root, proof, folded_root, verified``.

    The leaf covers ``fields``. Rows of a ``group`` form a tree by ascending ``order``, whose root is ``subroot``; these form
    the tree of ``root`` by ascending group. ``received`` names, for some fields, the column with the value that was received
    and is to be checked: ``folded_root`` follows from those values and the proof, and equals ``root`` only if nothing changed.

    NULL sorts first, as a group and as a value of ``order``; of equal values the one with the smaller leaf comes first, and repeated rows
    each have a place. Values of any length count whole. An empty table gives an empty manifest. Other columns are ignored.
    """
    now = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = rows.select(F.col(group).alias("_tree"), F.col(order).alias("_order"), leaf([F.col(f) for f in fields]).alias("digest"),
                         (leaf(now) if received else F.lit(None).cast("string")).alias("_received"))
    placed = ranked(stored(leaves, "manifest-leaves"), ["_order", "digest", "_received"])
    trees = roll_up(placed.withColumn("below", F.struct(F.col("_order").alias("_key"), "_received")))
    groups = ranked(trees[-1].select(F.lit(0).alias("_tree"), F.col("_tree").alias("_order"), "digest"), ["_order"])
    top = roll_up(groups.withColumn("below", F.struct(F.col("_order").alias("_tree"), F.lit(0).cast("long").alias("_block"))))
    roots = top[-1].select("_tree", "_block", F.array().cast(NO_PROOF).alias("proof"), F.col("digest").alias("root"))
    sources = unfold(top, roots).withColumnRenamed("digest", "subroot")
    proven = unfold(trees, sources)
    seen = F.coalesce("_received", "digest")
    return (proven.withColumn("folded_root", folded(seen, F.col("proof")))
            .select(F.col("_key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
