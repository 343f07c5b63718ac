"""Mixing sources to target weights.

Documents of a source are put in a random order that a hash of the document fixes. Word counts are summed
along that order, and the source is cut where its budget ends; a budget above the source's size
takes whole further epochs first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.llm.tables import WORD, read_table, stored, whole_text
from cardon.operators.lookup import bounded_broadcast

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
# Words of the mix as a share of all words, and the most epochs of one source.
SHARE = 1.5
MAX_EPOCHS = 2
# The random order of a source is cut into so many ranges; only the range in which its budget ends is sorted.
RANGES = 16384


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; NULL has none."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: ``_source, source_size, target`` in words.

    Sources weigh ``weights`` in the order of their names (code points, NULL last). What exceeds a
    source's ``max_epochs`` is reshared among the others by weight. With the sources sorted by the words
    per weight at which they fill up, the final level is the first one that fills no further source; levels
    computed after it are lower.
    """
    by_name = Window.orderBy(F.col("_source").asc_nulls_last())
    filling = Window.orderBy("_full", F.col("_source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
               .withColumn("_weight", weight.cast("double"))
               .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
               .withColumn("_full", F.col("_cap") / F.col("_weight")))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full"), F.col("_level"))).over(everything))
            .select("_source", "source_size",
                    F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target")))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source its whole ``_epochs`` and the point in its random order where the last, partial one ends.

    Documents before ``_cut`` are taken once more; those at ``_cut`` share the ``_rest`` words that are left.
    """
    plan = (targets.withColumn("_epochs", F.when(F.col("source_size") > 0,
                                                 F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("_last", F.floor(F.col("target")) - F.col("_epochs") * F.col("source_size")))
    # Prefix sums over ranges of the random order, then inside the one range that holds the cut.
    ranged = sizes.withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGES.bit_length() + 1))
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("_source", "_range").agg(F.sum("_size").alias("_words"))
              .withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0))))
    same = plan["_source"].eqNullSafe(ranges["_source"])
    cut_range = (ranges.join(plan, same)
                 .where((F.col("_before") <= F.col("_last")) & (F.col("_last") < F.col("_before") + F.col("_words")))
                 .select(ranges["_source"].alias("_s"), F.col("_range").alias("_r"), "_before", "_last"))
    inside = (Window.partitionBy("_s").orderBy(F.col("_order"))
              .rowsBetween(Window.unboundedPreceding, -1))
    cuts = (ranged.join(bounded_broadcast(cut_range), ranged["_source"].eqNullSafe(cut_range["_s"])
                        & (ranged["_range"] == cut_range["_r"]))
            .groupBy("_s", "_before", "_last", F.col("_key").alias("_cut"), _order("_key").alias("_order"))
            .agg(F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_ties"))
            .withColumn("_from", F.col("_before") + F.coalesce(F.sum("_words").over(inside), F.lit(0)))
            .where((F.col("_from") <= F.col("_last")) & (F.col("_last") < F.col("_from") + F.col("_words")))
            .select("_s", "_cut", F.expr("(_last - _from) div _ties").alias("_rest")))
    return plan.join(cuts, plan["_source"].eqNullSafe(cuts["_s"]), "left").drop("_s", "_last")


def _order(key: str) -> Column:
    """Sorts keys as unsigned numbers, as their ranges are."""
    return F.col(key).bitwiseXOR(F.lit(-(1 << 63)))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: tuple[str, ...] = ("doc_id", "text"),
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``taken`` is the number of words the mix takes from the document, repeats counted; over a source they
    add up to its target. ``copies`` is how often the document appears in the mix, the one at the cut counted whole.
    Only word counts and hashes are shuffled, never texts: each document compares its key with its source's cut.

    NULL or blank texts have no words and are taken 0 times. Repeated rows share a place in the order
    and are taken alike. NULL is a source of its own. Columns of ``docs`` named like an added one are replaced.
    """
    added = ("size", "source_size", "target", "taken", "copies")
    docs = docs.drop(*added)
    own = {"_size": word_count(text), "_key": F.xxhash64(*key), "_source": F.col(source)}
    sizes = stored(docs.select(*(c.alias(n) for n, c in own.items())), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, max_epochs), "mix-targets")
    cuts = stored(source_cuts(sizes, targets), "mix-cuts").withColumnRenamed("_source", "_of")
    rows = docs.withColumns(own)
    extra = (F.when(F.col("_cut").isNull() | (_order("_key") > _order("_cut")), F.lit(0))
             .when(F.col("_key") == F.col("_cut"), F.col("_rest")).otherwise(F.col("_size")))
    return (rows.join(bounded_broadcast(cuts), rows["_source"].eqNullSafe(cuts["_of"]))
            .withColumn("_extra", extra.cast("long"))
            .withColumn("taken", F.col("_epochs") * F.col("_size") + F.col("_extra"))
            .withColumn("copies", F.when(F.col("_size") > 0, F.col("_epochs") + (F.col("_extra") > 0).cast("int"))
                        .otherwise(0).cast("int"))
            .withColumnRenamed("_size", "size")
            .select(*docs.columns, *added))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    taken = mix_sources(docs.withColumn("_row", F.struct(*docs.columns)), **options)
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document of ``documents`` a mix of one and a half times the corpus takes."""
    return (mix_sources(read_table(spark, source_dir, "documents"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "copies"))
