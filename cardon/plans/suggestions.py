"""Suggesting provinces for texts that no alias matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardon.functions.text import fold_name
from cardon.operators.homologate import province_alias_map
from cardon.operators.lookup import bounded_broadcast
from cardon.operators.routing import UNKNOWN_PROVINCE
from cardon.plans.model import localities_homologated, routed_grants
from cardon.sources.tables import Sources

BEST_RANK = 3


def word_runs(text: str, longest: int) -> Column:
    """The runs of consecutive words of ``text`` that can be nearest to a name of at most ``longest`` characters.

    A longer run than twice that is farther from every name than one of its words alone, so the number of runs grows with the
    length of the text, not with its square.
    """
    words = F.split(text, " ")
    n = F.size(words)
    runs = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda i: F.transform(
        F.sequence(i, F.least(n, i + longest)), lambda j: F.array_join(F.slice(words, i, j - i + 1), " "))))
    return F.filter(runs, lambda run: (F.length(run) <= 2 * longest) | ~F.contains(run, F.lit(" ")))


def province_distances(texts: DataFrame, aliases: DataFrame) -> DataFrame:
    """``province_text, province_code, distance`` for every text of ``texts(province_text)`` and every province.

    The distance is the least number of characters to insert, delete or replace between the text, or a run of its words, and an
    alias of the province. Every text is compared with the whole catalogue of aliases, which is fixed and small.
    """
    names = [(r["province_key"], r["province_code"]) for r in province_alias_map(aliases).collect()]
    catalogue = F.array(*(F.struct(F.lit(alias).alias("alias"), F.lit(code).alias("province_code")) for alias, code in names))
    longest = max((len(alias) for alias, _ in names), default=0)
    if not names:
        return texts.where("false").select("province_text", F.lit(0).alias("province_code"), F.lit(0).alias("distance"))
    near = (texts.select("province_text", word_runs("province_text", longest).alias("_runs"), F.explode(catalogue).alias("_c"))
            .select("province_text", "_c.province_code",
                    F.array_min(F.transform("_runs", lambda run: F.levenshtein(run, F.col("_c.alias")))).alias("distance")))
    return near.groupBy("province_text", "province_code").agg(F.min("distance").alias("distance"))


def suggest_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likeliest provinces for every unmatched province text, with the localities and grants that wait for the correction."""
    src = Sources(spark, source_dir)
    places = localities_homologated(src)
    open_texts = (places.where("province_code IS NULL").select("locality_id", fold_name(F.col("province_raw")).alias("province_text"))
                  .where("province_text IS NOT NULL"))
    waiting = (routed_grants(src).where(F.col("outcome") == UNKNOWN_PROVINCE).groupBy("locality_id")
               .agg(F.count(F.lit(1)).alias("_n")))
    texts = (open_texts.join(waiting, "locality_id", "left").groupBy("province_text")
             .agg(F.count(F.lit(1)).alias("n_localities"), F.coalesce(F.sum("_n"), F.lit(0)).alias("n_grants")))
    nearest = F.rank().over(Window.partitionBy("province_text").orderBy("distance"))
    ranked = province_distances(open_texts.select("province_text").distinct(), src.province_aliases()).withColumn("rank", nearest)
    names = bounded_broadcast(src.provinces().select("province_code", "province_name"))
    return (ranked.where(F.col("rank") <= BEST_RANK).join(names, "province_code", "left").join(texts, "province_text")
            .select("province_text", "province_code", "province_name", "distance", "rank", "n_localities", "n_grants"))
