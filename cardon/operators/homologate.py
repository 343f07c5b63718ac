"""Mapping typed variants to canonical provinces and programmes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardon.functions.text import fold_name, programme_key
from cardon.operators.lookup import bounded_broadcast


def province_alias_map(aliases: DataFrame) -> DataFrame:
    """(province_key, province_code) with every alias folded; keys must be unique."""
    return aliases.select(fold_name(F.col("alias")).alias("province_key"), "province_code")


def homologate_province(localities: DataFrame, aliases: DataFrame, provinces: DataFrame) -> DataFrame:
    """Each locality with its free-text province mapped to a canonical province.

    Columns: all locality columns, ``province_raw`` (the text as typed),
    ``province_code`` and ``province_name`` (NULL when nothing matches).
    """
    alias_map = bounded_broadcast(province_alias_map(aliases))
    names = bounded_broadcast(provinces.select("province_code", "province_name"))
    return (localities
            .withColumn("province_raw", F.col("province"))
            .withColumn("province_key", fold_name(F.col("province")))
            .join(alias_map, "province_key", "left")
            .join(names, "province_code", "left")
            .drop("province_key"))


def programme_map(programmes: DataFrame) -> DataFrame:
    """(programme_key, programme_code, category, ...) of the catalogue."""
    return programmes.withColumn("programme_key", programme_key(F.col("programme_code")))


def canonical_programme(df: DataFrame, programmes: DataFrame, raw_col: str = "programme_code",
                        keep: tuple[str, ...] = ("category",)) -> DataFrame:
    """Adds ``programme_canonical`` (and catalogue columns in ``keep``) by matching ``raw_col``.

    Matching ignores case, white space and hyphens; an unmatched or NULL
    code gives NULL.
    """
    catalogue = bounded_broadcast(
        programme_map(programmes).select("programme_key", F.col("programme_code").alias("programme_canonical"),
                                         *keep))
    return (df.withColumn("programme_key", programme_key(F.col(raw_col)))
            .join(catalogue, "programme_key", "left")
            .drop("programme_key"))


def homologate_programme(assistance: DataFrame, programmes: DataFrame) -> DataFrame:
    """One row per distinct raw programme code: canonical code, category and rows carrying it.

    Counting runs first (partial aggregation per task), so only distinct raw
    codes meet the catalogue.
    """
    raw = (assistance.where(F.col("programme_code").isNotNull())
           .groupBy(F.col("programme_code").alias("raw_code")).agg(F.count("*").alias("n_rows")))
    matched = canonical_programme(raw, programmes, raw_col="raw_code")
    return matched.select("raw_code", F.col("programme_canonical").alias("programme_code"), "category", "n_rows")
