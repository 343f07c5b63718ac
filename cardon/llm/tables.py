"""Reading corpus tables and storing intermediate ones in the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardon.session import fresh_folder

# One run of ASCII white space, and one word between such runs.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder, and read back.

    Cuts the lineage: later steps read the files again, also after an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str | Column) -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
