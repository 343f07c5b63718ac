"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it left, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardon.llm.exact_dedup import without_copies
from cardon.llm.mixing import mixed_documents
from cardon.llm.ngram_join import one_per_class
from cardon.llm.packing import pack_documents
from cardon.llm.repetition import without_repetition
from cardon.llm.tables import read_table, stored
from cardon.llm.tokens import tokenizer_path


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without texts that are very short or mostly repetition."""
    return without_repetition(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return one_per_class(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source as often as its weight asks for; a document may appear twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document in pieces, with the place of each in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", drop_repetitive),
    ("exact dedup", drop_exact_copies),
    ("n-gram join", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
