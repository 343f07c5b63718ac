"""Token counts of whole texts.

Pre-tokens known to be one token are counted directly and only the rest is merged (see ``tokens``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.llm.tables import read_table, whole_text
from cardon.llm.tokens import load_vocabulary, piece_ids, tokenizer_path

LIMIT = 2048


def count_tokens(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = LIMIT) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``path`` names the tokenizer file on the machine that starts the job; tasks get its content. NULL
    and empty texts have no tokens. Repeated rows are counted each.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_ids(vocabulary.value).encode
        for batch in batches:
            n_tokens = [len(encode(t.as_py())) // 4 for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())],
                [doc_id, "n_bytes", "n_tokens"])

    rows = docs.select(doc_id, F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
                       F.col(text).alias("_text"))
    schema = T.StructType([rows.schema[doc_id], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(counted, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return count_tokens(read_table(spark, source_dir, "documents"), tokenizer_path())
