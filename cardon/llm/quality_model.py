"""A text-quality classifier: a factorisation machine over hashed words, text structure and metadata.

The score adds a weight per feature and an interaction per pair of features. Every feature has a short vector, and
a pair interacts by the product of its vectors. The sum over all pairs equals half the square of the
summed vectors minus the summed squares, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardon.llm.tables import read_table
from cardon.llm.words import Block, word_blocks

# Words are hashed to so many features; each has a vector of FACTORS numbers.
HASHED = 1 << 15
FACTORS = 8
# The model is fitted on the labelled texts with the smallest hashes of their ids, at most so many.
SAMPLE = 8000
EPOCHS = 12
# Texts scored from here on count as good.
CUT = 0.3
STRUCTURE = 12


class Features(NamedTuple):
    """Word features as (text, feature, share of the text's words), and a row of numbers per text."""

    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    structure: np.ndarray


class Model(NamedTuple):
    """``weights`` and ``vectors`` hold the hashed words first, then the structure numbers."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def features(block: Block, n_chars: np.ndarray) -> Features:
    """The features of every text of a block; ``n_chars`` is the metadata, below 0 where unknown."""
    sizes, n_bytes = np.diff(block.offsets), np.maximum(np.diff(block.bounds), 1)
    n_words = np.maximum(sizes, 1)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    key, times = np.unique(texts * HASHED + (block.hashes % np.uint64(HASHED)).astype(np.int64), return_counts=True)
    text, word = key // HASHED, key % HASHED

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (sums[block.bounds[1:]] - sums[block.bounds[:-1]]) / n_bytes

    twice = np.zeros(len(texts), dtype=bool)
    twice[1:] = (block.hashes[1:] == block.hashes[:-1]) & (texts[1:] == texts[:-1])
    data = block.data
    structure = np.stack([
        np.log1p(sizes), np.log1p(np.where(n_chars < 0, n_bytes, n_chars)), n_bytes / n_words,
        share((data >= 65) & (data <= 90)), share((data >= 48) & (data <= 57)), share(data == 33), share(data == 124),
        share(np.isin(data, np.frombuffer(b"#*$%&<>", dtype=np.uint8))), share(data == 10), share(data >= 128),
        np.bincount(text, minlength=len(sizes)) / n_words,
        np.bincount(texts, weights=twice, minlength=len(sizes)) / n_words], axis=1)
    return Features(text, word, times / n_words[text], structure)


def _sums(of: Features, values: np.ndarray) -> np.ndarray:
    """``values`` per word feature, summed by text."""
    n = len(of.structure)
    if not len(of.text):
        return np.zeros((n, *values.shape[1:]))
    starts = np.searchsorted(of.text, np.arange(n + 1))
    filled = starts[1:] > starts[:-1]
    result = np.zeros((n, *values.shape[1:]))
    result[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0)
    return result


def _normal(model: Model, structure: np.ndarray) -> np.ndarray:
    return np.clip((structure - model.mean) / model.scale, -4, 4) / np.sqrt(STRUCTURE)


def _margin(model: Model, of: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log-odds of every text, with its summed vectors and scaled structure."""
    x, v = _normal(model, of.structure), model.vectors
    words = v[of.word] * of.share[:, None]
    summed = _sums(of, words) + x @ v[HASHED:]
    squares = _sums(of, words**2) + x**2 @ v[HASHED:] ** 2
    linear = _sums(of, model.weights[of.word] * of.share) + x @ model.weights[HASHED:]
    return model.bias + linear + 0.5 * (summed**2 - squares).sum(axis=1), summed, x


def scores(model: Model, of: Features) -> np.ndarray:
    """The probability of label 1 for every text."""
    return 1 / (1 + np.exp(-np.clip(_margin(model, of)[0], -30, 30)))


def _part(of: Features, rows: np.ndarray) -> Features:
    starts = np.searchsorted(of.text, np.arange(len(of.structure) + 1))
    sizes = (starts[1:] - starts[:-1])[rows]
    at = np.repeat(starts[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    return Features(np.repeat(np.arange(len(rows)), sizes), of.word[at], of.share[at], of.structure[rows])


def fit(of: Features, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, seed: int = 7) -> Model:
    """Fits by adaptive gradient steps on the logistic loss; without labelled texts every score is one half."""
    random = np.random.default_rng(seed)
    n_features = HASHED + STRUCTURE
    if not len(labels):
        return Model(0.0, np.zeros(n_features), np.zeros((n_features, FACTORS)), np.zeros(STRUCTURE), np.ones(STRUCTURE))
    rate_of_ones = np.clip(labels.mean(), 0.01, 0.99)
    model = Model(float(np.log(rate_of_ones / (1 - rate_of_ones))), np.zeros(n_features),
                  random.normal(0, 0.05, (n_features, FACTORS)), of.structure.mean(axis=0), of.structure.std(axis=0) + 1e-6)
    bias, bias_sum = model.bias, 1e-8
    seen_w, seen_v = np.full(n_features, 1e-8), np.full((n_features, FACTORS), 1e-8)
    dense = np.arange(HASHED, n_features)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            part = _part(of, rows)
            model = model._replace(bias=bias)
            margin, summed, x = _margin(model, part)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
            used, place = np.unique(part.word, return_inverse=True)
            e, s = error[part.text], part.share
            own = model.vectors[part.word]
            step_w = np.concatenate([np.bincount(place, weights=e * s, minlength=len(used)), error @ x])
            pull = (e * s)[:, None] * (summed[part.text] - own * s[:, None])
            step_v = np.concatenate([
                np.stack([np.bincount(place, weights=p, minlength=len(used)) for p in pull.T], axis=1),
                (error[:, None] * x).T @ summed - ((error[:, None] * x**2).sum(axis=0))[:, None] * model.vectors[dense]])
            at = np.concatenate([used, dense])
            step_w += 1e-5 * model.weights[at]
            step_v += 1e-5 * model.vectors[at]
            seen_w[at] += step_w**2
            seen_v[at] += step_v**2
            model.weights[at] -= rate * step_w / np.sqrt(seen_w[at])
            model.vectors[at] -= rate / 2 * step_v / np.sqrt(seen_v[at])
            bias_sum += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_sum)
    return model._replace(bias=bias)


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id is kept for measuring and never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _featured(batch: pa.RecordBatch) -> Iterator[tuple[int, Features]]:
    n_chars = np.array([-1 if c is None else c for c in batch.column("_n_chars").to_pylist()], dtype=np.float64)
    for block in word_blocks(batch.column("_text")):
        yield block.first, features(block, n_chars[block.first : block.first + len(block.offsets) - 1])


def _inputs(docs: DataFrame, text: str, *others) -> DataFrame:
    n_chars = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return docs.select(*others, F.col(text).alias("_text"), n_chars.alias("_n_chars"))


def learn_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = SAMPLE) -> Model:
    """Fits the model on at most ``sample`` labelled texts that are not held out; tasks prepare their features."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
              .select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = _inputs(docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_id")), text, "_label")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, of in _featured(batch):
                n = len(of.structure)
                bounds = pa.array(np.searchsorted(of.text, np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_label").slice(first, n), pa.ListArray.from_arrays(bounds, pa.array(of.word, pa.int32())),
                     pa.ListArray.from_arrays(bounds, pa.array(of.share, pa.float32())),
                     pa.array(list(of.structure), pa.list_(pa.float64()))], ["label", "word", "share", "structure"])

    table = rows.mapInArrow(prepared, "label double, word array<int>, share array<float>, structure array<double>").toArrow()
    if not table.num_rows:
        return fit(Features(*(np.zeros(0, dtype=np.int64),) * 2, np.zeros(0), np.zeros((0, STRUCTURE))), np.zeros(0))
    word = table.column("word").combine_chunks()
    structure = np.stack(table.column("structure").to_numpy(zero_copy_only=False))
    # Tasks end in any order; sorting by content gives the same model every time.
    order = np.lexsort(np.column_stack([structure, table.column("label").to_numpy()]).T)
    of = Features(np.repeat(np.arange(len(structure)), word.value_lengths().to_numpy()), word.flatten().to_numpy(),
                  table.column("share").combine_chunks().flatten().to_numpy().astype(np.float64), structure)
    return fit(_part(of, order), table.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, model: Model, text: str = "text", cut: float = CUT) -> DataFrame:
    """All rows of ``docs`` with ``score`` and ``predicted``.

    NULL and blank texts are scored by their structure alone. Columns of ``docs`` named like an added one are replaced.
    """
    docs = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inputs = _inputs(docs, text, *docs.columns)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    names = schema.names

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(shared.value, of) for _, of in _featured(batch)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names) - 1], pa.array(np.concatenate([*found, np.zeros(0)]))], names)

    return (inputs.mapInArrow(scored, schema)
            .withColumn("predicted", (F.col("score") >= cut).cast("int")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels that are not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "n_chars")
    model = learn_quality(docs, read_table(spark, source_dir, "labels"))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
