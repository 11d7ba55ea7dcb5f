"""Text quality classifier: a small calibrated neural network on pooled random-indexing vectors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from basketlens.llm.batches import as_bytes, sliced_udf
from basketlens.llm.network import Network, fit_network
from basketlens.llm.random_indexing import (
    DIMENSIONS,
    POOLED_SIZE,
    ROW_BITS,
    learn_word_vectors,
    pool_word_vectors,
)

# Give the mean vector the same total weight as the few summary features after it. Otherwise the
# model learns rare kinds of low-quality text by their vocabulary instead of their structure.
FEATURE_SCALES = np.where(
    np.arange(POOLED_SIZE) < DIMENSIONS, (POOLED_SIZE / DIMENSIONS - 1) ** 0.5, 1
)


@dataclass(frozen=True)
class QualityModel:
    """A hashed word vector table and the classifier network trained on it."""

    vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
    row_bits: int = ROW_BITS,
) -> QualityModel:
    """Learn word vectors from all texts and train the network on the documents in ``labels``.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash; only their pooled
    vectors are collected to the driver. Labels other than 0 and 1, null ids and documents with
    conflicting labels are dropped, and duplicate labels count once. Unless both classes are
    present, the model always predicts the smoothed positive rate, which is 0.5 with no labels.

    Words are hashed into ``2 ** row_bits`` vectors. Each extra bit halves the number of words per
    vector and doubles the size of the table, which every task holds in memory.
    """
    vectors = learn_word_vectors(docs, text_col, row_bits)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    id_hash = xxhash64("id")
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("double").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(texts, "id", "left_semi")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    features_udf = _make_pooled_udf(
        docs.sparkSession, vectors, list, pa.list_(pa.float64())
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .select(id_hash.alias("draw"), "label", features_udf("text").alias("features"))
        .distinct()
        .orderBy("draw", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, POOLED_SIZE)
    )
    return QualityModel(
        vectors, fit_network(features, examples["label"].to_numpy(), FEATURE_SCALES)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so identical texts get identical scores. Null text is
    scored as an empty string, duplicate rows are preserved, empty input gives empty output, and
    existing columns with these names are overwritten. Does not shuffle.
    """
    score_udf = _make_pooled_udf(
        docs.sparkSession, model.vectors, model.network.probabilities, pa.float64()
    )
    scored = docs.withColumn("score", score_udf(text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _make_pooled_udf(
    spark: SparkSession,
    vectors: np.ndarray,
    transform: Callable,
    return_type: pa.DataType,
) -> Callable[[str], Column]:
    """Build a UDF that applies ``transform`` to each batch's matrix of pooled text vectors."""
    broadcast_vectors = spark.sparkContext.broadcast(vectors)

    def process_batch(texts: pa.Array) -> pa.Array:
        pooled = np.array(
            [
                pool_word_vectors(text, broadcast_vectors.value)
                for text in as_bytes(texts)
            ]
        )
        return pa.array(transform(pooled), return_type)

    return sliced_udf(lambda: process_batch, return_type)
