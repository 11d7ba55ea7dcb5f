"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise, encode.

Each stage takes the session, the previous stage's output and the corpus table directory. All but
the last return only the columns of ``documents``, dropping any extra input columns.
Texts are never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from basketlens.llm.bpe import encode_texts
from basketlens.llm.decontamination import find_leaks
from basketlens.llm.jaccard_join import drop_near_duplicates
from basketlens.llm.quality_classifier import fit_quality_model, score_quality
from basketlens.llm.queries import load_multilingual_ranks, get_surrogate_key
from basketlens.llm.steps import checkpoint_final_result
from basketlens.llm.surrogates import replace_personal_data
from basketlens.llm.tables import read_corpus_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Null text is scored as an empty string, and identical texts get the same prediction. If no
    document is labelled, nothing is dropped.
    """
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model)
        .filter(col("predicted") == 1)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity of five-word shingles).

    Rows with a null id or no words are retained, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), width=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage; null and empty texts are retained."""
    flagged = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null text remains null."""
    replaced = replace_personal_data(
        docs.select(DOCUMENT_COLUMNS), get_surrogate_key(spark)
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return replaced.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and flag whether it round-trips; null text yields no tokens."""
    encoded = encode_texts(docs, load_multilingual_ranks(), decode_back=True)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii_surrogates", pseudonymise),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_final_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
