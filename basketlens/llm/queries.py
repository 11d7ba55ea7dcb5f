"""Queries that run each corpus operator with production settings on a folder of corpus tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, lit, sha2, size

from basketlens.llm.bpe import encode_texts, read_ranks
from basketlens.llm.decontamination import find_leaks
from basketlens.llm.html_extraction import select_consensus_paths, extract_main_text
from basketlens.llm.jaccard_join import similarity_components
from basketlens.llm.language_id import fit_language_model, identify_languages
from basketlens.llm.quality_classifier import fit_quality_model, score_quality
from basketlens.llm.sharding import (
    assign_shards,
    with_size_and_hashes,
    with_shard_position,
    update_slot_map,
)
from basketlens.llm.surrogates import replace_personal_data
from basketlens.llm.tables import is_in_fold, read_corpus_table
from basketlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from basketlens.llm.weak_supervision import apply_quality_rules, with_text_metrics
from basketlens.sources.storage import materialize, create_work_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark redacts configs with "secret" in their name from its logs. The default is for demos only.
SURROGATE_KEY_CONF = "spark.basketlens.surrogates.secret"
DEMO_SURROGATE_KEY = "not a secret"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the pseudonymisation secret from ``SURROGATE_KEY_CONF``, or the demo key if unset."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEMO_SURROGATE_KEY)


def pseudonymised_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    encoded = encode_texts(
        docs, load_multilingual_ranks(tokenizer_dir), decode_back=True
    )
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rules' weighted vote."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    metrics = materialize(with_text_metrics(docs).drop("text"), "text-measures")
    return apply_quality_rules(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's matching ``URL_RULES`` rule and verdict; unmatched pages are allowed."""
    urls = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    verdicts = apply_url_rules(urls, create_rules_df(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag and the matched benchmark items and locations."""
    docs = read_corpus_table(spark, folder, "documents")
    leak_results = find_leaks(docs, read_corpus_table(spark, folder, "benchmark"))
    return leak_results.select(
        "doc_id", "contaminated", size("leaks").alias("n_items"), "leaks"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's classifier score, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_in_fold(0, 5)
    model = fit_quality_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(pages, select_consensus_paths(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main language and language mix, holding out 25% for evaluation."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = is_in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return similarity_components(docs, width=4, min_percent=85)


def shard_assignments(
    spark: SparkSession, folder: str, shards: int = 8, map_folder: str | None = None
) -> DataFrame:
    """Return each document's shard and position in it (``slot``), balancing shards by byte size.

    Pass ``map_folder`` to persist the slot map and minimise data movement in later runs.
    """
    hashed_docs = with_size_and_hashes(read_corpus_table(spark, folder, "documents"))
    records = materialize(
        hashed_docs.select("doc_id", "size", "text_crc32", "text_hash"), "records"
    )
    slot_map = update_slot_map(
        records, map_folder or create_work_folder(spark, "slot-map"), shards
    )
    return with_shard_position(assign_shards(records, slot_map)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
