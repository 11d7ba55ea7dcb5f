"""Test the corpus pipeline by running each stage on the previous stage's output."""

import random

import pytest

import corpus_pipeline
from basketlens.llm.queries import load_multilingual_ranks
from basketlens.llm.steps import checkpoint_and_free_shuffles
from basketlens.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tests.llm.corpus import random_prose, with_conflicting_columns, random_words
from tests.support import make_df, collect_rows

# Synthetic test data, not a real address.
EMAIL_ADDRESS = "jane.doe@example.com"


def write_corpus(spark, corpus_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        table_df = make_df(spark, CORPUS_SCHEMAS[name], tables.get(name, []))
        table_df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list[list[tuple]]:
    """Return each stage's rows sorted by ID. Documents 0-59 are clean and 60-89 are low quality."""
    rng = random.Random(1)
    texts, benchmark_item = [random_prose(rng) for _ in range(60)], random_prose(rng, 3)
    texts += ["$$$ ".join(random_words(rng, 90)) for _ in range(30)]
    texts += [
        texts[0],
        f"{texts[1]} More.",
        f"{random_prose(rng)} {benchmark_item}",
        f"{random_prose(rng)} {EMAIL_ADDRESS}",
    ]
    texts += [None, "", random_prose(rng, 5_000)]
    rows = [
        (doc_id, text, None, None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[2]],
        labels=[
            (doc_id, int(doc_id not in range(60, 90)), 0) for doc_id in range(0, 97, 2)
        ],
        benchmark=[(1, benchmark_item)],
    )
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes == read_corpus_table(spark, corpus_dir, "documents").dtypes
        )
        docs_df = checkpoint_and_free_shuffles(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "leaks", "n_tokens"),
                corpus_dir,
            ),
            name,
        )
        stage_outputs.append(sorted(collect_rows(docs_df), key=lambda row: row[0]))
    return stage_outputs


def test_each_filter_stage_drops_only_expected_documents(outputs):
    clean_ids = list(range(60))
    edge_case_ids = [94, 95, 96]
    assert [[row[0] for row in rows] for rows in outputs] == [
        sorted([*clean_ids, 2, 90, 91, 92, 93, *edge_case_ids]),
        [*clean_ids, 92, 93, *edge_case_ids],
        *[[*clean_ids, 93, *edge_case_ids]] * 3,
    ]


def test_tokens_decode_to_pseudonymised_texts(outputs):
    assert [before[0] for before, after in zip(*outputs[2:4]) if before != after] == [
        93
    ]
    token_by_rank = {rank: token for token, rank in load_multilingual_ranks().items()}
    for (_, text, *_), (*_, token_ids, num_tokens, round_trips) in zip(*outputs[3:]):
        decoded = b"".join(map(token_by_rank.get, token_ids)).decode()
        assert decoded == (text or "") and EMAIL_ADDRESS not in decoded
        assert num_tokens == len(token_ids) and round_trips


def test_empty_corpus_returns_no_rows_and_retains_only_stage_checkpoints(
    spark, tmp_path, new_work_folders
):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
    assert new_work_folders() == sorted(name for name, _ in corpus_pipeline.STAGES)
