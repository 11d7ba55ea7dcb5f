"""Test BPE encoding against tiktoken and verify lossless round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from basketlens.llm.bpe import SPLIT_PATTERN, BpeEncoder, decode_ids, encode_texts
from basketlens.llm.queries import load_multilingual_ranks, token_round_trip
from basketlens.llm.rank_queue import RankQueue
from basketlens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **settings).encode_ordinary


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_multilingual_ranks()


def test_rank_queue_pops_lowest_rank_across_all_levels():
    queue, popped = RankQueue(300_000), []
    queue.push(np.array([299_999, 64, 4_096, 63, 64, 300_000]), np.arange(6))
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, positions.tolist()))
        if rank == 4_096:
            queue.push(np.array([0]), np.array([9]))
    assert popped == [(63, [3]), (64, [1, 4]), (4_096, [2]), (0, [9]), (299_999, [0])]


def test_encoder_matches_tiktoken_when_merge_enables_lower_rank_merge():
    rng = random.Random(1)
    for _ in range(200):
        tokens = sorted(
            {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
        )
        ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), len(tokens))))
        texts = [
            "".join(rng.choices("ab ", [18, 12, 1], k=rng.randrange(60)))
            for _ in range(20)
        ]
        assert BpeEncoder(ranks).encode(texts).to_pylist() == list(
            map(make_reference_encoder(ranks), texts)
        )


def test_encodes_and_decodes_edge_case_texts_and_long_pre_tokens(spark, ranks):
    letters = "".join(random.Random(2).choices("etaoinshrdlu", k=30_000))
    texts = [*EDGE_CASE_TEXTS, "it's 12345 <|endoftext|> 日本語\r\n\n \x85"]
    texts += [letters, "a" * 30_001, " " * 999]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded", "_fields"
    )
    decoded_df = decode_ids(encode_texts(docs_df, ranks), ranks)
    encode = make_reference_encoder(ranks)
    assert_rows_equal(
        decoded_df.select("doc_id", "token_ids", "decoded", "_fields"),
        [
            (doc_id, encode(text or ""), (text or "").encode(), "mine")
            for doc_id, text in enumerate(texts)
        ],
    )


def test_two_million_character_pre_token_round_trips(spark, ranks):
    text = "".join(random.Random(3).choices("etaoin", k=2_000_000))
    encoded_df = encode_texts(make_documents_df(spark, [text]), ranks, decode_back=True)
    assert collect_ordered_by_id(encoded_df, "decoded") == [text.encode()]


def test_out_of_vocabulary_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, 256], [-1], [None], [0xC3]]
    tokens_df = make_df(
        spark, "doc_id long, token_ids array<int>", enumerate(token_id_lists)
    )
    assert collect_ordered_by_id(decode_ids(tokens_df, BYTE_RANKS), "decoded") == [
        b"hi",
        b"",
        *[None] * 4,
        b"\xc3",
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert encode_texts(make_documents_df(spark, []), BYTE_RANKS).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(make_documents_df(spark, []), {b"a": 0})


def test_sample_digests_match_reference(spark, sample, ranks):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text, *_ in collect_rows(read_corpus_table(spark, sample, "documents")):
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256_hex(",".join(map(str, token_ids))),
                sha256_hex(text),
            )
        )
    assert_rows_equal(token_round_trip(spark, sample), expected)
