"""Tests that segment-tree BPE encoding matches tiktoken and decodes to the original bytes."""

import hashlib
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import read_table_rows, values
from triplake.llm import bpe
from triplake.llm.merge_trees import BpeEncoder, build_pair_table
from triplake.llm.vocabularies import vocabulary_path


def load_reference_encoding(name=bpe.STANDARD_RANKS, pattern=bpe.SPLIT_PATTERN):
    ranks = bpe.parse_ranks(Path(vocabulary_path(name)).read_bytes())
    return ranks, tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


RANKS, UNSPLIT = load_reference_encoding(pattern=r"(?s).+")
MERGER = BpeEncoder(RANKS, build_pair_table(RANKS))


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.BytePairCodec(spark, vocabulary_path(bpe.STANDARD_RANKS))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("aeinrst .=é", min_size=1, max_size=300) | st.text(min_size=1)))
def test_merges_match_tiktoken(pieces):
    token_ids = MERGER.encode([piece.encode() for piece in pieces])
    assert token_ids.to_pylist() == [UNSPLIT.encode_ordinary(piece) for piece in pieces]


def test_equal_ranks_merge_left_to_right_at_every_length():
    pieces = [
        (unit * 300)[:size] for unit in ("a", "=", "ha", " ") for size in range(1, 300)
    ]
    token_ids = MERGER.encode([piece.encode() for piece in pieces])
    assert token_ids.to_pylist() == [UNSPLIT.encode_ordinary(piece) for piece in pieces]


@pytest.mark.parametrize("name", [bpe.STANDARD_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_long_texts_round_trip(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]
    codec = bpe.BytePairCodec(spark, vocabulary_path(name))
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(create_documents_df(spark, texts)), codec
    )
    encode = load_reference_encoding(name)[1].encode_ordinary
    for row in encoded_df.withColumn(
        "decoded", codec.decode(codec.encode("text"))
    ).collect():
        assert row.token_ids == encode(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").encode() and row.lossless


def test_unicode_pretokenization_matches_tiktoken(spark, codec):
    # "'s" is a separate pre-token after a letter or a digit, but not after a symbol.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(probes[start : start + 16]) for start in range(0, len(probes), 16)]
    encoded = collect_by_id(create_documents_df(spark, texts), codec.encode("text"))
    encode = load_reference_encoding()[1].encode
    assert [
        doc_id for doc_id, text in enumerate(texts) if encoded[doc_id] != encode(text)
    ] == []


def test_document_digests_match_reference(spark, small_data):
    encode = load_reference_encoding()[1].encode_ordinary
    expected = [
        (row["doc_id"], len(ids), sha256(" ".join(map(str, ids))), sha256(row["text"]))
        for row in read_table_rows(small_data, "documents")
        for ids in [encode(row["text"])]
    ]
    digests = bpe.document_round_trips(spark, small_data)
    assert values(digests, *digests.columns) == sorted(expected)
    assert "Exchange" not in get_physical_plan(digests)
    assert get_physical_plan(digests).count("run_kernel(") == 1


def test_invalid_token_ids_decode_to_null(spark, codec):
    rows = list(enumerate([[64, 65], [], None, [64, None], [-1], [50256], [10**9]]))
    encoded_df = create_df(spark, rows, "doc_id long, ids array<int>")
    assert collect_by_id(encoded_df, codec.decode("ids")) == {
        0: b"ab",
        1: b"",
    } | dict.fromkeys(range(2, 7))


def test_handles_duplicate_rows_and_empty_input(spark, codec):
    docs = create_df(spark, [(None, "a", None)] * 2, DOCUMENT_SCHEMA).selectExpr(
        "*", "'own' AS n_tokens"
    )
    assert (
        values(bpe.encode_documents(docs, codec), "token_ids", "n_tokens")
        == [([64], 1)] * 2
    )
    assert bpe.encode_documents(create_documents_df(spark, []), codec).collect() == []
