"""Test that counts match the tokenizer libraries and only distinct cache misses are encoded."""

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit, lower

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    with_conflicting_columns,
)
from tests.support import list_data_files, read_table_rows, values
from triplake.llm.token_counts import TokenCounter, count_tokens, document_token_counts
from triplake.llm.vocabularies import vocabulary_path

SENTENCEPIECE_PROCESSOR = sentencepiece.SentencePieceProcessor(
    model_file=vocabulary_path("piece_bpe_32k.model")
)


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(spark, vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture
def cache(tmp_path):
    return str(tmp_path / "cache")


def test_counts_tokens_without_truncation(spark, small_data):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row in read_table_rows(small_data, "documents")
        for count in [len(SENTENCEPIECE_PROCESSOR.encode(row["text"]))]
    ]
    counts = document_token_counts(spark, small_data)
    assert values(counts, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(
        expected
    )
    assert any(over_limit for *_, over_limit in expected)


def test_shared_cache_isolates_counts_by_tokenizer(spark, counter, cache):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    path = vocabulary_path("byte_bpe_50k.json")
    byte_tokenizer = tokenizers.Tokenizer.from_file(path)
    for token_counter, encode in (
        (counter, SENTENCEPIECE_PROCESSOR.encode),
        (TokenCounter(spark, path), byte_tokenizer.encode),
    ):
        expected = {
            doc_id: len(encode(text or ""))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        }
        assert (
            collect_by_id(count_tokens(docs, token_counter, cache), "n_tokens")
            == expected
        )


def test_appends_only_distinct_cache_misses(spark, counter, cache):
    initial_counts = count_tokens(
        create_documents_df(spark, ["hot"] * 500 + ["a b", None, ""]), counter, cache
    )
    assert initial_counts.count() == 503
    assert spark.read.parquet(cache).count() == 3

    count_tokens(create_documents_df(spark, ["hot", "new", "new"]), counter, cache)
    assert spark.read.parquet(cache).count() == 4
    files_before = list_data_files(cache)
    assert values(
        count_tokens(create_documents_df(spark, ["a b"]), counter, cache), "n_tokens"
    ) == [2]
    assert list_data_files(cache) == files_before


def test_uses_cached_count_despite_duplicate_entries(spark, counter, cache):
    docs = create_documents_df(spark, ["some words"])
    count_tokens(docs, counter, cache)
    sentinel_df = spark.read.parquet(cache).withColumn("n_tokens", lit(-1).cast("long"))
    sentinel_df.write.mode("append").partitionBy("tokenizer").parquet(cache)
    assert values(count_tokens(docs, counter, cache), "n_tokens") == [-1]


def test_normalisation_deduplicates_cache_entries_and_preserves_rows(
    spark, counter, cache
):
    docs = create_df(
        spark,
        [(1, "Word", None), (1, "Word", None), (None, "WORD", None)],
        DOCUMENT_SCHEMA,
    )
    counts = count_tokens(docs, counter, cache, normalise=lower)
    assert values(counts, "doc_id", "n_tokens") == [(None, 1), (1, 1), (1, 1)]
    assert spark.read.parquet(cache).count() == 1


def test_replaces_invalid_utf8_bytes(spark, counter, cache):
    # The bytes are corrupted on purpose.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    expected = len(SENTENCEPIECE_PROCESSOR.encode("a\N{REPLACEMENT CHARACTER}b"))
    assert values(count_tokens(docs, counter, cache), "n_tokens") == [expected]


def test_empty_input_returns_no_rows(spark, counter, cache):
    assert count_tokens(create_documents_df(spark, []), counter, cache).isEmpty()
