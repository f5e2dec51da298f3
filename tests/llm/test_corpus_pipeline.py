"""Tests each stage's output and that a full run matches applying the stages in sequence."""

from collections import Counter

from pyspark.sql.functions import concat

import corpus_pipeline
from tests.llm.support import collect_by_id, create_df, with_conflicting_columns
from tests.support import values
from triplake.llm import bpe
from triplake.llm.tables import read_corpus
from triplake.llm.vocabularies import vocabulary_path
from triplake.workspace import materialize


def stage_results(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, data_dir))
    return results


def test_pipeline_end_to_end(spark, medium_data):
    docs, labels = (
        read_corpus(spark, medium_data, name) for name in ("documents", "labels")
    )
    quality_df, nontoxic_df, deduped_df, mixed_df, encoded_df = stage_results(
        spark, docs, medium_data
    ).values()
    assert all(
        df.dtypes == docs.dtypes
        for df in (quality_df, nontoxic_df, deduped_df, mixed_df)
    )

    def compute_retention_rate(input_df, output_df, condition):
        matching_ids = set(values(labels.filter(condition), "doc_id")) & set(
            values(input_df, "doc_id")
        )
        return len(matching_ids & set(values(output_df, "doc_id"))) / len(matching_ids)

    assert compute_retention_rate(docs, quality_df, "quality = 0") < 0.05
    assert compute_retention_rate(docs, quality_df, "quality = 1") > 0.98
    assert compute_retention_rate(quality_df, nontoxic_df, "toxic = 1") < 0.4
    assert compute_retention_rate(quality_df, nontoxic_df, "toxic = 0") > 0.97
    assert (
        deduped_df.count() == len(set(values(deduped_df, "text"))) < nontoxic_df.count()
    )
    assert set(Counter(values(mixed_df, "doc_id")).values()) == {1, 2}

    codec = bpe.BytePairCodec(spark, vocabulary_path(bpe.STANDARD_RANKS))
    decoded = values(encoded_df, "doc_id", codec.decode("token_ids").cast("string"))
    assert decoded == values(mixed_df, "doc_id", "text")
    assert all(values(encoded_df, "lossless"))
    pipeline_df = corpus_pipeline.run(spark, medium_data)
    assert values(pipeline_df, "doc_id", "token_ids") == values(
        encoded_df, "doc_id", "token_ids"
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, small_data):
    docs = read_corpus(spark, small_data, "documents")
    edge_case_df = create_df(
        spark, [(None,) * 5, (-1, "", None, None, None)], docs.schema
    )
    docs = with_conflicting_columns(docs.union(docs.limit(20)).union(edge_case_df))
    *intermediate_dfs, encoded_df = stage_results(spark, docs, small_data).values()
    assert all(df.columns == docs.columns for df in intermediate_dfs)
    assert set(collect_by_id(encoded_df, concat("row", "score", "`a.b`")).values()) == {
        "ownownown"
    }


def test_empty_input(spark, small_data):
    docs = read_corpus(spark, small_data, "documents").limit(0)
    assert all(df.isEmpty() for df in stage_results(spark, docs, small_data).values())
