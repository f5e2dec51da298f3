"""Tests that the quality classifier detects low-quality text without negative training labels."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import values
from triplake.llm import quality
from triplake.llm.surface import surface_features
from triplake.llm.tables import read_corpus


def generate_corrupted_text(seed):
    """Generate prose corrupted by inserted symbols, uppercasing or word repetition."""
    words = generate_prose(seed).split()
    return (" ### ".join(words), " ".join(words).upper(), f"{words[0]} " * 80)[seed % 3]


TEXTS = [
    (
        generate_corrupted_text(seed)
        if seed % 4 == 0
        else generate_prose(seed, 20 + seed % 150)
    )
    for seed in range(800)
]


def trusted_labels(spark):
    return (
        spark.range(400).filter("id % 4 > 0").selectExpr("id AS doc_id", "1 AS label")
    )


def test_classifies_held_out_documents_accurately(spark, medium_data):
    scores = quality.document_quality(spark, medium_data)
    held_out_df = scores.join(
        read_corpus(spark, medium_data, "labels"), "doc_id"
    ).filter("held_out")
    recall_df = held_out_df.groupBy("quality").agg(
        expr("avg(int(predicted = quality)) AS right")
    )
    assert min(values(recall_df, "right")) >= 0.95


def test_training_labels_exclude_held_out_documents(spark, small_data):
    training_labels = quality.QUALITY.training_labels(spark, small_data)
    assert set(values(training_labels, expr("crc32(string(doc_id)) % 5"))) == {
        1,
        2,
        3,
        4,
    }


def test_drops_only_low_quality_documents(spark):
    docs = with_conflicting_columns(create_documents_df(spark, TEXTS))
    filtered_df = quality.drop_low_quality(
        docs, quality.train_quality_model(docs, trusted_labels(spark)), 0.3
    )
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id in range(800) if doc_id % 4
    ]


def test_small_sample_model_is_corrected_using_full_corpus(spark):
    features = (
        create_documents_df(spark, TEXTS)
        .withColumn("features", surface_features("text"))
        .cache()
    )
    model = quality.fit_quality_model(
        features.filter("doc_id % 4 = 1"), features, max_examples=150
    )
    misclassified_df = features.filter(
        (model.score("features") >= 0.3) != expr("doc_id % 4 > 0")
    )
    assert misclassified_df.count() <= 8


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9])
def test_estimates_class_prior(prior):
    rng = np.random.default_rng(0)
    unlabeled_scores = rng.normal(np.where(rng.random(100_000) < prior, 2, -2))
    bins, counts = np.unique_counts(np.floor(unlabeled_scores * 8))
    estimate = quality.estimate_prior(rng.normal(2, 1, 10_000), bins / 8, counts)
    assert estimate == pytest.approx(prior, abs=0.02)


def test_scores_edge_case_rows_without_truncation(spark):
    clean_text = generate_prose(1, 5000)
    edge_cases = [*EDGE_CASE_TEXTS, clean_text, clean_text + " ###" * 50_000]
    rows = [(doc_id, text, None) for doc_id, text in enumerate([*TEXTS, *edge_cases])]
    docs = create_df(spark, [*rows, *[(None, clean_text, None)] * 2], DOCUMENT_SCHEMA)
    labels = trusted_labels(spark).union(
        spark.sql("VALUES (0, NULL), (NULL, 1), (1, 1)")
    )
    scored_df = quality.score_quality(docs, labels)
    scores = collect_by_id(scored_df, "score")
    last_id = len(rows) - 1
    assert scored_df.count() == len(rows) + 2
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[800] == scores[801]
    assert scores[last_id] < 0.3 < scores[last_id - 1] == scores[None]


def test_handles_empty_labels_or_documents(spark):
    empty_labels = trusted_labels(spark).limit(0)
    assert values(
        quality.score_quality(create_documents_df(spark, ["a"]), empty_labels), "score"
    ) == [0.5]
    assert quality.score_quality(
        create_documents_df(spark, []), trusted_labels(spark)
    ).isEmpty()
