"""Test the toxicity model's gradients and its detection of synthetic insults at any position."""

import random

import numpy as np
import pyarrow as pa
import pytest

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
from triplake.llm import toxicity
from triplake.llm.lexicon import TokenizedTexts
from triplake.llm.recurrent import ForwardPass, init_parameters
from triplake.llm.tables import read_corpus


def insert_insult(text, position, insult):
    words = text.split()
    return " ".join([*words[:position], insult, *words[position:]])


def labelled_corpus(spark):
    """Return documents and labels. Every fifth text is toxic, one with 100 near-duplicates."""
    rng = random.Random(0)
    texts = [generate_prose(seed) for seed in range(600)]
    for doc_id in range(0, 600, 5):
        insult = rng.choice(
            ["zonkface", "grubb" + rng.choice(["y", "er", "ish", "ling"])]
        )
        texts[doc_id] = insert_insult(texts[doc_id], rng.randrange(80), insult)
    texts += [f"{texts[0]} harmless bystander {number}" for number in range(100)]
    labels = spark.range(700).selectExpr(
        "id AS doc_id", "int(id % 5 = 0 OR id >= 600) AS label"
    )
    return create_documents_df(spark, texts), labels


def fit_and_drop_toxic(docs, labels):
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity_model(docs, labels), 0.3)


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.fit_toxicity_model(*labelled_corpus(spark))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in init_parameters(3, 2, rng).items()}
    parameters = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 0]
    d_logits = rng.normal(size=4)
    gradients, d_inputs = ForwardPass(parameters, inputs, mask, training=True).backward(
        d_logits
    )

    for array, gradient in [
        (inputs, d_inputs),
        *((parameters[n], gradients[n]) for n in shapes),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                array[index] += delta
                losses.append(ForwardPass(parameters, inputs, mask).logits @ d_logits)
            array[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_overlapping_windows_cover_every_word():
    tokenized = TokenizedTexts(pa.array([" w" * length for length in range(100)]))
    windows = tokenized.windows(24, 16)
    assert set(windows.texts) == set(range(100))
    for text_index in range(100):
        spans = np.column_stack(windows[1:])[windows.texts == text_index]
        assert (spans[0, 0], spans[-1, 1]) == tuple(
            tokenized.offsets[text_index : text_index + 2]
        )
        assert (spans[:-1, 1] - spans[1:, 0] == 8).all()


def test_detects_single_insult_at_any_position_and_in_unseen_forms(model):
    clean = generate_prose(1000, 20_000)
    toxic = [
        insert_insult(clean, position, "zonkface")
        for position in (*range(33), 9999, 19_999, 20_000)
    ]
    toxic += [
        insert_insult(clean, 500, form)
        for form in ("ZONKFACE!!", "zonkfaces", "grubbiest")
    ]
    assert min(model.score_texts(pa.array(toxic)).to_pylist()) > 0.3
    assert (
        max(model.score_texts(pa.array([clean, "a harmless bystander"])).to_pylist())
        < 0.3
    )


def test_learns_stem_from_two_texts_with_many_inflections():
    def generate_inflected_text(seed, *suffixes):
        text = generate_prose(seed, 200)
        for i, suffix in enumerate(suffixes):
            text = insert_insult(text, 30 * i, f"grubb{suffix}")
        return text

    toxic = [insert_insult(generate_prose(seed), 40, "zonkface") for seed in range(30)]
    toxic += [
        generate_inflected_text(30, "y", "er", "ish", "ling", "s"),
        generate_inflected_text(31, "ed", "ier", "o", "us"),
    ]
    texts = pa.array(toxic + [generate_prose(seed) for seed in range(32, 300)])
    model = toxicity.train_network(
        texts, (np.arange(300) < 32).astype(int), np.ones(300)
    )
    unseen = pa.array(
        [generate_inflected_text(1000, "iest", "ing", "ant"), generate_prose(1000, 200)]
    )
    inflected_score, clean_score = model.score_texts(unseen).to_pylist()
    assert inflected_score > 0.3 > clean_score


def test_scores_every_edge_case_row(spark, model):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    docs = create_df(spark, [*rows, *[(None, "zonkface", None)] * 2], DOCUMENT_SCHEMA)
    scored_df = docs.withColumn("score", toxicity.toxicity_score("text", model))
    scores = collect_by_id(scored_df, "score")
    assert scored_df.count() == len(rows) + 2
    assert scores.pop(None) > 0.3 > max(scores.values())
    assert scores[0] == pytest.approx(scores[1]) and min(scores.values()) >= 0


def test_drops_only_toxic_documents(spark):
    docs, labels = labelled_corpus(spark)
    edge_case_labels = spark.sql("VALUES (1, NULL), (NULL, 1), (5, 1), (9999, 1)")
    clean_df = fit_and_drop_toxic(
        with_conflicting_columns(docs),
        labels.filter("doc_id < 400").union(edge_case_labels),
    )
    assert clean_df.columns == with_conflicting_columns(docs).columns
    assert values(clean_df, "doc_id") == [doc_id for doc_id in range(600) if doc_id % 5]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, medium_data):
    scores = toxicity.document_toxicity(spark, medium_data)
    held_out_df = scores.join(
        read_corpus(spark, medium_data, "labels"), "doc_id"
    ).filter("held_out")
    toxic, predicted = np.array(values(held_out_df, "toxic", "predicted")).T
    assert predicted[toxic == 1].mean() >= 0.6
    assert predicted[toxic == 0].mean() <= 0.03


def test_keeps_all_documents_without_usable_training_data(spark):
    docs, labels = labelled_corpus(spark)
    assert fit_and_drop_toxic(docs, labels.limit(0)).count() == 700
    blank_docs = create_documents_df(spark, ["", None])
    assert fit_and_drop_toxic(blank_docs, labels.filter("doc_id = 1")).count() == 2
    assert fit_and_drop_toxic(create_documents_df(spark, []), labels).isEmpty()
