"""Text quality classifier trained with positive-unlabelled (PU) learning.

The unlabelled corpus is a mixture of positive (high-quality) and negative (low-quality) texts, and
the class prior is the fraction of positives. The negative risk is therefore the risk of labelling
the whole corpus as negative, minus the prior times the same risk on the labelled positives.
Training minimises the resulting unbiased risk estimator, clamping the negative risk at zero to
prevent overfitting (non-negative PU learning, Kiryo et al., 2017).

Gradient descent runs on bounded samples. Between training phases, a full pass over the corpus
features estimates the prior and computes the exact risk and gradient, which correct the sample
estimates. This fits the model to all of the unlabelled data in only a few passes.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
    zip_with,
)

from triplake.functions.values import ColumnOrName
from triplake.llm.learning import Adam, sigmoid
from triplake.llm.samples import hash_sample
from triplake.llm.surface import FEATURES, surface_features
from triplake.llm.tables import LabelTask, read_corpus
from triplake.workspace import materialize, release

QUALITY = LabelTask("quality", folds=5, held_out_fold=0, threshold=0.3)
MAX_EXAMPLES = 20_000

_PHASES = 3
_STEPS_PER_PHASE = 300
_LEARNING_RATE = 0.03
# Weight decay is a constant plus a term inversely proportional to the number of positives.
_WEIGHT_DECAY, _DECAY_PER_EXAMPLE = 1e-4, 1.0
# Floor on the standard deviation, so standardisation does not blow up near-constant features.
_MIN_SPREAD = 0.05
# Bin width and clipping bound of the margin histogram used to estimate the class prior.
_BIN_WIDTH = 0.125
_MAX_MARGIN = 30.0


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `surface_features`."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0

    def margin(self, features: ColumnOrName) -> Column:
        """Return the log-odds that a text is high quality."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(self.bias), lambda acc, term: acc + term)

    def score(self, features: ColumnOrName) -> Column:
        """Return a score from 0 to 1, where higher means more likely to be high quality."""
        return _logistic(self.margin(features))


def _logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


class _CorpusStats(NamedTuple):
    """A model's margin histogram, risk (mean score) and risk gradient over the full corpus."""

    edges: np.ndarray
    counts: np.ndarray
    risk: float
    gradient: np.ndarray


def fit_quality_model(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a model to positive and unlabelled DataFrames of `doc_id` and `features`.

    Both inputs are scanned several times, and a hash sample of at most `max_examples` rows is
    collected from each. The class `prior` is estimated if not provided. If either input is empty,
    the returned model scores every text 0.5.
    """
    x_pos = _sample_features(positive_df, max_examples)
    x_unl = _sample_features(unlabelled_df, max_examples)
    if not len(x_pos) or not len(x_unl):
        return QualityModel()
    # Train on standardised features. `basis` maps the weights back to the raw feature space.
    scales = 1 / np.maximum(x_unl[:, :-1].std(axis=0), _MIN_SPREAD)
    basis = np.diag([*scales, 1.0])
    basis[-1, :-1] = -x_unl[:, :-1].mean(axis=0) * scales
    x_pos, x_unl = x_pos @ basis, x_unl @ basis

    def build_model(weights: np.ndarray) -> QualityModel:
        *coefficients, bias = (basis @ weights).tolist()
        return QualityModel(tuple(coefficients), bias)

    weights = _fit_logistic_regression(x_pos, x_unl)
    for _ in range(_PHASES):
        stats = _compute_corpus_stats(unlabelled_df, build_model(weights))
        class_prior = prior or estimate_prior(
            x_pos @ weights, stats.edges, stats.counts
        )
        weights = _minimise_risk(
            weights, x_pos, x_unl, class_prior, stats.risk, stats.gradient @ basis
        )
    return build_model(weights)


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    """Collect a feature matrix of at most `limit` rows, with an intercept column appended."""
    sample_df = hash_sample(df, xxhash64("doc_id", "features"), limit).select(
        "features"
    )
    values = sample_df.toArrow()["features"].combine_chunks().flatten().to_numpy()
    features = values.reshape(-1, len(FEATURES))
    return np.column_stack([features, np.ones(len(features))])


def _compute_corpus_stats(
    unlabelled_df: DataFrame, model: QualityModel
) -> _CorpusStats:
    clipped_margin = greatest(least("margin", lit(_MAX_MARGIN)), lit(-_MAX_MARGIN))
    derivative = col("score") * (1 - col("score"))
    grad_sums = [
        F.sum(derivative * col("features")[index]) for index in range(len(FEATURES))
    ]
    bins = (
        unlabelled_df.select("features", model.margin("features").alias("margin"))
        .withColumn("score", _logistic(col("margin")))
        .groupBy(floor(clipped_margin / _BIN_WIDTH))
        .agg(count("*"), F.sum("score"), *grad_sums, F.sum(derivative))
    )
    bins = np.array(sorted(bins.collect()), float)
    means = bins[:, 2:].sum(axis=0) / bins[:, 1].sum()
    return _CorpusStats(bins[:, 0] * _BIN_WIDTH, bins[:, 1], means[0], means[1:])


def estimate_prior(
    positive_margins: np.ndarray, edges: np.ndarray, counts: np.ndarray
) -> float:
    """Estimate the class prior from the corpus margin histogram (lower bin `edges` and `counts`).

    The fraction of the corpus above any margin is at least the prior times the fraction of
    positives above it, with equality when no negatives score that high. The ratio is taken at the
    bin that minimises its upper confidence bound (best bin estimation, Garg et al., 2021).
    """
    unl_above = counts[::-1].cumsum()[::-1] / counts.sum()
    sorted_margins = np.sort(np.maximum(positive_margins, edges[0]))
    pos_above = np.maximum(
        1 - np.searchsorted(sorted_margins, edges) / len(sorted_margins), 1e-9
    )
    error_bound = math.sqrt(2 / len(sorted_margins)) + math.sqrt(2 / counts.sum())
    best_bin = np.argmin((unl_above + error_bound) / pos_above)
    return min(1.0, float(unl_above[best_bin] / pos_above[best_bin]))


def _weight_decay_gradient(weights: np.ndarray, num_examples: int) -> np.ndarray:
    return (_WEIGHT_DECAY + _DECAY_PER_EXAMPLE / num_examples) * np.append(
        weights[:-1], 0
    )


def _fit_logistic_regression(x_pos: np.ndarray, x_unl: np.ndarray) -> np.ndarray:
    """Fit a positive vs. unlabelled logistic regression, which ranks texts without a prior."""
    weights = np.zeros(x_pos.shape[1])
    optimiser = Adam({"weights": weights}, _LEARNING_RATE)
    for _ in range(_STEPS_PER_PHASE):
        pos_term = sigmoid(-(x_pos @ weights)) @ x_pos / len(x_pos)
        unl_term = sigmoid(x_unl @ weights) @ x_unl / len(x_unl)
        optimiser.step(
            {
                "weights": unl_term
                - pos_term
                + _weight_decay_gradient(weights, len(x_pos))
            }
        )
    return weights


def _sigmoid_loss_and_gradient(
    examples: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient, treating `examples` as negatives."""
    scores = sigmoid(examples @ weights)
    return scores.mean(), (scores * (1 - scores)) @ examples / len(examples)


def _minimise_risk(
    initial_weights: np.ndarray,
    x_pos: np.ndarray,
    x_unl: np.ndarray,
    prior: float,
    corpus_risk: float,
    corpus_grad: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative PU risk, given corpus statistics computed at `initial_weights`."""
    sample_risk, sample_grad = _sigmoid_loss_and_gradient(x_unl, initial_weights)
    risk_offset = corpus_risk - sample_risk
    grad_offset = corpus_grad - sample_grad
    weights = initial_weights.copy()
    optimiser = Adam({"weights": weights}, _LEARNING_RATE)
    for _ in range(_STEPS_PER_PHASE):
        pos_loss, pos_grad = _sigmoid_loss_and_gradient(x_pos, weights)
        unl_loss, unl_grad = _sigmoid_loss_and_gradient(x_unl, weights)
        neg_risk = (
            unl_loss
            + risk_offset
            + grad_offset @ (weights - initial_weights)
            - prior * pos_loss
        )
        grad = _weight_decay_gradient(weights, len(x_pos)) - prior * pos_grad
        if neg_risk > 0:
            grad += unl_grad + grad_offset - prior * pos_grad
        optimiser.step({"weights": grad})
    return weights


def _fit_to_corpus(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> tuple[QualityModel, DataFrame]:
    features_df = materialize(
        docs_df.select("doc_id", surface_features("text").alias("features"))
    )
    positive_df = materialize(
        features_df.join(labels_df.filter(col("label") == 1), "doc_id", "left_semi")
    )
    model = fit_quality_model(positive_df, features_df, max_examples=max_examples)
    release(positive_df)
    return model, features_df


def train_quality_model(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on `docs_df`, using only documents with `label` 1 in `labels_df` as positives."""
    model, features_df = _fit_to_corpus(docs_df, labels_df, max_examples)
    release(features_df)
    return model


def score_quality(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train as in `train_quality_model` and return `doc_id` and `score` for each document.

    The texts are scanned only once. A score depends only on the full `text`, so duplicates score
    the same, and null text is treated as empty. Duplicate rows and rows with null IDs are
    preserved. Null labels and extra columns are ignored. Empty input returns an empty DataFrame.
    """
    model, features_df = _fit_to_corpus(docs_df, labels_df, max_examples)
    return features_df.select("doc_id", model.score("features").alias("score"))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep documents whose `text` scores at least `threshold`, preserving all columns."""
    return docs_df.filter(model.score(surface_features("text")) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    docs_df = read_corpus(spark, data_dir, "documents")
    return QUALITY.report(
        score_quality(docs_df, QUALITY.training_labels(spark, data_dir))
    )
