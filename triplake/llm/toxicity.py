"""Toxicity scoring with a bidirectional recurrent network over sliding windows of a text.

Each word is represented by a word embedding and by the sum of its character n-gram embeddings,
which also covers inflected and misspelt forms. A text scores at least as high as its top window,
so one insult is not diluted by a long document. The next two highest non-overlapping windows add
to that score, which separates one ambiguous word from repeated toxicity. Training needs only
document-level labels: each epoch selects those three windows per example and trains on them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from triplake.functions.values import ColumnOrName
from triplake.llm.batches import apply_kernel, sanitize_text
from triplake.llm.learning import Adam, Parameters, sigmoid
from triplake.llm.lexicon import (
    Uses,
    Vocabulary,
    Windows,
    TokenizedTexts,
    build_vocabularies,
)
from triplake.llm.recurrent import ForwardPass, init_parameters
from triplake.llm.samples import hash_sample
from triplake.llm.tables import LabelTask, read_corpus
from triplake.workspace import materialize, materialize_with_metrics, release

TOXICITY = LabelTask("toxic", folds=4, held_out_fold=2, threshold=0.3)

_PASSAGES = 3
_WINDOWS_PER_PASS = 1024
_BATCH_SIZE = 128
_STANDALONE_FRACTION = 0.15


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network, the training sample and the optimizer.

    For each label, at most `max_examples` whole texts are collected, totalling at most
    `max_bytes`. `label_noise` is the assumed fraction of incorrect labels.
    """

    max_examples: int = 3000
    max_bytes: int = 7_000_000
    window: int = 24
    stride: int = 16
    embedding: int = 8
    hidden: int = 8
    common_entries: int = 1024
    telling_entries: int = 4096
    epochs: int = 5
    steps_per_epoch: int = 60
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    label_noise: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The network's `parameters`, which include an embedding table for each of `vocabularies`."""

    vocabularies: dict[str, Vocabulary]
    parameters: Parameters
    window: int
    stride: int

    def score_texts(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        encoded = _EncodedTexts(self, texts)
        logits = encoded.logits()
        windows, exists = encoded.passages(logits)
        top_logits = logits[windows].astype(np.float64)
        return pa.array(
            sigmoid(top_logits[0] + (exists * self.excess(top_logits))[1:].sum(axis=0))
        )

    def excess(self, logits: np.ndarray) -> np.ndarray:
        """Return each logit's margin over the logit of an empty window, clipped at zero."""
        return np.maximum(logits - self.parameters["output_bias"], 0)


class _EncodedTexts:
    """A batch of texts encoded as model input: windows and per-word vocabulary entries."""

    def __init__(self, model: ToxicityModel, texts: pa.Array):
        self.model = model
        self.words = TokenizedTexts(texts)
        self.windows: Windows = self.words.windows(model.window, model.stride)
        self.entries = {
            name: vocab.find(self.words) for name, vocab in model.vocabularies.items()
        }
        # Padding uses an extra word id that has no vocabulary entries.
        self._sequence = np.append(self.words.sequence, self.words.distinct)

    @property
    def word_evidence(self) -> np.ndarray:
        """The maximum evidence over the vocabulary entries of each distinct word."""
        evidence = np.zeros(self.words.distinct + 1, np.float32)
        for name, uses in self.entries.items():
            np.maximum.at(
                evidence, uses.words, self.model.vocabularies[name].evidence[uses.rows]
            )
        return evidence

    def words_in(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids and non-padding mask of the given windows, shaped (step, window)."""
        positions = (
            self.windows.starts[window_ids] + np.arange(self.model.window)[:, None]
        )
        mask = positions < self.windows.ends[window_ids]
        return self._sequence[np.where(mask, positions, -1)], mask

    def entries_of(self, word_ids: np.ndarray) -> dict[str, Uses]:
        """Return the vocabulary entries of the distinct `word_ids`, reindexed in that order."""
        new_ids = np.full(self.words.distinct + 1, -1)
        new_ids[word_ids] = np.arange(len(word_ids))
        return {name: uses.renumbered(new_ids) for name, uses in self.entries.items()}

    def embed(self, entries: dict[str, Uses], num_words: int) -> np.ndarray:
        """Return one row per word, concatenating its weighted embedding sum per vocabulary."""
        tables = self.model.parameters
        return np.hstack(
            [
                _sum_by_group(
                    uses.words, uses.shares * tables[name][uses.rows], num_words
                )
                for name, uses in entries.items()
            ]
        )

    def logits(self) -> np.ndarray:
        """Compute the network's logit for every window."""
        vectors = self.embed(self.entries, self.words.distinct + 1)
        logits = []
        for start in range(0, len(self.windows.starts), _WINDOWS_PER_PASS):
            word_ids, mask = self.words_in(slice(start, start + _WINDOWS_PER_PASS))
            inputs = vectors.take(word_ids, axis=0).mT
            logits.append(ForwardPass(self.model.parameters, inputs, mask).logits)
        return np.concatenate(logits)

    def greatest(self, word_values: np.ndarray) -> np.ndarray:
        """Max-pool `word_values` over the words of each window."""
        bounds = np.column_stack([self.windows.starts, self.windows.ends]).reshape(-1)
        return np.maximum.reduceat(word_values[self._sequence], bounds)[::2]

    def passages(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top non-overlapping windows and whether each exists, shaped (rank, text)."""
        starts = self.windows.starts
        selected = []
        exists = []
        eligible = np.ones(len(starts), bool)
        for _ in range(_PASSAGES):
            top_ids = self._worst(np.where(eligible, scores, -np.inf))
            selected.append(top_ids)
            exists.append(eligible[top_ids])
            eligible &= (
                np.abs(starts - starts[top_ids][self.windows.texts])
                >= self.model.window
            )
        return np.stack(selected), np.stack(exists)

    def _worst(self, scores: np.ndarray) -> np.ndarray:
        order = np.lexsort((-scores, self.windows.texts))
        return order[np.flatnonzero(np.diff(self.windows.texts, prepend=-1))]


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = [np.bincount(group_ids, column, num_groups) for column in rows.T]
    return np.stack(sums, axis=1).astype(rows.dtype)


def train_network(
    texts: pa.Array,
    labels: np.ndarray,
    weights: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to `texts` with 0/1 `labels` and sample `weights`.

    Near-duplicates count once, or every word of a frequently copied toxic text would look toxic.
    """
    rng = np.random.default_rng(config.seed)
    keep_mask = TokenizedTexts(texts).originals(labels)
    texts = texts.filter(pa.array(keep_mask))
    labels = labels[keep_mask]
    weights = weights[keep_mask]
    vocabularies = build_vocabularies(
        texts, labels, config.common_entries, config.telling_entries
    )
    parameters = init_parameters(2 * config.embedding, config.hidden, rng)
    parameters["output_bias"] += np.log(
        (weights @ labels + 0.1) / (weights @ (1 - labels) + 1)
    )
    for name, vocab in vocabularies.items():
        # Initialize discriminative entries similarly so that training generalizes to rare ones.
        noise = rng.normal(0, 0.1, (len(vocab.codes), config.embedding))
        parameters[name] = (vocab.evidence[:, None] ** 2 * (0.3 + noise)).astype(
            np.float32
        )
    model = ToxicityModel(vocabularies, parameters, config.window, config.stride)
    if not len(texts):
        return model

    encoded = _EncodedTexts(model, texts)
    optimizer = Adam(parameters, config.learning_rate)
    evidence = encoded.word_evidence
    for epoch in range(config.epochs):
        scores = encoded.logits() if epoch else encoded.greatest(evidence)
        windows, exists = encoded.passages(scores)
        optimizer.rate = config.learning_rate * (1 - epoch / config.epochs)
        for _ in range(config.steps_per_epoch):
            batch = rng.integers(len(texts), size=_BATCH_SIZE)
            batch_weights = weights[batch] / weights[batch].sum()
            noise = config.label_noise
            word_ids, mask = encoded.words_in(windows[:, batch].reshape(-1))
            # Randomly drop the secondary windows so that one strong signal is enough on its own.
            keep_secondary = exists[1:, batch] & (
                rng.random(len(batch)) > _STANDALONE_FRACTION
            )
            mask[:, len(batch) :] &= keep_secondary.reshape(-1)
            # Variable-rate dropout of neutral words keeps unfamiliar text from scoring as toxic.
            dropped = rng.random(word_ids.shape) < rng.uniform(
                -1, 1.5, word_ids.shape[1]
            )
            word_ids[dropped & (evidence[word_ids] == 0)] = encoded.words.distinct
            grads = _compute_gradients(
                encoded, word_ids, mask, labels[batch], batch_weights, noise
            )
            # Plain SGD updates an embedding in proportion to the number of examples that use it.
            for name in vocabularies:
                parameters[name] -= config.embedding_rate * grads.pop(name)
            optimizer.step(grads)
    return model


def _compute_gradients(
    encoded: _EncodedTexts,
    word_ids: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    noise: float,
) -> Parameters:
    """Compute log-loss gradients, assuming that a fraction `noise` of the labels is flipped.

    Examples whose label strongly contradicts the prediction then contribute almost no gradient.
    """
    unique, inverse = np.unique_inverse(word_ids)
    entries = encoded.entries_of(unique)
    inputs = encoded.embed(entries, len(unique))[inverse].mT
    forward = ForwardPass(encoded.model.parameters, inputs, mask, training=True)

    logits = forward.logits.reshape(_PASSAGES, -1)
    excess = encoded.model.excess(logits[1:])
    p_label = sigmoid((2 * labels - 1) * (logits[0] + excess.sum(axis=0)))
    slope = (
        (1 - 2 * noise)
        * p_label
        * (1 - p_label)
        / (noise + (1 - 2 * noise) * p_label + 1e-12)
    )
    d_top_logits = ((1 - 2 * labels) * weights * slope).astype(inputs.dtype)
    grads, d_inputs = forward.backward(
        np.append(d_top_logits, d_top_logits * (excess > 0))
    )
    grads["output_bias"] = d_top_logits.sum(keepdims=True)
    d_words = _sum_by_group(
        inverse.reshape(-1), d_inputs.mT.reshape(inverse.size, -1), len(unique)
    )
    for (name, uses), d_vectors in zip(
        entries.items(), np.hsplit(d_words, len(entries))
    ):
        vocab_size = len(encoded.model.parameters[name])
        grads[name] = _sum_by_group(
            uses.rows, uses.shares * d_vectors[uses.words], vocab_size
        )
    return grads


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded, hash-based sample of the `docs` whose `label` is 0 or 1.

    Other labels, null ids and extra columns are ignored. Duplicate ids use the maximum label and
    text. Without toxic examples, the model classifies nothing as toxic.
    """
    labeled = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    labeled = labeled.agg(F.max("label").cast("int").alias("label")).join(
        docs, "doc_id", "left_semi"
    )
    labeled, metrics = materialize_with_metrics(
        labeled.withColumn("draw", xxhash64("doc_id")),
        clean=count_if(col("label") == 0),
        toxic=count_if(col("label") == 1),
    )
    class_counts = [metrics["clean"], metrics["toxic"]]
    clean, toxic = (
        hash_sample(
            labeled.filter(f"label = {label}"), col("draw"), config.max_examples, count
        )
        for label, count in enumerate(class_counts)
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    candidates = texts.join(broadcast(clean.unionByName(toxic)), "doc_id")
    candidates = materialize(
        candidates.groupBy("draw", "label").agg(F.max("text").alias("text"))
    )

    remaining_bytes = [config.max_bytes] * 2
    selected = []
    sizes = candidates.select("draw", "label", octet_length("text"))
    for id_hash, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append(id_hash)
    selected = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected, pa.int64())})
    )
    sample = candidates.join(broadcast(selected), "draw").toArrow().sort_by("draw")
    release(labeled, candidates)

    sample_labels = sample["label"].to_numpy()
    weights = (
        np.array(class_counts)[sample_labels]
        / np.bincount(sample_labels)[sample_labels]
    )
    return train_network(
        sample["text"].combine_chunks(), sample_labels, weights, config
    )


def toxicity_score(text: ColumnOrName, model: ToxicityModel) -> Column:
    """Return a score from 0 to 1 for a whole text of any length. Null is scored as empty.

    An empty text scores the same as a text of out-of-vocabulary words. The score depends only on
    the text, so duplicates each get the same score and other columns have no effect. An empty
    DataFrame gives an empty result.
    """
    return apply_kernel(sanitize_text(text), lambda: model.score_texts, "double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the `docs` whose `text` has a `toxicity_score` below `threshold`, with all columns."""
    return docs.filter(toxicity_score("text", model) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(
        docs.select("doc_id", toxicity_score("text", model).alias("score"))
    )
