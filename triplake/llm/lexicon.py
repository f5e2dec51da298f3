"""Tokenize texts into word windows and build word and character n-gram vocabularies."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplake.llm.batches import lengths_to_offsets, iter_slices, expand_run_indices

# Shorter n-grams of a toxic word, such as its suffix, match too many benign words.
_GRAM_LENGTH = 5
_MAX_STEM_LENGTH = 10
_WORDS_PER_PART = 8192
# A term's hash code is truncated so that it packs into 64 bits with a flag and a posting: the index
# of a text and the number of additional word forms in that text that contain the term.
_TEXT_BITS, _FORM_BITS = 20, 3
_POSTING_BITS = _TEXT_BITS + _FORM_BITS
_SPARE_BITS = _POSTING_BITS + 1
_TEXT_MASK = (1 << _TEXT_BITS) - 1
_FORM_MASK = (1 << _FORM_BITS) - 1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Evidence ranges from 0 (uninformative term) to 1 (term occurs only with label 1).
_MIN_EVIDENCE = 0.4
# A feature is high-confidence if label noise can explain its ratio of negative to positive texts.
_CONFIDENT_ODDS = 0.03
_TEXTS_PER_COMMON_ENTRY = 200
# Language and topic make a term more likely to recur in another word of the same text. These are
# the multiplier and the floor for that probability.
_BURSTINESS, _LEAST_REPEAT_CHANCE = 10, 0.05


class Windows(NamedTuple):
    """Text index of each window and its word range in `TokenizedTexts.sequence`."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordCharacters:
    """Character-level representation of words, each padded with a space on both sides."""

    def __init__(self, words: pa.Array):
        padded = "".join([f" {word} " for word in words.to_pylist()])
        self._points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = pc.utf8_length(words).to_numpy() + 2
        self._owners, self._places = expand_run_indices(lengths)
        self._left = lengths[self._owners] - self._places - 1
        # Hash the word prefix that ends at each character.
        char_hashes = _mix_hash(self._points | self._places.astype(np.uint64) << 21)
        totals = char_hashes.cumsum()
        self._beginnings = (
            totals - (totals - char_hashes)[self._places == 0][self._owners]
        )

    def wholes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and hash code of each whole word."""
        return (
            self._owners[self._left == 0],
            self._beginnings[self._left == 0] >> _SPARE_BITS,
        )

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash code of each n-gram and candidate stem, in word order."""
        ngrams = self._points
        for offset in range(1, _GRAM_LENGTH):
            ngrams = _mix_hash(ngrams) + np.roll(self._points, -offset)
        is_ngram = self._left >= _GRAM_LENGTH - 1
        is_stem = (
            (self._left > 1) & (self._places >= 3) & (self._places <= _MAX_STEM_LENGTH)
        )
        indices = np.flatnonzero(np.column_stack([is_ngram, is_stem]))
        codes = np.column_stack([ngrams, self._beginnings]).reshape(-1)[indices]
        return self._owners[indices // 2], _mix_hash(codes) >> _SPARE_BITS


EntryExtractor = Callable[[WordCharacters], tuple[np.ndarray, np.ndarray]]


class TokenizedTexts:
    """Texts split on whitespace into lowercase words, with surrounding punctuation stripped."""

    def __init__(self, texts: pa.Array):
        split = pc.utf8_split_whitespace(texts)
        raw_tokens = split.flatten()
        is_word = pc.greater(pc.binary_length(raw_tokens), 0)
        self.offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            split.offsets.to_numpy()
        ]
        encoded = raw_tokens.dictionary_encode().filter(is_word)
        normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
        normalized = normalized.dictionary_encode()
        self.sequence = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
        self.distinct = len(normalized.dictionary)
        self._spelled = normalized.dictionary

    def entries(
        self, extractor: EntryExtractor
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run `extractor` on the distinct words, yielding word ids and codes in ordered batches."""
        for start in range(0, max(self.distinct, 1), _WORDS_PER_PART):
            ids, codes = extractor(
                WordCharacters(self._spelled[start : start + _WORDS_PER_PART])
            )
            yield ids + start, codes

    def windows(self, width: int, stride: int) -> Windows:
        """Cover each text with windows of `width` words, `stride` apart. An empty text gets one."""
        counts = np.maximum(-((width - np.diff(self.offsets)) // stride), 0) + 1
        text_ids, window_indices = expand_run_indices(counts)
        starts = self.offsets[text_ids] + window_indices * stride
        return Windows(
            text_ids, starts, np.minimum(starts + width, self.offsets[text_ids + 1])
        )

    def originals(self, labels: np.ndarray) -> np.ndarray:
        """Return a mask of the first text in each group of same-label MinHash near duplicates."""
        shingles = np.append(self.sequence, 0).astype(np.uint64)
        for _ in range(4):
            shingles = _mix_hash(shingles) + np.roll(shingles, 1)
        is_first = np.ones(len(labels), bool)
        for band in range(4):
            signature = labels.astype(np.uint64)
            for seed in (2 * band, 2 * band + 1):
                signature += np.minimum.reduceat(
                    _mix_hash(shingles + seed), self.offsets[:-1]
                )
            unique = np.unique_all(signature)
            is_first &= unique.indices[unique.inverse_indices] == np.arange(len(labels))
        return is_first


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _ODD_MULTIPLIER
    return (values ^ values >> 32) * _ODD_MULTIPLIER


class Uses(NamedTuple):
    """Sparse mapping from distinct `words` to the vocabulary `rows` of their terms.

    `shares` splits a word's weight equally among its discriminative terms, so a long toxic word
    does not outweigh a short one just because it has more n-grams.
    """

    words: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    def renumbered(self, new_ids: np.ndarray) -> "Uses":
        """Remap word ids through `new_ids`, dropping words whose new id is negative."""
        is_valid = new_ids[self.words] >= 0
        return Uses(
            new_ids[self.words[is_valid]], self.rows[is_valid], self.shares[is_valid]
        )


@dataclass(frozen=True)
class Vocabulary:
    """Hash `codes` of the terms that have an embedding, and each term's `evidence` for label 1."""

    entries: EntryExtractor
    codes: np.ndarray
    evidence: np.ndarray

    def find(self, words: TokenizedTexts) -> Uses:
        """Look up the vocabulary terms in each distinct word."""
        pairs = []
        for word_ids, codes in words.entries(self.entries):
            indices = (
                pc.index_in(pa.array(codes), pa.array(self.codes))
                .fill_null(-1)
                .to_numpy()
            )
            pairs.append((word_ids[indices >= 0], indices[indices >= 0]))
        word_ids, rows = np.hstack(pairs)
        discriminative_counts = np.bincount(word_ids, self.evidence[rows] > 0).astype(
            np.float32
        )
        return Uses(
            word_ids, rows, 1 / np.maximum(discriminative_counts, 1)[word_ids, None]
        )


def build_vocabularies(
    texts: pa.Array, labels: np.ndarray, max_common: int, top_k: int
) -> dict[str, Vocabulary]:
    """Build word and character vocabularies of frequent terms and up to `top_k` predicting label 1.

    Other terms are too rare to learn from these examples and would only let a network overfit.
    For the same reason, `max_common` is lowered for small datasets.
    """
    max_common = min(max_common, len(texts) // _TEXTS_PER_COMMON_ENTRY)
    return {
        "words": _build_vocabulary(
            WordCharacters.wholes, texts, labels, max_common, top_k
        ),
        "characters": _build_vocabulary(
            WordCharacters.grams, texts, labels, max_common, top_k
        ),
    }


def _build_vocabulary(
    extractor: EntryExtractor,
    texts: pa.Array,
    labels: np.ndarray,
    max_common: int,
    top_k: int,
) -> Vocabulary:
    pos_texts, neg_texts = (texts.filter(pa.array(labels == label)) for label in (1, 0))
    postings = np.concatenate(
        [np.zeros(0, np.uint64), *_iter_feature_text_pairs(pos_texts, extractor)]
    )
    postings.sort()
    text_ids = postings.astype(np.int32) >> _FORM_BITS & _TEXT_MASK
    extra_forms = postings.astype(np.uint8) & _FORM_MASK
    features, pos_counts = np.unique_counts(postings >> _POSTING_BITS)
    sizes = np.maximum(np.bincount(text_ids, minlength=len(pos_texts)), 1)

    neg_counts, neg_size = np.zeros(len(features)), 1
    for postings in _iter_feature_text_pairs(neg_texts, extractor):
        observed = postings >> _POSTING_BITS
        neg_counts += np.searchsorted(observed, features, "right") - np.searchsorted(
            observed, features
        )
        neg_size += len(observed)

    base_rate = len(pos_texts) / (len(texts) + 1)
    evidence = (pos_counts / (pos_counts + neg_counts + 0.5) - base_rate) / (
        1 - base_rate
    )
    is_stem = (features & 1).astype(np.int8)
    is_candidate = (evidence > _MIN_EVIDENCE) & (pos_counts + is_stem > 2)
    candidates = np.flatnonzero(is_candidate)
    posting_mask = np.repeat(is_candidate, pos_counts)
    term_ids = np.repeat(np.arange(len(candidates)), pos_counts[candidates])
    text_ids = text_ids[posting_mask]
    # A stem feature sorts immediately after the plain feature for the same term.
    background_rate = (neg_counts[candidates - is_stem[candidates]] + 1) / neg_size
    surprisal = _word_form_surprisal(
        extra_forms[posting_mask], background_rate[term_ids] * sizes[text_ids]
    )
    # Correct for multiple comparisons: with this many features, chance reaches about this score.
    min_score = np.log1p(np.count_nonzero(pos_counts + neg_counts > 2))

    # Select high-confidence features up front. The rest must cover texts that better terms missed.
    selected = {}
    uncovered = np.ones(len(pos_texts), bool)
    while len(term_ids) and len(selected) < top_k:
        scores = np.bincount(
            term_ids, surprisal, len(candidates)
        ) + _log_likelihood_ratio(
            term_ids,
            sizes[text_ids],
            sizes[uncovered],
            neg_counts[candidates],
            neg_size,
        )
        if scores.max() < min_score:
            break
        if not selected:
            confident = np.flatnonzero(
                (scores >= min_score)
                & (neg_counts <= _CONFIDENT_ODDS * pos_counts)[candidates]
            )
            selected = dict.fromkeys(
                candidates[confident[np.argsort(-scores[confident])][: top_k // 2]]
            )
        selected[candidates[scores.argmax()]] = None
        uncovered[text_ids[term_ids == scores.argmax()]] = False
        active = uncovered[text_ids]
        term_ids = term_ids[active]
        text_ids = text_ids[active]
        surprisal = surprisal[active]

    is_discriminative = np.isin(np.arange(len(features)), list(selected))
    most_common = np.argsort(-pos_counts - neg_counts, kind="stable")[:max_common]
    vocab_indices = np.union1d(np.flatnonzero(is_discriminative), most_common)
    codes, term_ids = np.unique_inverse(features[vocab_indices] >> 1)
    max_evidence = np.zeros(len(codes))
    np.maximum.at(max_evidence, term_ids, (evidence * is_discriminative)[vocab_indices])
    return Vocabulary(extractor, codes, max_evidence)


def _log_likelihood_ratio(
    term_ids: np.ndarray,
    text_sizes: np.ndarray,
    pos_sizes: np.ndarray,
    neg_counts: np.ndarray,
    neg_size: int,
) -> np.ndarray:
    """Return each term's log-likelihood ratio for positive texts, controlling for text length.

    `term_ids` and `text_sizes` list the occurrences in positive texts. Sizes are term counts.
    """
    pos_counts = np.bincount(term_ids, minlength=len(neg_counts))
    counts = np.maximum(pos_counts + neg_counts, 1)
    total_size = pos_sizes.sum() + neg_size
    length_correction = np.bincount(
        term_ids, np.log(total_size / len(pos_sizes) / text_sizes), len(neg_counts)
    )
    return (
        length_correction
        + pos_counts * np.log(np.maximum(pos_counts, 1) / counts)
        + neg_counts
        * np.log(np.maximum(neg_counts, 1) / counts * total_size / neg_size)
    )


def _word_form_surprisal(
    extra_forms: np.ndarray, expected_counts: np.ndarray
) -> np.ndarray:
    """Return the surprisal of a term recurring in `extra_forms` other words of the same text.

    This lets just two texts establish a stem, which may be all a low-resource language has.
    """
    repeat_probability = np.minimum(
        _BURSTINESS * expected_counts + _LEAST_REPEAT_CHANCE, 1
    )
    return -np.log(repeat_probability) * extra_forms


def _iter_feature_text_pairs(
    texts: pa.Array, extractor: EntryExtractor
) -> Iterator[np.ndarray]:
    """Yield sorted batches of (feature, text) pairs, each packed into one integer.

    A feature is a hash code plus a flag bit. A term that occurs in several distinct words of a text
    gets a second, flagged feature, since that indicates a stem far better than a single word does.
    """
    text_offset = 0
    for batch in iter_slices(texts, 1 << 19):
        words = TokenizedTexts(batch)
        code_word_ids, codes = map(np.concatenate, zip(*words.entries(extractor)))
        token_text_ids = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
        text_word_pairs = np.unique_counts(
            token_text_ids * words.distinct + words.sequence
        ).values
        text_ids, word_ids = np.divmod(text_word_pairs, max(words.distinct, 1))
        term_counts = np.bincount(code_word_ids, minlength=words.distinct)
        pair_ids, positions = expand_run_indices(term_counts[word_ids])
        postings = (
            codes[lengths_to_offsets(term_counts)[word_ids][pair_ids] + positions]
            << _SPARE_BITS
        )
        postings, form_counts = np.unique_counts(
            postings
            | (text_offset + text_ids[pair_ids]).astype(np.uint64) << _FORM_BITS
        )
        postings |= np.minimum(form_counts - 1, _FORM_MASK).astype(np.uint64)
        yield np.sort(
            np.append(postings, postings[form_counts > 1] | 1 << _POSTING_BITS)
        )
        text_offset += len(batch)
