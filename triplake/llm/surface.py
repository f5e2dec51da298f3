"""Language-agnostic character, word and repetition features for text quality classification."""

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from triplake.functions.values import ColumnOrName
from triplake.llm.batches import apply_kernel, sanitize_text

_CHARACTER_CLASSES = (
    "small",
    "capital",
    "digit",
    "space",
    "line_break",
    "stop",
    "emphasis",
    "symbol",
)
_SMALL, _CAPITAL, _DIGIT, _SPACE, _LINE_BREAK, _STOP, _EMPHASIS, _SYMBOL = range(
    len(_CHARACTER_CLASSES)
)
_PUNCTUATION_CLASSES = (
    {"\n": _LINE_BREAK}
    | dict.fromkeys(".,;:。，", _STOP)
    | dict.fromkeys("!?", _EMPHASIS)
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "inner_capital",
    "short_word",
    "long_word",
    "commonest_word",
    "doubled_word",
    "repeated_word",
    "repeated_trigram",
    "repeated_line",
    "length",
)

# Smoothing terms added to the denominators to avoid extreme ratios for very short texts.
_CHARACTER_SMOOTHING = 20
_WORD_SMOOTHING = 3


def surface_features(text: ColumnOrName) -> Column:
    """Compute `FEATURES` over the full text: mostly ratios in [0, 1], all 0 if null or empty."""
    return apply_kernel(sanitize_text(text), lambda: _compute_features, "array<float>")


def _compute_features(texts: pa.Array) -> pa.Array:
    texts = texts.to_pylist()
    features = np.hstack([_character_ratios(texts), list(map(_word_features, texts))])
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, features.astype(np.float32).reshape(-1))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    return _PUNCTUATION_CLASSES.get(
        character, _SPACE if character.isspace() else _SYMBOL
    )


def _character_ratios(texts: list[str]) -> np.ndarray:
    """Compute character class ratios. Uppercase directly after a letter is a separate class."""
    lengths = np.array([len(text) for text in texts])
    # Prefix each text with a space as a separator, which is subtracted from the counts below.
    code_points = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = [
        _classify_character(chr(cp)) for cp in unique_code_points
    ]
    classes = class_lookup[code_points]
    num_classes = len(_CHARACTER_CLASSES) + 1
    classes[1:][(classes[1:] == _CAPITAL) & (classes[:-1] <= _CAPITAL)] = len(
        _CHARACTER_CLASSES
    )
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, lengths + 1) + classes
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    counts[:, _SPACE] -= 1
    return counts / (lengths[:, None] + _CHARACTER_SMOOTHING)


def _count_duplicates(items: Iterable, num_items: int) -> int:
    return max(num_items, 0) - len(set(items))


def _word_features(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    length_counts = Counter(map(len, words))
    word_counts = Counter(words)
    counts = (
        length_counts[2] + length_counts[3],
        sum(count for length, count in length_counts.items() if length > 20),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(word_counts),
        _count_duplicates(zip(words, words[1:], words[2:]), len(words) - 2),
    )
    return [
        *(count / (len(words) + _WORD_SMOOTHING) for count in counts),
        _count_duplicates(lines, len(lines)) / (len(lines) + 1),
        math.log1p(len(words)) / 10,
    ]
