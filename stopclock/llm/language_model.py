"""Character n-gram features, linear SVM training, and two-stage language prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np

NUM_FEATURES = 1 << 15

Profile = tuple[np.ndarray, np.ndarray]
ClassSplit = tuple[tuple[str, ...], tuple[str, ...]]

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_NGRAM_BYTE_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_BYTES_PER_CHUNK = 1 << 16
_PENALTY = 10.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 100
# Sigmoid slope for converting margins to confidence scores: a margin of 1 maps to 0.98.
_STEEPNESS = 4.0


def _hash_ngrams(windows: np.ndarray) -> np.ndarray:
    ngrams = windows.astype(np.uint32) & _NGRAM_BYTE_MASKS
    ngrams *= np.uint32(0x9E3779B1)
    ngrams >>= 33 - NUM_FEATURES.bit_length()
    return ngrams.ravel()


_BLANK_NGRAM_INDICES = _hash_ngrams(np.frombuffer(b"    ", "<u4"))


def profile(text: str) -> Profile:
    """Hash the text's 1- to 4-byte n-grams into a sparse vector: (indices, square roots of relative frequencies)."""
    data = f" {text.lower()}    ".encode().translate(_ASCII_NON_LETTERS_TO_SPACE)
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    chunks = (
        windows[start : start + _BYTES_PER_CHUNK]
        for start in range(0, len(windows), _BYTES_PER_CHUNK)
    )
    counts = reduce(
        np.add,
        (np.bincount(_hash_ngrams(chunk), minlength=NUM_FEATURES) for chunk in chunks),
    )
    counts[_BLANK_NGRAM_INDICES] = 0
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / max(nonzero_counts.sum(), 1))


def fit_linear_svm(profiles: Sequence[Profile], labels: Sequence[int]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and balanced class weights, and return its weight vector.

    Uses dual coordinate descent (Hsieh et al., 2008). There is no intercept, so that a text
    with no known n-grams lies on the decision boundary.
    """
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    regularization = {
        label: labels.count(label) / (len(labels) * _PENALTY) for label in (-1, 1)
    }
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            (indices, values), label = profiles[i], labels[i]
            gradient = (
                label * float(weights[indices] @ values)
                - 1
                + regularization[label] * duals[i]
            )
            if step := max(-gradient / (1 + regularization[label]), -duals[i]):
                duals[i] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def build_class_splits(families: Sequence[Sequence[str]]) -> list[ClassSplit]:
    """Return each classifier's (positive, negative) languages: one-vs-rest by family, then one-vs-one within each."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        (tuple(family), tuple(other for other in languages if other not in family))
        for family in families
    ]
    return one_vs_rest + [
        ((first,), (second,))
        for family in families
        for first, second in combinations(family, 2)
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one ``weights`` column per classifier in ``build_class_splits`` order."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score: the family confidence times its lowest one-vs-one confidence."""
        margins = np.zeros((len(texts), self.weights.shape[1]))
        for row, (indices, values) in enumerate(map(profile, texts)):
            margins[row] = values @ self.weights.take(indices, axis=0)
        family_margins = margins[:, : len(self.families)]
        odds = np.exp(
            _STEEPNESS
            / 2
            * (family_margins - family_margins.max(axis=1, keepdims=True))
        )
        languages = np.empty(len(texts), object)
        scores = 1 / odds.sum(axis=1)
        best_family = family_margins.argmax(axis=1)
        pair_offset = len(self.families)
        for family_index, family in enumerate(self.families):
            rows, (left, right) = np.flatnonzero(
                best_family == family_index
            ), np.triu_indices(len(family), 1)
            pair_margins = np.full((len(rows), len(family), len(family)), np.inf)
            pair_margins[:, left, right] = margins[
                rows, pair_offset : pair_offset + len(left)
            ]
            pair_margins[:, right, left] = -pair_margins[:, left, right]
            min_confidence = (
                1 + np.tanh(_STEEPNESS / 2 * pair_margins.min(axis=2))
            ) / 2
            # Pick the language with the most one-vs-one votes; break ties by the highest minimum confidence.
            best_language = ((pair_margins > 0).sum(axis=2) + min_confidence).argmax(
                axis=1
            )
            languages[rows] = np.array(family, object)[best_language]
            scores[rows] *= min_confidence[np.arange(len(rows)), best_language]
            pair_offset += len(left)
        return languages, scores
