"""A character-level CNN that classifies strings as secret or benign from their characters and context."""

import math
import string
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from changewatch.llm.textarrays import code_points
from changewatch.llm.training import Adam, sigmoid

# Input window layout, in characters: left context, a slice of the candidate value, and right context.
BEFORE_CHARS = 28
VALUE_CHARS = 44
AFTER_CHARS = 12

_WINDOW_CHARS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS
_KERNEL_WIDTH = 5
_EMBEDDING_SIZE = 12
_FILTERS = 32
_HIDDEN_UNITS = 32
_POSITIONS = _WINDOW_CHARS - _KERNEL_WIDTH + 1
_VALUE_ZONE = slice(
    BEFORE_CHARS - _KERNEL_WIDTH // 2, BEFORE_CHARS + VALUE_CHARS - _KERNEL_WIDTH // 2
)
_ZONES = (slice(0, _VALUE_ZONE.start), _VALUE_ZONE, slice(_VALUE_ZONE.stop, _POSITIONS))

_PADDING = "\0"
# ASCII characters use their code point as their id; all other characters map to the last id.
_VOCAB_SIZE = 128
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    "aeiouAEIOU",
)

_BATCH, _SCORING_BATCH = 64, 1024
_LEARNING_RATE = 0.005
_CALIBRATION_FOLDS = 4
_NEWTON_STEPS = 30
_SEED = 0


class Candidate(NamedTuple):
    """A potential secret, the kind of pattern that matched it, and its surrounding context."""

    kind: str
    before: str
    value: str
    after: str


class CharacterNetwork(NamedTuple):
    """Embedding, convolution, max pooling per zone and mean pooling over the value, and two dense layers."""

    embeddings: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "CharacterNetwork":
        """Initialise randomly, with similar embeddings per character class, as small datasets miss some characters."""

        def he_normal(fan_in: int, *output_shape: int) -> np.ndarray:
            return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, *output_shape))

        embeddings = rng.normal(0, 0.2, (_VOCAB_SIZE, _EMBEDDING_SIZE))
        for dim, characters in enumerate(_CHARACTER_CLASSES):
            embeddings[code_points(characters), dim] += 1
        conv_params = he_normal(_KERNEL_WIDTH * _EMBEDDING_SIZE, _FILTERS), np.zeros(
            _FILTERS
        )
        hidden_params = he_normal(
            (len(_ZONES) + 1) * _FILTERS, _HIDDEN_UNITS
        ), np.zeros(_HIDDEN_UNITS)
        return cls(
            *map(
                np.float32,
                (embeddings, *conv_params, *hidden_params, he_normal(_HIDDEN_UNITS)),
            )
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self._layers(windows)[-1] @ self.output_weights

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "CharacterNetwork":
        """Return the gradient of the mean cross-entropy for each parameter."""
        patches, feature_maps, pooled, hidden = self._layers(windows)
        grad_logits = (sigmoid(hidden @ self.output_weights) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output_weights) * (hidden > 0)
        *grad_maxima, grad_mean = np.split(
            (grad_hidden @ self.hidden_weights.T)[:, None], len(_ZONES) + 1, axis=2
        )

        grad_maps = np.zeros_like(feature_maps)
        for zone, grad_max in zip(_ZONES, grad_maxima, strict=True):
            np.put_along_axis(
                grad_maps[:, zone],
                feature_maps[:, zone].argmax(axis=1, keepdims=True),
                grad_max,
                axis=1,
            )
        grad_maps[:, _VALUE_ZONE] += grad_mean / VALUE_CHARS
        grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _FILTERS)

        grad_patches = (grad_maps @ self.kernels.T).reshape(
            len(windows), _POSITIONS, _KERNEL_WIDTH, _EMBEDDING_SIZE
        )
        grad_chars = np.zeros((*windows.shape, _EMBEDDING_SIZE), feature_maps.dtype)
        for shift in range(_KERNEL_WIDTH):
            grad_chars[:, shift : shift + _POSITIONS] += grad_patches[:, :, shift]
        grad_embeddings = [
            np.bincount(windows.ravel(), grad, _VOCAB_SIZE)
            for grad in grad_chars.reshape(-1, _EMBEDDING_SIZE).T
        ]
        return CharacterNetwork(
            np.stack(grad_embeddings, axis=1),
            patches.T @ grad_maps,
            grad_maps.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_logits @ hidden,
        )

    def _layers(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        char_ids = np.lib.stride_tricks.sliding_window_view(
            windows, _KERNEL_WIDTH, axis=1
        )
        patches = self.embeddings.take(char_ids, axis=0).reshape(-1, len(self.kernels))
        feature_maps = np.maximum(
            patches @ self.kernels + self.kernel_biases, 0
        ).reshape(len(windows), _POSITIONS, _FILTERS)
        pooled = np.hstack(
            [
                *(feature_maps[:, zone].max(axis=1) for zone in _ZONES),
                feature_maps[:, _VALUE_ZONE].mean(axis=1),
            ]
        )
        return (
            patches,
            feature_maps,
            pooled,
            np.maximum(pooled @ self.hidden_weights + self.hidden_biases, 0),
        )


@dataclass(frozen=True)
class SecretModel:
    """A network with its Platt scaling parameters and a probability threshold for each candidate kind."""

    network: CharacterNetwork
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        return sigmoid(
            self.slope * _candidate_logits(self.network, candidates) + self.intercept
        )

    def threshold(self, kind: str) -> float:
        return self.thresholds.get(kind, 0.5)


def train_secret_model(
    candidates: Sequence[Candidate],
    is_secret: np.ndarray,
    min_recall: float,
    epochs: int,
) -> SecretModel:
    """Train on three quarters of the findings and calibrate on the rest; equal values stay in the same split."""
    is_holdout = np.array(
        [
            zlib.crc32(candidate.value.encode()) % _CALIBRATION_FOLDS == 0
            for candidate in candidates
        ],
        bool,
    )
    if any(len(set(is_secret[split])) < 2 for split in (is_holdout, ~is_holdout)):
        raise ValueError(
            "too few findings: training and calibration each need secret and harmless ones"
        )

    rng = np.random.default_rng(_SEED)
    network = CharacterNetwork.random(rng)
    optimiser = Adam(network, _LEARNING_RATE)
    windows, candidate_idx = to_windows(candidates)
    for _ in range(epochs):
        for batch in _batches(
            rng.permutation(np.flatnonzero(~is_holdout[candidate_idx])), _BATCH
        ):
            optimiser.step(
                network.gradients(windows[batch], is_secret[candidate_idx[batch]])
            )

    holdout = [candidates[index] for index in np.flatnonzero(is_holdout)]
    labels = is_secret[is_holdout]
    logits = _candidate_logits(network, holdout)
    kinds = np.array([candidate.kind for candidate in holdout])
    slope, intercept = fit_platt_scaling(logits, labels)
    probabilities = sigmoid(slope * logits + intercept)
    thresholds = {
        str(kind): recall_threshold(probabilities[labels & (kinds == kind)], min_recall)
        for kind in set(kinds[labels])
    }
    return SecretModel(network, slope, intercept, thresholds)


def to_windows(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return windows of character ids that fully cover every candidate, and the candidate index of each window."""
    windows, candidate_idx = [], []
    for index, (_, before, value, after) in enumerate(candidates):
        before = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, _PADDING)
        after = after[:AFTER_CHARS].ljust(AFTER_CHARS, _PADDING)
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in (*range(0, last_start, VALUE_CHARS - _KERNEL_WIDTH), last_start):
            windows.append(
                before
                + value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, _PADDING)
                + after
            )
            candidate_idx.append(index)
    char_ids = np.minimum(code_points("".join(windows)), _VOCAB_SIZE - 1).astype(
        np.uint8
    )
    return char_ids.reshape(-1, _WINDOW_CHARS), np.array(candidate_idx, np.int64)


def fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps them finite for separable classes."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.stack([logits, np.ones_like(logits)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (inputs * (fitted * (1 - fitted))[:, None]) + np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (fitted - targets))
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(secret_probabilities: np.ndarray, min_recall: float) -> float:
    """Return a threshold of 0.5, lowered if necessary to reach ``min_recall`` on the given true secrets."""
    max_false_negatives = math.floor((1 - min_recall) * (len(secret_probabilities) - 1))
    return min(0.5, float(np.sort(secret_probabilities)[max_false_negatives]))


def _candidate_logits(
    network: CharacterNetwork, candidates: Sequence[Candidate]
) -> np.ndarray:
    """Return each candidate's maximum logit across its windows."""
    windows, candidate_idx = to_windows(candidates)
    logits = np.full(len(candidates), -np.inf)
    for batch in _batches(np.arange(len(windows)), _SCORING_BATCH):
        np.maximum.at(logits, candidate_idx[batch], network.logits(windows[batch]))
    return logits


def _batches(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))
