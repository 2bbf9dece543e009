"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

A word's vector is the sum of the embeddings of the word and its character n-grams, so an unseen misspelling shares
most of its vector with the original word. A text is represented by the average of its word vectors and scored by a
linear softmax layer, which is trained jointly with the embeddings. A long text is split into passages and gets the
maximum passage score, so that surrounding non-toxic content cannot dilute a toxic passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.llm.corpus import join_by_id, sample_texts
from changewatch.llm.textarrays import (
    WordBag,
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    expand_ranges,
)
from changewatch.llm.training import sigmoid, softmax

_WORD_CATEGORIES = "LMN"
_NGRAM_ORDERS = (3, 4, 5)
# Number of zero vectors added to every average to limit the influence of a single word in a very short text.
_SMOOTHING_WORDS = 50
# Cap on a word's weight in an average, so that repetition alone cannot let a weak match dominate the score.
_MAX_WORD_SHARE = 0.02
_PASSAGE_WORDS = 250

_MIN_SCALE = 3e-4
_WEIGHT_DECAY = 0.1
_INITIAL_STEP_SIZE = 0.05
_STEP_GROWTH = 1.05
_MOMENTUM = 0.9
_SEED = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model parameters. ``embeddings[i]`` is the vector of ``subwords[i]``; other subwords map to zero."""

    subwords: pd.Index
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, taken as the maximum over its passages."""
        words = WordBag(texts, _WORD_CATEGORIES)
        subwords, word_idx = _hash_subwords(words, np.arange(len(words.hashes)))
        subword_ids = self.subwords.get_indexer(subwords)
        vectors = np.zeros((len(words.hashes), len(self.weights)), order="F")
        np.add.at(
            vectors,
            word_idx[subword_ids >= 0],
            self.embeddings[subword_ids[subword_ids >= 0]],
        )

        passage_idx, offsets = _split_passages(words)
        sizes = np.bincount(passage_idx, minlength=offsets[-1])
        has_vector = vectors.any(axis=1)[words.word_of]
        passage, word, weight = _word_weights(
            passage_idx[has_vector], words.word_of[has_vector], sizes
        )
        averages = np.stack(
            [
                np.bincount(passage, weight * column[word], len(sizes))
                for column in vectors.T
            ],
            axis=1,
        )
        return pa.array(
            np.maximum.reduceat(
                softmax(averages @ self.weights + self.biases)[:, 1], offsets[:-1]
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_sample_bytes: int = 8 << 20,
    dimensions: int = 8,
    sparsity: float = 0.02,
    steps: int = 80,
) -> ToxicityModel:
    """Train on ``labels`` of ``(doc_id, toxic)``, sampling about ``max_sample_bytes`` of full texts per class.

    Classes are weighted equally. ``sparsity`` penalizes the L2 norm of each embedding (group lasso). It zeroes out
    all but the discriminative subwords, which avoids overfitting to rare words in toxic texts.
    Null texts and labels other than 0 and 1 are ignored. With only one class the model always predicts that class,
    and with no examples it always predicts non-toxic.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").alias("label")
    )
    examples = join_by_id(docs.select("doc_id", "text"), valid_labels)
    sample = (
        sample_texts(examples, max_sample_bytes)
        .toArrow()
        .sort_by([("text", "ascending"), ("label", "ascending")])
    )
    is_toxic = sample["label"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        biases = np.log([1 + (~is_toxic).sum(), 0.5 + is_toxic.sum()])
        return ToxicityModel(
            pd.Index([], np.int64),
            np.zeros((0, dimensions)),
            np.zeros((dimensions, 2)),
            biases,
        )
    return _train(
        _TrainingSet(sample["text"].combine_chunks(), is_toxic),
        dimensions,
        sparsity,
        steps,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, from 0 to 1, and ``predicted``, which is 1 when the score is at least 0.5.

    Each row is scored only on its full ``text``. For null or empty text, the softmax biases determine the score.
    """
    scored = docs.withColumn("score", map_texts(docs, model.predict, "double"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _hash_subwords(
    words: WordBag, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the given words and their n-grams, and each hash's index into ``word_ids``."""
    parts = [
        (words.hashes[word_ids], np.arange(len(word_ids))),
        *(words.ngrams(n, word_ids) for n in _NGRAM_ORDERS),
    ]
    hashes, word_indices = zip(*parts, strict=True)
    return np.concatenate(hashes), np.concatenate(word_indices)


def _split_passages(words: WordBag) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's passage index and each text's offset into the passages.

    Texts are split evenly into as many passages of at least ``_PASSAGE_WORDS`` as fit; a shorter text is one passage.
    """
    counts = np.maximum(words.words_per_text // _PASSAGE_WORDS, 1)
    positions, text_idx = expand_ranges(np.zeros_like(counts), words.words_per_text)
    passage_offsets = lengths_to_offsets(counts)
    return (
        passage_offsets[text_idx]
        + positions * counts[text_idx] // words.words_per_text[text_idx],
        passage_offsets,
    )


def _word_weights(
    bag_ids: np.ndarray, word_ids: np.ndarray, bag_sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each distinct ``(bag, word)`` pair and the word's weight in that bag's average."""
    pairs, counts = np.unique(bag_ids << 32 | word_ids, return_counts=True)
    bag, word = pairs >> 32, pairs & 0xFFFFFFFF
    return (
        bag,
        word,
        np.minimum(counts / (bag_sizes[bag] + _SMOOTHING_WORDS), _MAX_WORD_SHARE),
    )


@dataclass(frozen=True)
class _SparseMatrix:
    """A COO matrix in ``(rows, columns, values)`` blocks, multiplied one at a time to keep temporary arrays small."""

    blocks: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray | float]]
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(rows, vector[columns] * values, self.shape[0])
            for rows, columns, values in self.blocks
        )

    def transposed(self) -> "_SparseMatrix":
        return _SparseMatrix(
            [(columns, rows, values) for rows, columns, values in self.blocks],
            self.shape[::-1],
        )

    def squared(self) -> "_SparseMatrix":
        return _SparseMatrix(
            [(rows, columns, values**2) for rows, columns, values in self.blocks],
            self.shape,
        )


class _TrainingSet:
    """The sample as sparse text-by-word and word-by-subword matrices, so that each distinct word is expanded once.

    Subword features are standardized: each is centered and divided by its scale (``spread``) across the texts, so
    that a single step size and penalty suit both rare and common subwords.
    """

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        vocab = self.subwords = pd.Index([], np.int64)
        word_blocks = []
        subword_blocks = []
        text_offset = 0
        for chunk in iter_chunks(texts):
            words = WordBag(chunk, _WORD_CATEGORIES)
            new_words = np.flatnonzero(vocab.get_indexer(words.hashes) < 0)
            subwords, word_idx = _hash_subwords(words, new_words)
            self.subwords = self.subwords.append(pd.Index(subwords)).unique()
            subword_blocks.append(
                (
                    np.int32(word_idx + len(vocab)),
                    np.int32(self.subwords.get_indexer(subwords)),
                    1.0,
                )
            )
            vocab = vocab.append(pd.Index(words.hashes[new_words]))

            text_idx, word_ids, word_weights = _word_weights(
                words.text_of, words.word_of, words.words_per_text
            )
            word_ids = vocab.get_indexer(words.hashes)[word_ids]
            word_blocks.append(
                (
                    np.int32(text_idx + text_offset),
                    np.int32(word_ids),
                    np.float32(word_weights),
                )
            )
            text_offset += len(chunk)

        self._shares = _SparseMatrix(word_blocks, (len(texts), len(vocab)))
        self._spellings = _SparseMatrix(
            subword_blocks, (len(vocab), len(self.subwords))
        )
        self._is_toxic = is_toxic
        self._text_weights = 0.5 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
        mean_squares = self._spellings.transposed() @ (
            self._shares.squared().transposed() @ self._text_weights
        )
        self.spread = np.sqrt(mean_squares) + _MIN_SCALE

    def margins(
        self, embeddings: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return each text's margin (toxic minus non-toxic logit, excluding biases) and the weighted mean margin.

        Averaging and the linear layer commute, so the embeddings are projected before they are averaged.
        """
        margins = self._shares @ (
            self._spellings
            @ (embeddings @ (weights[:, 1] - weights[:, 0]) / self.spread)
        )
        return margins, margins @ self._text_weights

    def loss_and_gradients(
        self, parameters: Sequence[np.ndarray]
    ) -> tuple[float, list[np.ndarray]]:
        """Return the cross-entropy with weight decay, and its gradients for embeddings, weights and biases."""
        embeddings, weights, biases = parameters
        margins, mean_margin = self.margins(embeddings, weights)
        margins = margins - mean_margin + biases[1] - biases[0]
        loss = self._text_weights @ np.logaddexp(
            0, np.where(self._is_toxic, -margins, margins)
        )

        errors = (sigmoid(margins) - self._is_toxic) * self._text_weights
        word_gradients = self._shares.transposed() @ (
            errors - errors.sum() * self._text_weights
        )
        subword_gradients = np.float32(
            self._spellings.transposed() @ word_gradients / self.spread
        )
        signs = np.float32([-1, 1])
        return loss + _WEIGHT_DECAY / 2 * np.square(weights).sum(), [
            np.outer(subword_gradients, weights @ signs),
            np.outer(subword_gradients @ embeddings, signs) + _WEIGHT_DECAY * weights,
            errors.sum() * signs,
        ]


def _train(
    examples: _TrainingSet, dimensions: int, sparsity: float, steps: int
) -> ToxicityModel:
    """Run proximal gradient descent with momentum. If the loss increases, reject the step and halve the step size."""
    weights = np.random.default_rng(_SEED).normal(size=(dimensions, 2))
    weights = np.float32(weights / np.linalg.norm(weights[:, 1] - weights[:, 0]))
    best = previous = [
        np.zeros((len(examples.subwords), dimensions), np.float32),
        weights,
        np.zeros(2),
    ]
    (best_loss, gradients), step_size = (
        examples.loss_and_gradients(best),
        _INITIAL_STEP_SIZE,
    )
    for _ in range(steps):
        param_states = zip(best, previous, gradients, strict=True)
        trial = [
            param + _MOMENTUM * (param - prev) - step_size * gradient
            for param, prev, gradient in param_states
        ]
        penalty = sparsity * _soft_threshold_rows(trial[0], step_size * sparsity)
        loss, trial_gradients = examples.loss_and_gradients(trial)
        previous = best
        if loss + penalty <= best_loss:
            best, best_loss, gradients, step_size = (
                trial,
                loss + penalty,
                trial_gradients,
                step_size * _STEP_GROWTH,
            )
        else:
            step_size /= 2

    embeddings, weights, biases = best
    active = embeddings.any(axis=1)
    biases = biases - [0, examples.margins(embeddings, weights)[1]]
    return ToxicityModel(
        examples.subwords[active],
        embeddings[active] / examples.spread[active, None],
        weights,
        biases,
    )


def _soft_threshold_rows(vectors: np.ndarray, threshold: float) -> float:
    """Shrink each row's L2 norm by ``threshold`` in place, clipping at zero, and return the sum of the new norms."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    new_norms = np.maximum(norms - threshold, 0)
    vectors *= np.divide(
        new_norms, norms, out=np.zeros_like(new_norms), where=new_norms > 0
    )[:, None]
    return new_norms.sum()
