"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest known n-grams. A text's score is the mean of its word scores.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changewatch.llm.corpus import sample_texts
from changewatch.llm.textarrays import (
    WordBag,
    iter_chunks,
    map_texts,
    lengths_to_offsets,
    expand_ranges,
)
from changewatch.llm.training import softmax
from changewatch.sources.folders import materialize

UNDETERMINED = "und"

_LETTERS_AND_MARKS = "LM"
_WHOLE_WORD = 0
_BACKOFF_LEVELS = (_WHOLE_WORD, 5, 4, 3, 2, 1)
# Shorter n-grams only show that a word is written in a known script.
_DISCRIMINATIVE_LEVELS = (_WHOLE_WORD, 5, 4, 3)
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "known_share": pa.float64()}
)
_PROFILE_TYPE = "level bigint, feature bigint, frequency double, language string"


@dataclass(frozen=True)
class FeatureTable:
    """A sparse feature-by-language table for one backoff level.

    The entries of ``features[i]`` lie between ``offsets[i]`` and ``offsets[i + 1]``. Each holds a language index
    and a ``gain``: the feature's log frequency in that language minus the log frequency of an unseen feature.
    """

    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, entries: pd.DataFrame, unseen_frequency: float) -> "FeatureTable":
        entries = entries.sort_values("feature")
        features, counts = np.unique(entries["feature"], return_counts=True)
        gain = np.float32(np.log(entries["frequency"].to_numpy() / unseen_frequency))
        return cls(
            pd.Index(features),
            lengths_to_offsets(counts),
            entries["language"].cat.codes.to_numpy(),
            gain,
        )


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and a feature table for each non-empty backoff level."""

    languages: Sequence[str]
    tables: Mapping[int, FeatureTable]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its softmax probability, and the fraction of known words."""
        labels, (scores, known_shares) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        if self.languages:
            words = WordBag(texts, _LETTERS_AND_MARKS)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            word_scores, is_known = self._word_scores(words)
            probabilities = softmax(words.text_means(word_scores))[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
            known_shares[has_letter] = words.text_means(is_known[:, None])[
                has_letter, 0
            ]
        columns = [
            pa.array(labels, pa.string()),
            pa.array(scores),
            pa.array(known_shares),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION))

    def _word_scores(self, words: WordBag) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's score per language, and whether it matched at a discriminative level."""
        scores = np.zeros((len(self.languages), len(words.hashes)), np.float32)
        unscored = np.arange(len(words.hashes))
        is_known = np.zeros(len(words.hashes), bool)
        for level in (level for level in _BACKOFF_LEVELS if level in self.tables):
            table = self.tables[level]
            features, word_idx = _extract_features(words, level, unscored)
            rows = table.features.get_indexer(features)
            rows, word_idx = rows[rows >= 0], word_idx[rows >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))

            entries, match_idx = expand_ranges(
                table.offsets[rows], table.offsets[rows + 1] - table.offsets[rows]
            )
            flat_idx = np.ravel_multi_index(
                (table.language[entries], unscored[word_idx[match_idx]]), scores.shape
            )
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                table.gain[entries] / np.float32(match_counts)[word_idx[match_idx]],
            )
            is_known[unscored[match_counts > 0]] = level in _DISCRIMINATIVE_LEVELS
            unscored = unscored[match_counts == 0]
        return scores.T, is_known


def fit_language_model(
    docs: DataFrame,
    max_sample_bytes: int = 4 << 20,
    min_frequency: float = 2e-6,
    max_entries: int = 20_000_000,
) -> LanguageModel:
    """Fit a model for the languages in ``lang``, sampling about ``max_sample_bytes`` of whole texts per language.

    Features rarer than ``min_frequency`` are treated as unseen, leaving roughly 100,000 entries per language. The
    model is sent to every task, so exceeding ``max_entries`` raises ``ValueError``. Rows with a null text or language
    are ignored, and texts are deduplicated.
    """

    def build_profile(texts: pa.Table) -> pa.Table:
        frequencies = _feature_frequencies(texts["text"].combine_chunks())
        frequent = pa.Table.from_pandas(
            frequencies[frequencies["frequency"] >= min_frequency], preserve_index=False
        )
        return frequent.append_column(
            "language", pa.repeat(texts["label"][0], len(frequent))
        )

    sample = sample_texts(
        docs.select("text", F.col("lang").alias("label")), max_sample_bytes
    )
    profiles = materialize(
        sample.groupBy("label").applyInArrow(build_profile, _PROFILE_TYPE),
        "language-profiles",
    )
    if (entry_count := profiles.count()) > max_entries:
        raise ValueError(
            f"the model would have {entry_count} entries; raise min_frequency or max_entries"
        )
    entries = profiles.toArrow().to_pandas(strings_to_categorical=True)
    languages = sorted(entries["language"].cat.categories)
    entries["language"] = entries["language"].cat.set_categories(languages)
    tables = {
        level: FeatureTable.of(group, min_frequency / 10)
        for level, group in entries.groupby("level")
    }
    return LanguageModel(languages, tables)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``known_share``, based only on each row's full ``text``.

    ``score`` is the confidence, from 0 to 1, relative to the other languages, so it is low for mixed-language text.
    ``known_share`` is the fraction of words matched in any language, in full or by an n-gram of length 3 or more.

    Returns ``und`` and zeros if the text is null or has no letters, or if the model has no languages.
    Ties, such as for an unknown script, resolve to the first language in code point order.
    """
    prediction = _prediction(docs, model)
    return docs.withColumns(
        {field.name: prediction[field.name] for field in _PREDICTION}
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_known_share: float = 0.5,
    min_score: float = 0.0,
) -> DataFrame:
    """Keep rows with an identified language whose ``known_share`` and ``score`` meet the given thresholds.

    Drops texts that are null, have no letters or consist mostly of unknown words, as in an unknown script. Texts that
    quote other known languages, or are ambiguous between two similar ones, are kept unless ``min_score`` is raised.
    """
    prediction = _prediction(docs, model)
    is_identified = (prediction["score"] > 0) & (prediction["score"] >= min_score)
    return docs.where(is_identified & (prediction["known_share"] >= min_known_share))


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    return map_texts(docs, model.predict, from_arrow_type(_PREDICTION))


def _extract_features(
    words: WordBag, level: int, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if level == _WHOLE_WORD:
        return words.hashes[word_ids], np.arange(len(word_ids))
    return words.ngrams(level, word_ids)


def _feature_frequencies(texts: pa.Array) -> pd.DataFrame:
    """Return ``(level, feature, frequency)``: each feature's relative frequency within its backoff level."""
    partial_counts = []
    for chunk in iter_chunks(texts):
        words = WordBag(chunk, _LETTERS_AND_MARKS)
        word_counts = np.bincount(words.word_of)
        for level in _BACKOFF_LEVELS:
            features, word_idx = _extract_features(
                words, level, np.arange(len(words.hashes))
            )
            feature_counts = pd.DataFrame(
                {
                    "level": level,
                    "feature": features,
                    "frequency": word_counts[word_idx],
                }
            )
            partial_counts.append(
                feature_counts.groupby(["level", "feature"], as_index=False).sum()
            )
    counts = pd.concat(partial_counts).groupby(["level", "feature"]).sum()
    return (counts / counts.groupby("level").transform("sum")).reset_index()
