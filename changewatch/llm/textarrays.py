"""Whole batches of texts as arrays, for the work that runs inside tasks."""

import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# The arrays made from a text are some tens of times its size, so tasks take their batches in chunks.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORD_SEPARATOR = 1
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about ``CHUNK_BYTES``, with null texts made empty."""
    texts = texts.fill_null("")
    chunk_of_text = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    _, starts, lengths = np.unique(chunk_of_text, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths, strict=True):
        yield texts.slice(start, length)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
) -> Column:
    """Return the column that ``compute`` makes of the ``text`` of ``docs``, a chunk at a time.

    Null texts reach it as empty ones, and bytes that are no UTF-8 as U+FFFD. Unless the session limits the bytes of
    an Arrow batch itself, it is given a limit, since both the JVM and Python hold several copies of each batch.
    """

    def over_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, iter_chunks(batch))
        pa.default_memory_pool().release_unused()

    settings = docs.sparkSession.conf
    if settings.get(_BATCH_BYTES_SETTING, None) is None:
        settings.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    over_batches.__name__ = compute.__name__
    return F.arrow_udf(over_batches, result_type)(F.make_valid_utf8("text"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return where each of consecutive runs starts, and after those where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every number of the ranges ``[start, start + length)``, and the range that each belongs to."""
    owner = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(owner)) + (starts - lengths_to_offsets(lengths)[:-1])[owner],
        owner,
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordBag:
    """The lower-cased words of some texts, with 64-bit hashes of each distinct word and of its n-grams.

    A word is a run of characters whose Unicode category starts with one of ``categories``. It is hashed
    with one gap on either side, so n-grams at its ends differ from those within. Occurrence ``i`` is the
    distinct word ``word_of[i]`` and lies in the text ``text_of[i]``.
    """

    def __init__(self, texts: pa.Array, categories: str):
        strings = texts.to_pylist()
        self._symbols = _normalize_code_points(
            code_points(f" {' '.join(strings)} "), categories
        )
        borders = np.flatnonzero(np.diff(self._symbols == _WORD_SEPARATOR))
        starts = borders[::2]
        lengths = borders[1::2] - borders[::2] + 2
        text_starts = lengths_to_offsets(
            np.array([len(string) + 1 for string in strings])
        )

        self.words_per_text = np.diff(np.searchsorted(starts, text_starts))
        self.text_of = np.repeat(np.arange(len(strings)), self.words_per_text)
        self.word_of, self.hashes = pd.factorize(self._hash_spans(starts, lengths))
        example = np.empty(len(self.hashes), np.int64)
        example[self.word_of] = np.arange(len(starts))
        self._starts = starts[example]
        self._lengths = lengths[example]

    def ngrams(self, order: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of the distinct ``words``, and for each its place in ``words``."""
        bare_gaps = int(order == 1)
        counts = np.maximum(self._lengths[words] - order + 1 - 2 * bare_gaps, 0)
        starts, owner = expand_ranges(self._starts[words] + bare_gaps, counts)
        return self._hash_spans(starts, order), owner

    def text_means(self, word_values: np.ndarray) -> np.ndarray:
        """Average one row of values per distinct word over each text; a text without words gets zeros."""
        texts = len(self.words_per_text)
        sums = [
            np.bincount(self.text_of, column[self.word_of], texts)
            for column in word_values.T
        ]
        return np.stack(sums, axis=1) / np.maximum(self.words_per_text, 1)[:, None]

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the polynomial hash of every prefix, and the factor that moves a span to the origin."""
        size = len(self._symbols)
        prefixes = np.zeros(size + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(size, _HASH_BASE, np.uint64)) * self._symbols,
            out=prefixes[1:],
        )
        return prefixes, np.cumprod(np.full(size, _HASH_BASE_INVERSE, np.uint64))

    def _hash_spans(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        prefixes, to_origin = self._prefix_hashes
        hashes = (prefixes[starts + lengths] - prefixes[starts]) * to_origin[starts]
        return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)


def _normalize_code_points(points: np.ndarray, categories: str) -> np.ndarray:
    """Lower-case the code points of the given categories and turn all others into gaps."""
    counts = np.bincount(points)
    table = np.full(len(counts), _WORD_SEPARATOR, np.uint32)
    for point in np.flatnonzero(counts):
        if unicodedata.category(chr(point))[0] in categories:
            table[point] = ord(chr(point).lower()[0])
    return table[points]
