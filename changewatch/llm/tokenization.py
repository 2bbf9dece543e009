"""SentencePiece encoding and decoding, with N-best segmentation of each full text.

A word here is the span between two boundaries that no piece crosses: mostly spaces and punctuation, but also character
boundaries in scripts without spaces. A text's lattice is therefore a chain of word lattices, and each distinct word's
lattice is built only once per chunk.

A forward Viterbi pass gives each word's best path and its score margin over the second best. The N best segmentations
of a text can differ only in the N - 1 words with the lowest margins. Backward A* search enumerates the paths through
those words, and their best combinations are exactly the text's N best.
"""

import math
import os
from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from changewatch.llm.lattice import NO_RUNNER_UP, SCORE_UNIT, Lattice, PieceVocabulary
from changewatch.llm.textarrays import map_texts, lengths_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_IDS = pa.list_(pa.int32())
_EDIT = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS})
_ALTERNATIVES = pa.list_(pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT)}))
_ENCODING = pa.struct(
    {
        "ids": _IDS,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES,
        "round_trips": pa.bool_(),
    }
)

_Edit = tuple[int, int, list[int]]
_WordAlternatives = list[tuple[int, list[int]]]


def load_vocabulary(spark: SparkSession, path: str | None = None) -> PieceVocabulary:
    """Load a model file from any Spark-readable path, defaulting to the local model in ``TOKENIZER_DIR``."""
    if path is not None:
        return PieceVocabulary.from_model(
            bytes(spark.read.format("binaryFile").load(path).first().content)
        )
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
    ) as model_file:
        return PieceVocabulary.from_model(model_file.read())


def encode(docs: DataFrame, vocabulary: PieceVocabulary, n_best: int = 4) -> DataFrame:
    """Tokenize each row's full ``text``, adding or replacing the following columns.

    - ``ids`` and ``score``: the best segmentation and its log probability;
    - ``alternatives``: up to ``n_best - 1`` next-best segmentations, best first. Each has a ``score`` and the
      ``edits`` to apply to ``ids``; ``explode_segmentations`` expands them into full id sequences;
    - ``round_trips``: whether decoding ``ids`` reproduced the text.

    Null text is treated as empty: no ids, a score of 0 and no alternatives. Results are deterministic, including
    ties. U+2581, which SentencePiece confuses with a space, is encoded as bytes so that it is preserved.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def segment(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, vocabulary, n_best)

    encoding = map_texts(docs, segment, from_arrow_type(_ENCODING))
    return docs.withColumns({field.name: encoding[field.name] for field in _ENCODING})


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode`` output into one row per segmentation, with its 1-based ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def reconstruct(alternative: Column, index: Column) -> Column:
        ids = F.aggregate(F.reverse(alternative["edits"]), F.col("ids"), apply_edit)
        return F.struct(
            (index + 2).alias("rank"),
            alternative["score"].alias("score"),
            ids.alias("ids"),
        )

    ranked = F.array_prepend(
        F.transform("alternatives", reconstruct),
        F.struct(F.lit(1).alias("rank"), "score", "ids"),
    )
    return encoded.select(
        encoded.drop("rank", "score", "ids", "alternatives")["*"], F.inline(ranked)
    )


def decode(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add or replace ``text``, decoded from ``ids``.

    A null array decodes to null. Control, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        byte_strings = (scalar.as_py() for scalar in _decode_to_bytes(ids, vocabulary))
        texts = (
            None if data is None else data.removeprefix(b" ").decode(errors="replace")
            for data in byte_strings
        )
        return pa.array(texts, pa.string(), size=len(ids))

    return encoded.withColumn("text", F.arrow_udf(decode_batch, "string")("ids"))


def encode_texts(
    texts: pa.Array, vocabulary: PieceVocabulary, n_best: int
) -> pa.StructArray:
    """Encode a chunk of non-null texts."""
    prefixed = [
        b" " + text if text else b"" for text in texts.cast(pa.binary()).to_pylist()
    ]
    words, word_offsets = _split_words(prefixed, vocabulary)
    lattice = Lattice(words.dictionary, vocabulary)
    word_ids = words.indices.to_numpy()
    paths, word_scores, margins = lattice.best_paths()
    best_offsets = memoryview(paths.offsets.to_numpy())
    best_pieces = memoryview(paths.values.to_numpy())

    occurrence_paths = paths.take(words.indices)
    piece_offsets = occurrence_paths.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(piece_offsets[word_offsets], occurrence_paths.values)
    scores = np.diff(lengths_to_offsets(word_scores[word_ids])[word_offsets])

    def find_alt_paths(word: int, max_margin: float) -> _WordAlternatives:
        best_path = best_pieces[best_offsets[word] : best_offsets[word + 1]].tolist()
        return list(
            islice(
                (
                    path
                    for path in lattice.paths(word, max_margin)
                    if path[1] != best_path
                ),
                n_best - 1,
            )
        )

    alternatives = []
    for text_idx, positions in enumerate(
        _find_lowest_margin_words(margins[word_ids], word_offsets, n_best - 1)
    ):
        starts = piece_offsets[positions] - piece_offsets[word_offsets[text_idx]]
        lengths, candidates = (
            piece_offsets[positions + 1] - piece_offsets[positions],
            word_ids[positions],
        )
        # With enough candidate words, their second-best paths alone fill the N-best list, so prune anything worse.
        cutoff = (
            max(margins[candidates].tolist(), default=0)
            if len(positions) == n_best - 1
            else math.inf
        )
        choices = zip(
            starts.tolist(),
            lengths.tolist(),
            (find_alt_paths(w, cutoff) for w in candidates),
            strict=True,
        )
        ranked, best_score = _best_combinations(choices, n_best)[1:], scores.item(
            text_idx
        )
        alternatives.append(
            [((best_score - margin) * SCORE_UNIT, edits) for margin, edits in ranked]
        )

    round_trips = pc.equal(
        _decode_to_bytes(ids, vocabulary), pa.array(prefixed, pa.binary())
    )
    columns = [
        ids,
        pa.array(scores * SCORE_UNIT),
        pa.array(alternatives, _ALTERNATIVES),
        round_trips,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_ENCODING))


def _split_words(
    texts: list[bytes], vocabulary: PieceVocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries that no piece can cross. Return the words and each text's offset into them."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.is_border.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _find_lowest_margin_words(
    margins: np.ndarray, word_offsets: np.ndarray, max_words: int
) -> list[np.ndarray]:
    """For each text, return the sorted positions of up to ``max_words`` words with the lowest margins."""
    sentinel = NO_RUNNER_UP << 32
    keys = np.minimum(margins, NO_RUNNER_UP) << 32 | np.arange(len(margins))
    has_words = np.diff(word_offsets) > 0
    selected = np.full((len(has_words), max_words), -1)
    for rank in range(max_words):
        min_keys = np.minimum.reduceat(keys, word_offsets[:-1][has_words])
        selected[has_words, rank] = np.where(
            min_keys < sentinel, min_keys & 0xFFFFFFFF, -1
        )
        keys[min_keys[min_keys < sentinel] & 0xFFFFFFFF] = sentinel
    return [positions[positions >= 0] for positions in np.sort(selected, axis=1)]


def _best_combinations(
    choices: Iterable[tuple[int, int, _WordAlternatives]], n_best: int
) -> list[tuple[int, list[_Edit]]]:
    """Return the ``n_best`` lowest-cost edit lists, with at most one edit per ``(start, length, alternatives)``."""
    combinations = [(0, [])]
    for start, length, alternatives in choices:
        extended = [
            (total_margin + margin, [*edits, (start, length, pieces)])
            for total_margin, edits in combinations
            for margin, pieces in alternatives
        ]
        combinations = sorted(combinations + extended)[:n_best]
    return combinations


def _decode_to_bytes(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.Array:
    """Decode each list of ids to bytes, including the dummy prefix."""
    flat_ids = ids.flatten()
    is_known = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(vocabulary.spellings))
    )
    piece_bytes = vocabulary.spellings.take(
        pc.if_else(is_known, flat_ids, None)
    ).fill_null(b"")
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
    )
