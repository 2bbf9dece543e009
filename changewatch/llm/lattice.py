"""Word segmentation lattices over a SentencePiece vocabulary, with Viterbi and n-best decoding."""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from changewatch.llm.textarrays import lengths_to_offsets, expand_ranges

# Scores are fixed-point integers (millionths), so that sums and ties do not depend on the order of addition.
SCORE_UNIT = 1e-6
# Sentinel score gap for a word that has no second-best path.
NO_RUNNER_UP = 2**31 - 1

_SPACE_MARKER = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)


@dataclass(frozen=True)
class PieceVocabulary:
    """The bytes and score of each piece id, and a trie over the reversed pieces.

    Trie node ``i + 1`` is reached by ``branches[i]``, encoded as ``parent * 256 + byte``; node 0 is the root.
    ``is_border[256 * a + b]`` is true if byte ``b`` starts a character and never directly follows ``a`` in any piece.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    is_one_character: np.ndarray
    is_border: np.ndarray
    branches: pd.Index
    piece_at_node: np.ndarray

    @classmethod
    def from_model(cls, model: bytes) -> "PieceVocabulary":
        """Load a lossless model: one with byte fallback, a dummy prefix and no normalisation.

        Unigram scores are log probabilities and are used unchanged. BPE scores are only ranks, so they are
        converted to log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        special_masks = [
            processor.is_control(ids),
            processor.is_unknown(ids),
            processor.is_unused(ids),
            processor.is_byte(ids),
        ]
        normal_ids = np.flatnonzero(~np.any(special_masks, axis=0))
        byte_ids = np.flatnonzero(special_masks[-1])
        pieces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARKER, " ")
            for piece in normal_ids.tolist()
        }
        probe = "A  ﬁ\n"
        if len(byte_ids) != 256 or processor.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(
                "the model must have byte fallback and a dummy prefix, and must not normalise text"
            )

        scores = np.zeros(len(ids))
        scores[normal_ids] = _log_probabilities(
            np.array(processor.get_score(normal_ids.tolist()))
        )
        scores[byte_ids] = scores[normal_ids].min() - _UNKNOWN_PENALTY
        scores[byte_ids[_CONTINUATION_BYTES]] = 0

        piece_bytes = {piece: text.encode() for piece, text in pieces.items()}
        is_border = _borders(piece_bytes.values())
        trie = _build_reverse_trie(piece_bytes)
        piece_bytes.update(
            {piece: bytes([byte]) for byte, piece in enumerate(byte_ids.tolist())}
        )
        return cls(
            pa.array([piece_bytes.get(piece, b"") for piece in ids], pa.binary()),
            np.rint(scores / SCORE_UNIT).astype(np.int64),
            byte_ids.astype(np.int32),
            np.array([len(pieces.get(piece, "")) == 1 for piece in ids]),
            is_border,
            *trie,
        )


class _Nodes(NamedTuple):
    """Lattice nodes for a batch of words: one per byte boundary, indexed by depth within the word and then by word.

    Words are sorted longest first, so those that reach a given depth form a prefix of the batch and every pass over
    the nodes reads memory sequentially. Nodes at depth ``d`` start at ``levels[d]``; depth 0 holds the start nodes.
    """

    levels: np.ndarray
    byte: np.ndarray
    previous: np.ndarray
    position: np.ndarray
    word_ends: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Nodes":
        lengths = pc.binary_length(words).to_numpy()
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        levels = np.int32(lengths_to_offsets(level_sizes))
        node_ids = np.arange(levels[-1], dtype=np.int32)

        # A start node uses the position of the preceding byte as a placeholder; no edge ever reads it.
        word_starts = np.int32(lengths_to_offsets(lengths)[longest_first])
        depth = np.repeat(np.arange(len(level_sizes), dtype=np.int32), level_sizes)
        position = (
            word_starts[node_ids - np.repeat(levels[:-1], level_sizes)] + depth - 1
        )
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        previous = node_ids - np.repeat(
            np.int32(np.append(0, level_sizes[:-1])), level_sizes
        )
        return cls(
            levels,
            data[position],
            previous,
            position,
            levels[lengths] + np.argsort(longest_first),
        )


class Lattice:
    """Segmentation lattices for a batch of non-empty words, built and scored together.

    Each edge is a piece. A character without its own piece falls back to byte pieces. Edges are sorted by end node,
    and the incoming edges of node ``n`` lie between ``_borders[n]`` and ``_borders[n + 1]``.
    """

    def __init__(self, words: pa.Array, vocabulary: PieceVocabulary):
        self._word_count = len(words)
        self._nodes = _Nodes.of(words)
        edge_groups = _find_edges(self._nodes, vocabulary)
        edge_counts = np.bincount(
            np.concatenate([ends for ends, _, _ in edge_groups]),
            minlength=len(self._nodes.byte),
        )
        self._borders = lengths_to_offsets(edge_counts)
        self._sources, self._pieces = np.empty((2, self._borders[-1]), np.int32)
        next_slot = self._borders[:-1].copy()
        for ends, sources, pieces in edge_groups:
            slots = next_slot[ends]
            self._sources[slots], self._pieces[slots], next_slot[ends] = (
                sources,
                pieces,
                slots + 1,
            )
        self._scores = vocabulary.scores[self._pieces]
        self._forward = self._viterbi()

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best piece sequence, its score, and the score gap to the second-best path.

        Backtracking is vectorised across all words. Ties resolve to the path with the longest last piece.
        """
        piece_ending_at = np.full(len(self._forward), -1, np.int32)
        piece_counts = np.zeros(self._word_count, np.int64)
        score_gaps = np.full(self._word_count, NO_RUNNER_UP)
        words = np.arange(self._word_count)
        nodes = self._nodes.word_ends
        while len(nodes):
            edge_counts = self._borders[nodes + 1] - self._borders[nodes]
            edges, node_idx = expand_ranges(self._borders[nodes], edge_counts)
            slack = (
                self._forward[nodes][node_idx]
                - self._forward[self._sources[edges]]
                - self._scores[edges]
            )
            tight_idx = np.flatnonzero(slack == 0)
            best_idx = tight_idx[np.diff(node_idx[tight_idx], append=-1) != 0]
            slack[best_idx] = NO_RUNNER_UP
            np.minimum.at(score_gaps, words[node_idx], slack)

            piece_ending_at[self._nodes.position[nodes]] = self._pieces[edges[best_idx]]
            piece_counts[words] += 1
            nodes = self._sources[edges[best_idx]]
            words = words[nodes >= self._word_count]
            nodes = nodes[nodes >= self._word_count]
        paths = pa.ListArray.from_arrays(
            lengths_to_offsets(piece_counts), piece_ending_at[piece_ending_at >= 0]
        )
        return paths, self._forward[self._nodes.word_ends], score_gaps

    def paths(
        self, word_idx: int, max_score_gap: float
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(score_gap, pieces)`` for a word's paths, best first, using A* search backwards from its end node.

        A partial path is ranked by its own score plus the forward score of the node it has reached. That heuristic
        is exact, so the search only expands paths that it eventually yields.
        """
        arrays = (
            self._borders,
            self._sources,
            self._pieces,
            self._scores,
            self._forward,
        )
        offsets, sources, pieces, scores, forward = map(memoryview, arrays)
        end = self._nodes.word_ends.item(word_idx)
        counter = count()
        # Break ties by the node nearest the word's start, to avoid exploring tied paths breadth-first.
        heap = [(0, end, next(counter), 0, None)]
        while heap:
            score_gap, node, _, score, tail = heapq.heappop(heap)
            if node < self._word_count:
                yield score_gap, _chain_to_pieces(tail)
            for edge in range(offsets[node], offsets[node + 1]):
                new_score = score + scores[edge]
                score_gap = forward[end] - new_score - forward[sources[edge]]
                if score_gap <= max_score_gap:
                    heapq.heappush(
                        heap,
                        (
                            score_gap,
                            sources[edge],
                            next(counter),
                            new_score,
                            (pieces[edge], tail),
                        ),
                    )

    def _viterbi(self) -> np.ndarray:
        """Return the best score from a word's start to each node, processing one depth level at a time."""
        ends = np.repeat(np.arange(len(self._borders) - 1), np.diff(self._borders))
        forward = np.full(len(self._borders) - 1, np.iinfo(np.int64).min)
        forward[: self._word_count] = 0
        for edges in starmap(
            slice, pairwise(self._borders[self._nodes.levels].tolist())
        ):
            np.maximum.at(
                forward,
                ends[edges],
                forward[self._sources[edges]] + self._scores[edges],
            )
        return forward


def _find_edges(
    nodes: _Nodes, vocabulary: PieceVocabulary
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return edges as ``(ends, sources, pieces)``, grouped by byte length, by matching backwards from every node."""
    first_end = nodes.levels[1]
    edge_groups = []
    needs_fallback = np.arange(len(nodes.byte)) >= first_end
    ends = sources = np.flatnonzero(needs_fallback)
    states = np.zeros(len(ends), np.int64)
    while len(ends):
        states = vocabulary.branches.get_indexer(states << 8 | nodes.byte[sources]) + 1
        sources = nodes.previous[sources]
        pieces = vocabulary.piece_at_node[states]
        matches = np.flatnonzero(pieces >= 0)
        edge_groups.append((ends[matches], sources[matches], pieces[matches]))

        covered = ends[matches[vocabulary.is_one_character[pieces[matches]]]]
        for _ in edge_groups:
            needs_fallback[covered], covered = False, nodes.previous[covered]
        active = np.flatnonzero((states > 0) & (sources >= first_end))
        ends = ends[active]
        sources = sources[active]
        states = states[active]
    fallback_ends = np.flatnonzero(needs_fallback)
    return [
        (
            fallback_ends,
            nodes.previous[fallback_ends],
            vocabulary.byte_ids[nodes.byte[fallback_ends]],
        ),
        *edge_groups,
    ]


def _chain_to_pieces(chain: tuple | None) -> list[int]:
    pieces = []
    while chain:
        piece, chain = chain
        pieces.append(piece)
    return pieces


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if np.any(scores != np.rint(scores)):
        return scores
    ranks = np.arange(1, len(scores) + 1)
    return -np.log(ranks * np.sum(1 / ranks))


def _borders(piece_bytes: Iterable[bytes]) -> np.ndarray:
    is_border = np.ones((256, 256), bool)
    is_border[:, _CONTINUATION_BYTES] = False
    for pair in {pair for encoded in piece_bytes for pair in pairwise(encoded)}:
        is_border[pair] = False
    return is_border.ravel()


def _build_reverse_trie(piece_bytes: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    nodes, pieces = {}, {}
    for piece, encoded in piece_bytes.items():
        node = 0
        for byte in reversed(encoded):
            node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
        pieces[node] = piece
    return pd.Index(list(nodes), np.int64), np.array(
        [pieces.get(node, -1) for node in range(len(nodes) + 1)], np.int32
    )
