"""Segmentation lattices: all tokenisations of a batch of texts under a SentencePiece vocabulary."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece

from wakeline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from wakeline.llm.texts import Texts

_SPACE_MARK = "▁"
# Log probabilities are quantised to this step so that their sums are exact and independent of batching.
_QUANTISATION_STEP = 2.0**-24


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of every token id, plus a trie of the normal (non-special) pieces."""

    spellings: Texts
    scores: np.ndarray
    byte_ids: np.ndarray
    adds_space: bool
    trie_edges: np.ndarray
    trie_pieces: np.ndarray

    @classmethod
    def load(cls, model: bytes) -> Self:
        """Load a serialised SentencePiece model, which must have byte fallback enabled.

        Unigram models store log probabilities. BPE models store only merge ranks, which are converted to
        probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(processor.get_piece_size()))
        byte_ids = processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        if not all(processor.is_byte(byte_ids)):
            raise ValueError(
                "The model needs byte fallback, so that every text can be spelled."
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        ]
        piece_bytes = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in normal_ids
        }

        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / (
                1 + np.argsort(np.argsort(-scores[normal_ids], kind="stable"))
            )
            scores[normal_ids] = np.log(weights / weights.sum())

        nodes, node_to_piece = {}, {}
        for piece, encoded in piece_bytes.items():
            node = 0
            for byte in encoded:
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            node_to_piece[node] = piece
        trie_pieces = np.array(
            [node_to_piece.get(node, -1) for node in range(len(nodes) + 1)], np.int32
        )

        piece_bytes |= {piece: bytes([value]) for value, piece in enumerate(byte_ids)}
        piece_texts = Texts.of(pa.array([piece_bytes.get(piece, b"") for piece in ids]))
        adds_space = processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        return cls(
            piece_texts,
            scores,
            np.array(byte_ids, np.int32),
            adds_space,
            np.array(list(nodes)),
            trie_pieces,
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode rows of token ids to bytes, keeping the encoder's leading space. Control ids produce no bytes."""
        decoded = Texts.of(self.spellings.to_arrow().take(ids))
        return Texts(decoded.data, decoded.offsets[offsets])


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice in compressed sparse row (CSR) layout.

    The outgoing edges of byte ``i`` are ``first[node[i]]`` up to ``first[node[i] + 1]``, longest first. Every path
    passes through the positions where ``is_cut`` is true. ``log_prob`` is an edge's log transition probability,
    marginalised over all continuations; ``cumulative`` is the cumulative probability within its source node.
    """

    is_cut: np.ndarray
    node: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_prob: np.ndarray
    cumulative: np.ndarray

    def draw(self, positions: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per byte position using inverse transform sampling."""
        edges = self.first.take(self.node.take(positions))
        pending = np.flatnonzero(uniforms > self.cumulative.take(edges))
        while len(pending):
            edges[pending] += 1
            pending = pending[uniforms[pending] > self.cumulative[edges[pending]]]
        return edges


class LatticeBuilder:
    """Builds lattices that weight each path by the product of its piece probabilities to the power ``alpha``."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self._vocabulary = vocabulary
        self._scores = alpha * vocabulary.scores
        edges = vocabulary.trie_edges
        parents, labels = edges >> 8, edges & 255
        # Trie leaves share row 0 of the transition table, which is empty.
        internal_nodes, rows = np.unique(parents, return_inverse=True)
        self._row = np.zeros(len(edges) + 1, np.int32)
        self._row[internal_nodes] = np.arange(1, len(internal_nodes) + 1) << 8
        self._child = np.zeros(
            (len(internal_nodes) + 1) << 8, np.min_scalar_type(len(edges))
        )
        self._child[(rows + 1) << 8 | labels] = np.arange(1, len(edges) + 1)
        # A byte pair cannot be split if it occurs in any piece or its second byte is a UTF-8 continuation byte.
        self._glued = np.tile(np.arange(256) >> 6 == 2, 256)
        self._glued[(labels[parents - 1] << 8 | labels)[parents > 0]] = True

    def build(self, texts: Texts) -> Lattice:
        """Build a lattice by splitting the texts at boundaries no piece can span. Identical segments share nodes."""
        is_cut = np.ones(len(texts.data) + 1, bool)
        is_cut[1:-1] = ~self._glued.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_cut[texts.offsets] = True
        boundaries = np.flatnonzero(is_cut)
        encoded = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        segments = Texts.of(encoded.dictionary)
        node = concat_ranges(
            segments.offsets.take(encoded.indices.to_numpy()), np.diff(boundaries)
        )
        remaining = np.repeat(
            segments.offsets[1:], np.diff(segments.offsets)
        ) - np.arange(len(segments.data))
        first, piece, length = self._edges(segments.data, remaining)
        return Lattice(
            is_cut,
            node,
            first,
            piece,
            length,
            *self._probabilities(first, piece, length, remaining),
        )

    def _edges(
        self, data: np.ndarray, remaining: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find edges by a vectorised trie traversal from every character, with byte fallback for unknown ones."""
        char_starts = np.flatnonzero(data >> 6 != 2)
        char_widths = np.diff(char_starts, append=len(data))
        starts, states, depth, matches = (
            char_starts,
            np.zeros(len(char_starts), np.int32),
            0,
            [],
        )
        while len(starts):
            states = self._child.take(
                self._row.take(states) | data.take(starts + depth)
            )
            depth += 1
            pieces = self._vocabulary.trie_pieces.take(states)
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((starts.take(terminal), pieces.take(terminal), depth))
            active = np.flatnonzero((states > 0) & (remaining.take(starts) > depth))
            starts, states = starts.take(active), states.take(active)

        shortest_match = np.zeros(len(data), np.int64)
        for starts, _, depth in matches[3::-1]:
            shortest_match[starts] = depth
        is_unknown = shortest_match[char_starts] != char_widths
        fallback_positions = concat_ranges(
            char_starts[is_unknown], char_widths[is_unknown]
        )
        matches.insert(
            0,
            (
                fallback_positions,
                self._vocabulary.byte_ids[data[fallback_positions]],
                1,
            ),
        )

        first = lengths_to_offsets(
            np.bincount(
                np.concatenate([starts for starts, _, _ in matches]),
                minlength=len(data),
            )
        )
        piece = np.empty(first[-1], np.int32)
        length = np.empty(first[-1], np.int32)
        next_slot = first[:-1].copy()
        for starts, pieces, depth in reversed(matches):
            slots = next_slot.take(starts)
            piece[slots], length[slots], next_slot[starts] = pieces, depth, slots + 1
        return first, piece, length

    def _probabilities(
        self,
        first: np.ndarray,
        piece: np.ndarray,
        length: np.ndarray,
        remaining: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's log transition probability and its cumulative probability within the source node."""
        source = offsets_to_row_indices(first)
        degrees = np.diff(first)
        target = np.where(
            remaining.take(source) == length, len(remaining), source + length
        )
        scores = self._scores.take(piece)
        backward = _backward_scores(first, target, scores, remaining)
        log_prob = scores + backward.take(target) - backward.take(source)
        prefix_sums = np.cumsum(np.rint(np.exp(log_prob) / _QUANTISATION_STEP))
        cumulative = (
            prefix_sums - np.append(0, prefix_sums).take(first[:-1]).take(source)
        ) * _QUANTISATION_STEP
        cumulative[first[1:][degrees > 0] - 1] = 1
        return np.rint(log_prob / _QUANTISATION_STEP) * _QUANTISATION_STEP, cumulative


def _backward_scores(
    first: np.ndarray, target: np.ndarray, scores: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Return the log total weight of all paths from each node to the end of its segment.

    Nodes with the same number of ``remaining`` bytes are processed in one vectorised step.
    """
    degrees = np.diff(first)
    backward = np.zeros(len(remaining) + 1)
    nodes = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max(initial=0))), kind="stable"
    )
    nodes = nodes[degrees.take(nodes) > 0]
    edges = concat_ranges(first.take(nodes), degrees.take(nodes))
    bounds = lengths_to_offsets(degrees.take(nodes))
    target = target.take(edges)
    scores = scores.take(edges)
    for start, end in pairwise(run_offsets(remaining.take(nodes)).tolist()):
        edge_slice = slice(bounds[start], bounds[end])
        weights = scores[edge_slice] + backward.take(target[edge_slice])
        backward[nodes[start:end]] = np.logaddexp.reduceat(
            weights, bounds[start:end] - edge_slice.start
        )
    return backward
