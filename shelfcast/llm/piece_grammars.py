"""Grammars that weight a piece given the previous piece: the last stage of a SentencePiece transducer.

Both grammars take arrays of piece ids and return tropical weights, where infinity means "no arc".
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from shelfcast.llm import arrays
from shelfcast.llm.piece_model import PieceType, PieceModel

# Unigram penalty for an out-of-vocabulary character, added to the highest piece cost.
FALLBACK_PENALTY = 10.0
# Prime, so that id pairs are distributed evenly across the cache slots.
PAIR_CACHE_SIZE = 2_097_143


class UnigramGrammar:
    """Weights each piece by its negative log probability. Byte fallback is penalised on a character's first byte."""

    def __init__(self, model: PieceModel):
        self._costs = -np.array([piece.score for piece in model.pieces])
        fallback_cost = (
            max(
                -piece.score for piece in model.pieces if piece.kind == PieceType.NORMAL
            )
            + FALLBACK_PENALTY
        )
        self._costs[model.byte_ids] = np.where(
            np.arange(256) & 0xC0 == 0x80, 0.0, fallback_cost
        )

    def weigh(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._costs[piece_ids]


class MergeGrammar:
    """Allows a pair of adjacent pieces, at zero cost, only if BPE on their characters yields the same two pieces.

    The BPE encoding of a text is the only segmentation in which this holds for every adjacent pair (Berglund and
    van der Merwe, "Formalizing BPE Tokenization", 2023), so it is the only path of finite weight.
    """

    def __init__(self, model: PieceModel):
        vocab = {
            piece.text: id_
            for id_, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        costs = {text: -model.pieces[id_].score for text, id_ in vocab.items()}
        self._size = len(model.pieces)
        merges = sorted(
            (vocab[text[:split]] * self._size + vocab[text[split:]], costs[text])
            for text in vocab
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        )
        self._merge_pairs, self._merge_costs = map(
            np.array, zip(*merges, (self._size**2, math.inf), strict=True)
        )

        # Merge history of each piece: the first symbol, last symbol and cost of the next merge at every step.
        histories = [
            (
                list(_iter_merge_steps(piece.text, vocab, costs))
                if piece.kind == PieceType.NORMAL
                else [(id_, id_, math.inf)]
            )
            for id_, piece in enumerate(model.pieces)
        ]
        self._first_stage = arrays.lengths_to_offsets(
            [len(history) for history in histories]
        )
        self._heads, self._tails, self._next_costs = map(
            np.array, zip(*(s for h in histories for s in h), strict=True)
        )
        self._is_reachable = self._heads[self._first_stage[1:] - 1] == np.arange(
            self._size
        )
        self._remembered = np.full(PAIR_CACHE_SIZE, -1, np.int64)

    def weigh(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Compute arc weights lazily. Each cache slot stores a pair and, in its lowest bit, whether it is allowed."""
        pairs = prev_ids.astype(np.int64) * self._size + piece_ids
        slots = pairs % PAIR_CACHE_SIZE
        entries = self._remembered[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            entries[misses] = self._remembered[slots[misses]] = pairs[
                misses
            ] << 1 | self._stay_apart(prev_ids[misses], piece_ids[misses])
        return np.where(entries & 1, 0.0, math.inf)

    def _stay_apart(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Replay both merge histories (lowest cost first, leftmost on ties) and check that no merge spans the pair."""
        is_allowed = self._is_reachable[piece_ids]
        pending = np.arange(len(piece_ids))
        left = self._first_stage[prev_ids]
        right = self._first_stage[piece_ids]
        while len(pending):
            boundary_pair = self._tails[left] * self._size + self._heads[right]
            merge_index = np.searchsorted(self._merge_pairs, boundary_pair)
            boundary_cost = np.where(
                self._merge_pairs[merge_index] == boundary_pair,
                self._merge_costs[merge_index],
                math.inf,
            )
            left_cost = self._next_costs[left]
            right_cost = self._next_costs[right]
            merges_across = (boundary_cost < left_cost) & (boundary_cost <= right_cost)
            is_allowed[pending[merges_across]] = False
            is_active = ~merges_across & (np.minimum(left_cost, right_cost) < math.inf)
            left = left + (left_cost <= right_cost)
            right = right + (left_cost > right_cost)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_allowed


def _iter_merge_steps(
    text: str, vocab: Mapping[str, int], costs: Mapping[str, float]
) -> Iterator[tuple[int, int, float]]:
    symbols, min_cost = list(text), 0.0
    while min_cost < math.inf:
        pair_costs = [
            costs.get(left + right, math.inf) for left, right in pairwise(symbols)
        ]
        min_cost = min(pair_costs, default=math.inf)
        yield vocab[symbols[0]], vocab[symbols[-1]], min_cost
        if min_cost < math.inf:
            pos = pair_costs.index(min_cost)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
