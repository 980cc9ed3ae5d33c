"""A SentencePiece model as a weighted transducer from text to ids, over the tropical (min, +) semiring.

Three transducers are composed. The *normaliser* is deterministic, so it maps a text to a single path. The
*lexicon* is a trie that consumes a piece, emits its id and returns to the root; out-of-vocabulary characters
have byte fallback arcs. The *grammar* weights each piece given the previous piece.

Composing them with an input gives a lattice whose shortest path is the encoding. Composition and search are
vectorised across a batch of inputs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays
from shelfcast.llm.chunks import ChunkEncoder, byte_pair_indices
from shelfcast.llm.piece_grammars import MergeGrammar, UnigramGrammar
from shelfcast.llm.piece_model import ModelType, PieceType, PieceModel

SPACE_MARKER = "\u2581"
WORD_CACHE_SIZE = 100_000

_NO_PIECE = -1
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


class Normaliser:
    """Applies the model's character normalisation rules, then its whitespace rules."""

    def __init__(self, model: PieceModel):
        self._model = model
        if model.rewrites:
            # The rules are stored as a double-array trie, followed by its null-terminated replacement strings.
            trie_size = int.from_bytes(model.rewrites[:4], "little")
            units = np.frombuffer(model.rewrites, "<u4", trie_size // 4, 4).astype(
                np.int64
            )
            self._units = units.tolist()
            self._outputs = model.rewrites[4 + trie_size :]
            self._jumps = (units >> 10 << ((units & 0x200) >> 6)).tolist()
            self._rewrite = lru_cache(WORD_CACHE_SIZE)(self._longest_matches)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the normalised texts, which is the form that decoding reproduces."""
        if self._model.rewrites:
            word_lists = (
                text.split(b" ") for text in arrays.as_bytes(texts).to_pylist()
            )
            texts = pa.array(
                (b" ".join(map(self._rewrite, words)) for words in word_lists),
                pa.large_binary(),
            )
        texts = texts.cast(pa.large_string())
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(
                pc.utf8_rtrim(pc.utf8_ltrim(texts, " "), f" {SPACE_MARKER}"), "  +", " "
            )
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _longest_matches(self, word: bytes) -> bytes:
        normalised, start = bytearray(), 0
        while start < len(word):
            state = self._jumps[0]
            replacement = word[start : start + 1]
            end = start + 1
            for pos in range(start, len(word)):
                state ^= word[pos]
                unit = self._units[state]
                if unit & 0x800000FF != word[pos]:
                    break
                state ^= self._jumps[state]
                if unit & 0x100:
                    offset = self._units[state] & 0x7FFFFFFF
                    replacement = self._outputs[offset : self._outputs.index(0, offset)]
                    end = pos + 1
            normalised += replacement
            start = end
        return bytes(normalised)


class PieceTrie:
    """A byte-level trie of the pieces, with the model's space marker replaced by a plain space.

    States are numbered in breadth-first order, so a state's children are consecutive. Each state has a bitmap of
    its outgoing bytes, and a child is located by a popcount of the bits below that of its byte.
    """

    def __init__(self, vocab: dict[bytes, int], byte_ids: list[int]):
        prefixes = {
            surface[:length] for surface in vocab for length in range(len(surface) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        arcs = np.array(
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in states if prefix],
            np.uint64,
        )
        self._masks = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(self._masks, arcs >> 6, np.uint64(1) << (arcs & 63))
        self._first_successors = 1 + arrays.lengths_to_offsets(
            np.bitwise_count(self._masks)
        )
        self._outputs = np.array(
            [vocab.get(prefix, _NO_PIECE) for prefix in states], np.int32
        )
        self._byte_ids = np.array(byte_ids, np.int32)
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for surface in vocab for pair in pairwise(surface)}:
            self._separable[pair] = False

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the character boundaries that no piece spans. Every lattice path passes through them."""
        return self._separable.ravel()[byte_pair_indices(data)]

    def compose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting byte offset and output piece id of every arc in the strings' lattices."""
        is_char_start = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_char_start) - 1
        char_in_vocab = np.zeros(np.count_nonzero(is_char_start), bool)
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False

        arcs = []
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            mask_indices = states << 2 | next_bytes >> 6
            bits = self._masks[mask_indices] << (63 - (next_bytes & 63))
            matched = np.flatnonzero(bits.view(np.int64) < 0)
            starts = starts[matched]
            states = (
                self._first_successors[mask_indices[matched]]
                + np.bitwise_count(bits[matched])
                - 1
            )
            accepting = np.flatnonzero(self._outputs[states] != _NO_PIECE)
            arc_starts = starts[accepting]
            arcs.append((arc_starts, self._outputs[states[accepting]]))
            char_in_vocab[
                char_indices[arc_starts][
                    char_indices[arc_starts] == char_indices[arc_starts + depth]
                ]
            ] = True
            depth += 1
            can_extend = is_interior[starts + depth]
            starts = starts[can_extend]
            states = states[can_extend]
        fallback_starts = np.flatnonzero(~char_in_vocab[char_indices])
        starts, piece_ids = zip(
            *arcs, (fallback_starts, self._byte_ids[data[fallback_starts]]), strict=True
        )
        return np.concatenate(starts), np.concatenate(piece_ids)


class PieceTransducer:
    """Encodes and decodes batches of texts."""

    def __init__(self, model: PieceModel):
        self._model = model
        piece_types = np.array([piece.kind for piece in model.pieces])
        surfaces = [
            piece.text.replace(SPACE_MARKER, " ").encode() for piece in model.pieces
        ]
        self.normaliser = Normaliser(model)
        self._lexicon = PieceTrie(
            {
                surfaces[id_]: id_
                for id_ in np.flatnonzero(piece_types == PieceType.NORMAL)
            },
            model.byte_ids,
        )
        self._grammar = (
            MergeGrammar(model)
            if model.algorithm == ModelType.BPE
            else UnigramGrammar(model)
        )
        self._chunks = ChunkEncoder(self._lexicon.cuts, self.shortest_paths)
        self._opens_word = (piece_types == PieceType.NORMAL) & [
            surface.startswith(b" ") for surface in surfaces
        ]
        self.is_fallback = piece_types == PieceType.BYTE

        for id_ in np.flatnonzero(piece_types != PieceType.NORMAL):
            surfaces[id_] = (
                model.unknown_text.encode()
                if piece_types[id_] == PieceType.UNKNOWN
                else b""
            )
        for byte, id_ in enumerate(model.byte_ids):
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array([len(surface) for surface in surfaces])

    def encode(self, normalised: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts already processed by ``normaliser``, returning the flattened ids and per-text offsets."""
        if self._model.adds_leading_space:
            data, offsets = arrays.unpack_bytes(normalised)
            is_nonempty = np.diff(offsets) > 0
            prefixed = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            normalised = arrays.pack_bytes(
                prefixed, offsets + arrays.lengths_to_offsets(is_nonempty)
            )
        return self._chunks.encode(normalised)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids into texts. Each invalid UTF-8 byte is replaced with one U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(f"ids must be from 0 to {len(self._surfaces) - 1}")
        data, piece_offsets = arrays.unpack_bytes(self._surfaces.take(ids))
        starts = piece_offsets[offsets[:-1]]
        ends = piece_offsets[offsets[1:]]
        if self._model.adds_leading_space or self._model.squeezes_spaces:
            is_nonempty = ends > starts
            starts[is_nonempty] += self._opens_word[
                ids[
                    np.searchsorted(piece_offsets, starts[is_nonempty], side="right")
                    - 1
                ]
            ]
        raw_bytes = data.tobytes()
        texts = [
            _decode_utf8(raw_bytes[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]
        return pa.array(texts, pa.large_string())

    def shortest_paths(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids on the shortest path through each string's lattice, and the per-string offsets.

        Lattices are acyclic, so a single left-to-right Viterbi pass suffices. One state per position is enough: a
        unigram grammar ignores the previous piece, and under a merge grammar only one piece can end a prefix.
        """
        data, offsets = arrays.unpack_bytes(strings)
        starts, piece_ids = self._lexicon.compose(data, offsets)
        string_indices = arrays.owners(offsets)[starts]
        positions = starts - offsets[string_indices]
        order = np.argsort(
            positions.astype(np.min_scalar_type(positions.max(initial=0))),
            kind="stable",
        )
        # A string of n bytes has n + 1 states.
        state_offsets = offsets + np.arange(len(offsets))
        sources = (starts + string_indices)[order]
        piece_ids = piece_ids[order]
        targets = sources + self._lengths[piece_ids]

        distances = np.full(state_offsets[-1], np.inf)
        distances[state_offsets[:-1]] = 0.0
        # Byte pieces never merge, so one serves as the start-of-string sentinel.
        best_pieces = np.full(state_offsets[-1], self._model.byte_ids[0], np.int32)
        for start, end in pairwise(arrays.run_offsets(positions[order]).tolist()):
            source = sources[start:end]
            target = targets[start:end]
            piece = piece_ids[start:end]
            new_distances = distances[source] + self._grammar.weigh(
                best_pieces[source], piece
            )
            (improved,) = (new_distances < distances[target]).nonzero()
            distances[target[improved]], best_pieces[target[improved]] = (
                new_distances[improved],
                piece[improved],
            )

        is_start, on_path = np.zeros((2, state_offsets[-1]), bool)
        is_start[state_offsets[:-1]] = True
        states = state_offsets[1:] - 1
        while len(states := states[~is_start[states]]):
            on_path[states] = True
            states = states - self._lengths[best_pieces[states]]
        return best_pieces[on_path], arrays.lengths_to_offsets(on_path)[state_offsets]


@lru_cache(maxsize=1)
def compile_transducer(content: bytes) -> PieceTransducer:
    """Compile a transducer from the bytes of a ``.model`` file. The result is cached in each Python worker."""
    return PieceTransducer(PieceModel.parse(content))


def _decode_utf8(raw_bytes: bytes) -> str:
    try:
        return raw_bytes.decode()
    except UnicodeDecodeError:
        return raw_bytes.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
