"""SentencePiece model: the piece vocabulary and the edge costs used to segment words."""

import struct
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.tasks import sizes_to_offsets
from footfall.llm.words import Words, strings_to_bytes, bytes_to_strings

# Piece type and model type enum values, as defined in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# The lattice aggregation copies whole paths, so its cost is quadratic in word length.
MAX_WORD_BYTES = 512
# A merge is encoded as rank * MAX_POSITIONS + its position in the word.
MAX_POSITIONS = 2 * MAX_WORD_BYTES

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 16


class Piece(NamedTuple):
    """A vocabulary entry. `text` uses a plain space for the model file's space marker (U+2581)."""

    text: str
    score: float = 0.0
    kind: int = NORMAL


class PieceModel:
    """A unigram or BPE model without text normalisation. A piece's id is its index in `pieces`."""

    def __init__(
        self, pieces: Sequence[Piece], kind: int = UNIGRAM, dummy_prefix: bool = True
    ):
        if kind not in (UNIGRAM, BPE) or any(
            piece.kind == USER_DEFINED for piece in pieces
        ):
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are supported"
            )
        self.pieces = list(pieces)
        self.kind = kind
        self.dummy_prefix = dummy_prefix

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local `.model` file. The file does not need to exist on the executors."""
        pieces, trainer, normaliser = [], {}, {}
        for field_number, value in _iter_protobuf_fields(Path(path).read_bytes()):
            if field_number == 1:
                piece = dict(_iter_protobuf_fields(value))
                (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
                text = piece[1].decode().replace("▁", " ")
                pieces.append(Piece(text, score, piece.get(3, NORMAL)))
            elif field_number in (2, 3):
                (trainer if field_number == 2 else normaliser).update(
                    _iter_protobuf_fields(value)
                )
        has_rules = normaliser.get(2)
        trims_spaces = normaliser.get(4, True)
        space_as_suffix = trainer.get(24)
        if has_rules or trims_spaces or space_as_suffix:
            raise ValueError(
                f"{path} rewrites text before encoding it, which is not supported"
            )
        return cls(pieces, trainer.get(3, UNIGRAM), bool(normaliser.get(3, 1)))

    def edges(self) -> pa.Table:
        """Return the `piece`, `id` and `cost` of every piece that can be a lattice edge.

        A unigram piece's cost is its negative log probability. A BPE piece has no probability, so
        its cost is the list of merges that build it, each encoding its rank and position as one
        integer. Greedy BPE always applies the earliest available merge, so it yields the path whose
        sorted merges are lexicographically smallest. Single characters need no merge and therefore
        no edge.
        """
        if self.kind == UNIGRAM:
            costs = {
                text: -self.pieces[piece_id].score
                for text, piece_id in self._ids.items()
            }
            cost_type = pa.float64()
        else:
            piece_merges = (
                (text, _compute_bpe_merges(text, self._ranks))
                for text in self._ids
                if len(text) > 1
            )
            costs = {
                text: merges
                for text, merges in piece_merges
                if len(merges) == len(text) - 1
            }
            cost_type = pa.list_(pa.int32())
        rows = [
            {"piece": text, "id": self._ids[text], "cost": costs[text]}
            for text in costs
        ]
        schema = pa.schema({"piece": pa.string(), "id": pa.int32(), "cost": cost_type})
        return pa.Table.from_pylist(rows, schema)

    @cached_property
    def unknown_cost(self) -> float:
        """Cost of an out-of-vocabulary character in a unigram model."""
        return _UNKNOWN_PENALTY - min(
            (self.pieces[n].score for n in self._ids.values()), default=0
        )

    def split(self, texts: pa.Array) -> Words:
        """Split texts at boundaries that no piece can span, which preserves the best path."""
        texts = texts.fill_null("")
        if self.dummy_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
            )
        content, offsets = strings_to_bytes(texts)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._may_cut[
            (content[:-1].astype(np.uint16) << 8) | content[1:]
        ]
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return Words.of(
            bytes_to_strings(content, splits), np.searchsorted(splits, offsets)
        )

    def segment_runs(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of words too long for the lattice, in linear time and memory."""
        get_last_lengths = (
            self._last_merged if self.kind == BPE else self._last_likeliest
        )
        paths = []
        for word in words.to_pylist():
            lengths = get_last_lengths(word)
            path = []
            stop = len(word)
            while stop:
                piece = word[stop - lengths[stop] : stop]
                path.append(self._ids[piece] if len(piece) > 1 else -1 - ord(piece))
                stop -= len(piece)
            paths.append(path[::-1])
        return self.spell_out(pa.array(paths, pa.list_(pa.int32())))

    def spell_out(self, paths: pa.ListArray) -> pa.ListArray:
        """Expand single characters in `paths`, encoded as -1 - code point, into their piece ids."""
        steps = paths.flatten().dictionary_encode()
        ids = [
            [n] if n >= 0 else self._character_ids(chr(-1 - n))
            for n in steps.dictionary.to_pylist()
        ]
        return concat_selected_lists(
            pa.array(ids, pa.list_(pa.int32())), steps.indices, _get_list_offsets(paths)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self.pieces))
        content, offsets = strings_to_bytes(
            self._surfaces.take(np.where(is_valid, flat_ids, len(self.pieces)))
        )
        spans = pairwise(offsets[_get_list_offsets(ids)])
        texts = (
            content[start:stop].tobytes().decode(errors="replace")
            for start, stop in spans
        )
        texts = [
            text.removeprefix(" ") if self.dummy_prefix else text for text in texts
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece.text: n for n, piece in enumerate(self.pieces) if piece.kind == NORMAL
        }

    @cached_property
    def _ranks(self) -> dict[str, int]:
        scores = sorted({piece.score for piece in self.pieces}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        return {
            text: rank_by_score[self.pieces[n].score] for text, n in self._ids.items()
        }

    @cached_property
    def _endings(self) -> set[str]:
        return {text[start:] for text in self._ids for start in range(len(text))}

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        return {
            int(piece.text[1:-1], 16): n
            for n, piece in enumerate(self.pieces)
            if piece.kind == BYTE
        }

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes of each piece, followed by a fallback entry for invalid ids."""
        unknown = " ⁇ ".encode()
        by_kind = {UNKNOWN: unknown, CONTROL: b""}
        surfaces = [
            by_kind.get(piece.kind, piece.text.encode()) for piece in self.pieces
        ]
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        return pa.array([*surfaces, unknown], pa.binary())

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Mask of the byte pairs that are safe to split: those not inside a character or piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for text in self._ids:
            for pair in pairwise(text.encode()):
                can_split[pair] = False
        return can_split.ravel()

    def _arriving(self, word: str, stop: int) -> list[str]:
        """Return the pieces ending at `stop`, longest first. Any character counts as a piece."""
        matches, start = [word[stop - 1]], stop - 2
        while start >= 0 and (suffix := word[start:stop]) in self._endings:
            if suffix in self._ids:
                matches.append(suffix)
            start -= 1
        return matches[::-1]

    def _last_likeliest(self, word: str) -> array:
        """Return the last piece's length on each prefix's Viterbi path; ties prefer the longest."""

        def path_cost(piece: str) -> float:
            in_vocab = piece in self._ids
            cost = (
                -self.pieces[self._ids[piece]].score if in_vocab else self.unknown_cost
            )
            return costs[-len(piece)] + cost

        costs, lengths = array("d", [0]), array("H", [0])
        for stop in range(1, len(word) + 1):
            best = min(self._arriving(word, stop), key=path_cost)
            costs.append(path_cost(best))
            lengths.append(len(best))
        return lengths

    def _last_merged(self, word: str) -> array:
        """Return the last piece's length in the greedy BPE segmentation of each prefix.

        BPE yields the unique sequence in which every adjacent pair of pieces is also the BPE
        segmentation of its own text, so exactly one candidate piece is compatible with the path it
        extends.
        """

        @lru_cache(_PAIR_CACHE_SIZE)
        def is_valid_pair(left: str, right: str) -> bool:
            merged = {
                merge % MAX_POSITIONS
                for merge in _compute_bpe_merges(left + right, self._ranks)
            }
            return merged == set(range(1, len(left + right))) - {len(left)}

        lengths = array("H", [0])
        for stop in range(1, len(word) + 1):
            for piece in self._arriving(word, stop):
                start = stop - len(piece)
                if len(piece) == 1 or is_valid_pair(
                    word[start - lengths[start] : start], piece
                ):
                    lengths.append(len(piece))
                    break
        return lengths

    def _character_ids(self, character: str) -> list[int]:
        if character in self._ids:
            return [self._ids[character]]
        if self._byte_ids:
            return [self._byte_ids[byte] for byte in character.encode()]
        return [next(n for n, piece in enumerate(self.pieces) if piece.kind == UNKNOWN)]


def concat_selected_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by `indices` within each range of consecutive `offsets`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        _get_list_offsets(selected)[offsets], selected.flatten()
    )


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _compute_bpe_merges(text: str, ranks: dict[str, int]) -> list[int]:
    """Return the BPE merges for a short text, in the order they are applied."""
    splits, merges = list(range(len(text) + 1)), []
    while len(splits) > 2:
        pairs = (
            (text[start:stop], pos)
            for start, pos, stop in zip(splits, splits[1:], splits[2:])
        )
        candidates = [
            ranks[pair] * MAX_POSITIONS + pos for pair, pos in pairs if pair in ranks
        ]
        if not candidates:
            break
        merges.append(min(candidates))
        splits.remove(merges[-1] % MAX_POSITIONS)
    return merges


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        start = position
        while message[position] & 0x80:
            position += 1
        position += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:position])
        )

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
