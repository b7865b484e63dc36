"""Single-pass SentencePiece segmentation.

An Aho-Corasick automaton scans the text. At each position its output links list the pieces that end
there, and the Viterbi algorithm uses each of them to update that position's best score.

In a unigram model, a piece's score is its log probability. BPE scores are merge priorities and cannot be
meaningfully summed. Instead, the BPE segmentation is the unique one in which every adjacent pair is
stable: running BPE on the pair's text alone yields the same two pieces. For BPE, a transition therefore
scores zero if the pair is stable and is disallowed otherwise.
"""

import math
import struct
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

# Enum values for piece types and model types in the SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_MAX_KNOWN_PAIRS = 400_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in `pieces`, `scores` and `kinds`."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting any with user-defined or unused pieces, or whitespace as a suffix."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model_type = trainer.get(3, _UNIGRAM)
        space_as_suffix = trainer.get(24)
        kinds = [entry.get(3, NORMAL) for entry in entries]
        if (
            model_type not in (_UNIGRAM, _BPE)
            or space_as_suffix
            or not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces and ordinary pieces are supported."
            )
        pieces = [entry[1].decode() for entry in entries]
        scores = [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries]
        return cls(
            pieces,
            scores,
            kinds,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(3, True)),
        )


class PieceLattice:
    """Aho-Corasick automaton over a model's vocabulary, with Viterbi search for the best segmentation."""

    def __init__(self, model: PieceModel):
        self._model = model
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        self._priority = {
            piece: model.scores[piece_id] for piece, piece_id in vocab.items()
        }
        self._unknown_score = (
            0.0 if model.is_bpe else min(self._priority.values()) - _UNKNOWN_PENALTY
        )
        self._stable_pairs: dict[int, bool] = {}
        self._next: list[dict[str, int]] = [{}]
        terminal_nodes = {
            self._add(piece): piece_id for piece, piece_id in vocab.items()
        }
        # Each output is (piece id, length, score, link to the next shorter piece ending at the same position).
        self._failure, self._output = [0] * len(self._next), [None] * len(self._next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self._next[parent].items():
                self._failure[node] = (
                    self._follow(self._failure[parent], char) if parent else 0
                )
                self._output[node] = self._output[self._failure[node]]
                if (piece_id := terminal_nodes.get(node)) is not None:
                    score = 0.0 if model.is_bpe else model.scores[piece_id]
                    self._output[node] = (
                        piece_id,
                        len(model.pieces[piece_id]),
                        score,
                        self._output[node],
                    )
                queue.append(node)

    def _add(self, piece: str) -> int:
        node = 0
        for char in piece:
            node = self._next[node].setdefault(char, len(self._next))
            if node == len(self._next):
                self._next.append({})
        return node

    def _follow(self, node: int, char: str) -> int:
        while node and char not in self._next[node]:
            node = self._failure[node]
        return self._next[node].get(char, 0)

    def _survive_merging(self, *piece_ids: int) -> bool:
        """Return whether running BPE on the concatenated pieces reproduces the same pieces."""
        expected = [
            self._model.pieces[piece_id] if piece_id >= 0 else chr(~piece_id)
            for piece_id in piece_ids
        ]
        symbols = list("".join(expected))
        get_priority = self._priority.get
        priorities = [
            get_priority(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:], strict=False)
        ]
        while priorities and (max_priority := max(priorities)) > -math.inf:
            i = priorities.index(max_priority)
            symbols[i] += symbols.pop(i + 1)
            del priorities[i]
            if i:
                priorities[i - 1] = get_priority(symbols[i - 1] + symbols[i], -math.inf)
            if i < len(priorities):
                priorities[i] = get_priority(symbols[i] + symbols[i + 1], -math.inf)
        return symbols == expected

    def _may_follow(self, prev_id: int | None, piece_id: int) -> bool:
        cache_key = piece_id if prev_id is None else (2 * prev_id + 1 << 32) + piece_id
        is_stable = self._stable_pairs.get(cache_key)
        if is_stable is None:
            if len(self._stable_pairs) > _MAX_KNOWN_PAIRS:
                self._stable_pairs.clear()
            pair = (piece_id,) if prev_id is None else (prev_id, piece_id)
            is_stable = self._stable_pairs[cache_key] = self._survive_merging(*pair)
        return is_stable

    def best_path(self, text: str) -> list[int]:
        """Segment normalised text into piece ids. An out-of-vocabulary character is encoded as `~ord(char)`."""
        scores, last_ids, lengths = [0.0], [None], [0]
        node, is_unigram = 0, not self._model.is_bpe
        for char in text:
            node = self._next[node].get(char) or self._follow(node, char)
            output = self._output[node]
            best_score = -math.inf
            best_id = None
            best_length = 0
            unknown = (
                None
                if char in self._priority
                else (~ord(char), 1, self._unknown_score, None)
            )
            while output or unknown:
                if not output:
                    output, unknown = unknown, None
                piece_id, length, score, output = output
                if (path_score := scores[-length] + score) > best_score and (
                    is_unigram or self._may_follow(last_ids[-length], piece_id)
                ):
                    best_score = path_score
                    best_id = piece_id
                    best_length = length
            scores.append(best_score)
            last_ids.append(best_id)
            lengths.append(best_length)
        path, end = [], len(text)
        while end:
            path.append(last_ids[end])
            end -= lengths[end]
        return path[::-1]
