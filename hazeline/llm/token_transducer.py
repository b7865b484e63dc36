"""A BPE tokenizer with an end-of-word suffix, compiled into a deterministic transducer that counts tokens.

A state holds the character class of the current word and its pending bytes, whose tokenization could still
change. A transition consumes one character and emits the number of tokens it finalizes. The vocabulary bounds
how far back a merge can reach, so the state space is finite. It is far too large to enumerate, so transitions
are compiled lazily and cached in a table of bounded size.

A *state map* describes the effect of a text segment on the transducer. Whitespace resets every state to the
start state, so a map needs no per-state entries. It stores the segment's `head`, up to its first whitespace,
plus the token count and exit state of the remainder. State map composition is associative.
"""

import json
import re
import unicodedata
from array import array
from os.path import commonprefix

import numpy as np
from tokenizers import Tokenizer, models, normalizers

from hazeline.llm import arrays

# Pre-tokenization pattern that supported tokenizers use to split text into words.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = frozenset(_WORD_PATTERN.split("|")[:7])
_CONTRACTION_PREFIXES = frozenset(word[:2] for word in _CONTRACTIONS if len(word) > 2)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# A state name is one of these character classes followed by the pending bytes.
_SPACE, _DIGIT, _LETTER, _OTHER, _APOSTROPHE = "sdloa"
_START_STATE = _SPACE
# Like a special token, a digit between spaces ends the preceding word and counts as exactly one token.
_SPECIAL_TOKEN_PLACEHOLDER = " 0 "

_CODE_POINT_BITS = 21
_COUNT_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_INITIAL_TABLE_BITS = 16
_SCALAR_LANE_THRESHOLD = 24

# If `synced` is false, the segment has no whitespace and the head spans all of it.
STATE_MAP_DTYPE = np.dtype(
    [
        ("head_start", np.int64),
        ("head_end", np.int64),
        ("synced", np.int64),
        ("tokens", np.int64),
        ("exit", np.int64),
    ]
)


def check_compilable(tokenizer_json: str) -> None:
    """Raise ValueError unless the transducer supports the tokenizer's normalization, splitting and merge rules."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    expected_steps = [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ]
    if not (
        model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and len(steps) == len(expected_steps)
        and all(
            step | expected == step
            for step, expected in zip(steps, expected_steps, strict=True)
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only lower-casing, byte-level BPE tokenizers with a word-end suffix can be compiled."
        )


class _TransitionRules:
    """Computes individual transitions from the tokenizer's character classes, vocabulary and merges."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self._unfinished = models.BPE(model["vocab"], merges)
        subwords = {
            token.removesuffix(model["end_of_word_suffix"]) for token in model["vocab"]
        }
        self._token_starts = {
            token[:end] for token in subwords for end in range(1, len(token) + 1)
        }
        self._finished = self._tokenizer.model
        self._symbols = {}

    def _classify(self, char: str) -> tuple[str, str]:
        """Return a normalized character's class and bytes, using the tokenizer to match its Unicode version."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        if not (pieces := split(char)):
            return _SPACE, ""
        char_class = (
            _DIGIT
            if len(split(2 * char)) == 2
            else _LETTER if len(split("a" + char)) == 1 else _OTHER
        )
        return char_class, pieces[0][0]

    def _finish(self, word: str) -> int:
        return len(self._finished.tokenize(word)) if word else 0

    def _settle(self, word: str) -> tuple[int, str]:
        """Return the number of finalized leading tokens in a partial word, and the bytes still pending.

        A token is final if it is the same wherever the word's last token begins.
        """
        if word in self._token_starts:
            return 0, word
        prefixes = [
            word[:end]
            for end in range(1, len(word))
            if word[end:] in self._token_starts
        ]
        finalized = commonprefix(
            [
                [token.value for token in self._unfinished.tokenize(prefix)]
                for prefix in prefixes
            ]
        )
        return len(finalized), word[sum(map(len, finalized)) :]

    def _read(self, state: str, char_class: str, char_bytes: str) -> tuple[str, int]:
        word_class, word, emitted = state[0], state[1:], 0
        if word_class == _APOSTROPHE:
            if word + char_bytes in _CONTRACTIONS:
                return _START_STATE, self._finish(word + char_bytes)
            if char_bytes and word + char_bytes in _CONTRACTION_PREFIXES:
                return state + char_bytes, 0
            word_class, word, emitted = (
                (_OTHER, word, 0)
                if word == "'"
                else (_LETTER, word[1:], self._finish("'"))
            )
        if char_class in (_SPACE, _DIGIT):
            return _START_STATE, emitted + self._finish(word) + self._finish(char_bytes)
        if char_class != word_class:
            emitted, word = emitted + self._finish(word), ""
            if char_bytes == "'":
                return _APOSTROPHE + char_bytes, emitted
        num_finalized, word = self._settle(word + char_bytes)
        return char_class + word, emitted + num_finalized

    def transition(self, state: str, char: str) -> tuple[str, int]:
        """Return the next state and the number of tokens emitted."""
        if char not in self._symbols:
            self._symbols[char] = list(
                map(self._classify, self._tokenizer.normalizer.normalize_str(char))
            )
        emitted = 0
        for char_class, char_bytes in self._symbols[char]:
            state, token_count = self._read(state, char_class, char_bytes)
            emitted += token_count
        return state, emitted


class TokenTransducer:
    """Runs many text segments through a hash table of compiled transitions using vectorized lookups."""

    def __init__(self, tokenizer_json: str, max_transitions: int = 900_000):
        self._rules = _TransitionRules(tokenizer_json)
        self._max_transitions = max_transitions
        special_tokens = sorted(
            (token["content"] for token in json.loads(tokenizer_json)["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._clear()

    def _clear(self) -> None:
        self.state_names, self._state_numbers, self._transitions = (
            [_START_STATE],
            {_START_STATE: 0},
            0,
        )
        self._make_table(_INITIAL_TABLE_BITS)

    def _make_table(self, bits: int) -> None:
        self._bits, self._keys, self._steps = (
            bits,
            array("q", [-1]) * (1 << bits),
            array("q", [0]) * (1 << bits),
        )

    def trim(self) -> None:
        """Clear the transition cache if it exceeds its size limit, which invalidates existing state IDs."""
        if self._transitions > self._max_transitions:
            self._clear()

    def state_number(self, name: str) -> int:
        """Return a state's process-local ID, assigning one if needed. Only names are stable across processes."""
        state_id = self._state_numbers.setdefault(name, len(self.state_names))
        if state_id == len(self.state_names):
            self.state_names.append(name)
        return state_id

    def tape(self, text: str) -> str:
        """Build the input tape: replace special tokens, normalize to NFC and pad both ends with a space."""
        text = self._specials.sub(_SPECIAL_TOKEN_PLACEHOLDER, text)
        return f" {text if unicodedata.is_normalized('NFC', text) else normalizers.NFC().normalize_str(text)} "

    def _slot(self, key: int) -> int:
        keys = self._keys
        slot = (key * _HASH_MULTIPLIER & 0xFFFFFFFFFFFFFFFF) >> (64 - self._bits)
        while keys[slot] != key and keys[slot] >= 0:
            slot -= 1
        return slot

    def _step(self, key: int) -> int:
        """Look up or compile the packed (next state, token count) for a packed (state, code point) key."""
        slot = self._slot(key)
        if self._keys[slot] == key:
            return self._steps[slot]
        state, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        next_state_name, token_count = self._rules.transition(
            self.state_names[state], chr(code_point)
        )
        step = self.state_number(next_state_name) << _COUNT_BITS | token_count
        self._keys[slot], self._steps[slot] = key, step
        self._transitions += 1
        if 4 * self._transitions > len(self._keys):
            entries = zip(self._keys, self._steps, strict=True)
            self._make_table(self._bits + 1)
            for entry_key, entry_step in entries:
                if entry_key >= 0:
                    slot = self._slot(entry_key)
                    self._keys[slot], self._steps[slot] = entry_key, entry_step
        return step

    def _step_all(self, keys: np.ndarray) -> np.ndarray:
        """Vectorized `_step`: probe the table for all keys at once."""
        table_keys = np.frombuffer(self._keys, np.int64)
        slots = (
            keys.view(np.uint64) * np.uint64(_HASH_MULTIPLIER)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
        mismatched = probing = np.flatnonzero(table_keys.take(slots) != keys)
        while len(probing := probing[table_keys[slots[probing]] >= 0]):
            slots[probing] -= 1
            probing = probing[table_keys[slots[probing]] != keys[probing]]
        steps = np.frombuffer(self._steps, np.int64).take(slots)
        misses = mismatched[table_keys[slots[mismatched]] < 0]
        steps[misses] = list(map(self._step, keys[misses].tolist()))
        return steps

    def _run(
        self, tape: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Process tape ranges from the given initial states and return their exit states and token counts."""
        order = np.argsort(starts - ends, kind="stable")
        starts = starts[order]
        ends = ends[order]
        states = states[order]
        token_counts = np.zeros(len(order), np.int64)
        neg_lengths, offset = starts - ends, 0
        while (
            num_lanes := np.searchsorted(neg_lengths, -offset)
        ) > _SCALAR_LANE_THRESHOLD:
            steps = self._step_all(
                states[:num_lanes] << _CODE_POINT_BITS
                | tape[offset:].take(starts[:num_lanes])
            )
            states[:num_lanes] = steps >> _COUNT_BITS
            token_counts[:num_lanes] += steps & (1 << _COUNT_BITS) - 1
            offset += 1
        for lane in range(num_lanes):
            state, emitted = int(states[lane]), 0
            for code_point in tape[starts[lane] + offset : ends[lane]].tolist():
                state, count = divmod(
                    self._step(state << _CODE_POINT_BITS | code_point), 1 << _COUNT_BITS
                )
                emitted += count
            states[lane], token_counts[lane] = state, token_counts[lane] + emitted
        results = np.empty((2, len(order)), np.int64)
        results[:, order] = states, token_counts
        return results

    def _compose(
        self, tape: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compose the state maps of adjacent segments pairwise."""
        composed = right.copy()
        synced = np.flatnonzero(left["synced"])
        composed["head_start"] = left["head_start"]
        left = left.take(synced)
        right = right.take(synced)
        states, token_counts = self._run(
            tape, right["head_start"], right["head_end"], left["exit"]
        )
        left["tokens"] += token_counts + right["tokens"]
        left["exit"] = np.where(right["synced"], right["exit"], states)
        composed.put(synced, left)
        return composed

    def scan(
        self, tape: np.ndarray, maps: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compose each map with its predecessors in its sequence, using a log-depth Brent-Kung prefix scan."""
        maps = maps.copy()
        pos = arrays.concat_ranges(1, np.diff(offsets))
        strides = [1 << level for level in range(int(pos.max()).bit_length() - 1)]
        up_sweep = ((stride, pos % (2 * stride) == 0) for stride in strides)
        down_sweep = (
            (stride, (pos % (2 * stride) == stride) & (pos > stride))
            for stride in reversed(strides)
        )
        for stride, mask in (*up_sweep, *down_sweep):
            targets = np.flatnonzero(mask)
            maps.put(
                targets,
                self._compose(tape, maps.take(targets - stride), maps.take(targets)),
            )
        return maps

    def state_maps(
        self, tape: np.ndarray, offsets: np.ndarray, chunk_chars: int
    ) -> np.ndarray:
        """Return the state map of each non-empty segment delimited by `offsets`.

        Segments are split into chunks, which are processed in one vectorized pass and then composed.
        """
        chunk_counts = -(-np.diff(offsets) // chunk_chars)
        starts = np.repeat(
            offsets[:-1], chunk_counts
        ) + chunk_chars * arrays.concat_ranges(0, chunk_counts)
        ends = np.minimum(starts + chunk_chars, np.repeat(offsets[1:], chunk_counts))
        spaces = np.append(
            np.flatnonzero((tape == ord(" ")) | (tape == ord("\n"))), len(tape)
        )
        first_space = spaces[np.searchsorted(spaces, starts)]
        maps = np.zeros(len(starts), STATE_MAP_DTYPE)
        maps["head_start"], maps["head_end"] = starts, np.minimum(first_space + 1, ends)
        maps["synced"] = first_space < ends
        maps["exit"], maps["tokens"] = self._run(
            tape, maps["head_end"], ends, maps["exit"]
        )
        chunk_offsets = arrays.lengths_to_offsets(chunk_counts)
        return self.scan(tape, maps, chunk_offsets)[chunk_offsets[1:] - 1]
