"""Ragged data inside tasks. Many strings or lists are one flat array and the `bounds` between them."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# What a slot of a `WordMemo` can hold. The last byte of a key is the word's length.
_KEY_BYTES = 24
_IDS_PER_SLOT = 10


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first entry, and each that differs from the one before it in some column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for values in columns:
        heads[1:] |= values[1:] != values[:-1]
    return heads


def mix_bits(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers. Different numbers stay different."""
    mixed = values * np.uint64(_GOLDEN_RATIO * (2 * seed + 1) % 2**64)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings and their bounds. A null is an empty string."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_python_strings(strings: pa.Array) -> list[str]:
    """Strings as Python text. A null is empty, and bytes that are not UTF-8 become U+FFFD."""
    encoded = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts and their bounds."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists and their bounds. A null is an empty list."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of `data` between the bounds, without copying it."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The pieces of `values` between the bounds, as lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_padded_matrix(
    values: np.ndarray, bounds: np.ndarray, width: int, fill: int = 0
) -> np.ndarray:
    """The pieces of `values` as the rows of a matrix, each filled up or cut to `width`."""
    rows = sliding_window_view(np.pad(values, (0, width)), width)[bounds[:-1]]
    return np.where(
        np.arange(width) < np.diff(bounds)[:, None], rows, values.dtype.type(fill)
    )


def sliding_uint64_keys(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as numbers that sort as the bytes do."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=1).astype(np.uint64)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut a stream that is sorted by `keys` into batches of about `rows` rows that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            joined = pa.concat_batches([*held, batch.slice(start, rows)])
            last_group = np.flatnonzero(
                mark_run_starts(*(joined[key].to_numpy() for key in keys))
            )[-1]
            if last_group:
                yield joined.slice(0, last_group)
            held = [joined.slice(last_group)]
    yield from held


class WordEncodingCache:
    """Encodes texts word by word, and remembers the ids of short words in a table of fixed size.

    A word has one slot, and displaces whatever was there. `encode_words` gives the ids of each word as a list.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        slot_bits: int = 21,
    ):
        self._encode_words = encode_words
        self._shift = np.uint64(64 - slot_bits)
        self._keys = np.zeros((1 << slot_bits, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((1 << slot_bits, _IDS_PER_SLOT), np.int32)

    def _look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The ids of distinct words as bytes, the known ones first, and where each word stands among these."""
        data, bounds = to_byte_buffer(words)
        spelled = to_padded_matrix(data, bounds, _KEY_BYTES)
        is_short = np.diff(bounds) < _KEY_BYTES
        spelled[:, -1] = np.diff(bounds)
        keys = spelled.view(np.uint64)
        slots = (
            mix_bits(mix_bits(mix_bits(keys[:, 0]) + keys[:, 1]) + keys[:, 2])
            >> self._shift
        ).view(np.int64)
        differing = self._keys.take(slots, axis=0) ^ keys
        is_known = is_short & (differing[:, 0] | differing[:, 1] | differing[:, 2] == 0)
        known = np.flatnonzero(is_known)
        new = np.flatnonzero(~is_known)
        held = self._ids.take(slots[known], axis=0)
        remembered = to_binary_array(
            held[held >= 0], 4 * lengths_to_offsets(np.count_nonzero(held >= 0, axis=1))
        )

        ids, id_bounds = flatten_lists(
            pa.array(
                self._encode_words(to_python_strings(words.take(new))),
                pa.list_(pa.int32()),
            )
        )
        fitting = np.flatnonzero(is_short[new] & (np.diff(id_bounds) <= _IDS_PER_SLOT))
        taken, first = np.unique(slots[new[fitting]], return_index=True)
        self._keys[taken] = keys[new[fitting[first]]]
        self._ids[taken] = to_padded_matrix(
            ids.to_numpy(), id_bounds, _IDS_PER_SLOT, fill=-1
        )[fitting[first]]
        places = np.empty(len(words), np.int32)
        places[np.concatenate([known, new])] = np.arange(len(words))
        return (
            pa.concat_arrays(
                [remembered, to_binary_array(ids.to_numpy(), 4 * id_bounds)]
            ),
            places,
        )

    def encode(
        self, data: np.ndarray, bounds: np.ndarray, may_cut: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and their bounds. `may_cut` marks the bytes that no token can reach from the left."""
        cuts = np.append(may_cut, True)
        cuts[bounds] = True
        word_bounds = np.flatnonzero(cuts)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        encoded, places = self._look_up(words.dictionary)
        ids, id_bounds = to_byte_buffer(
            encoded.take(places.take(words.indices.to_numpy()))
        )
        return ids.view(np.int32), id_bounds[np.searchsorted(word_bounds, bounds)] // 4
