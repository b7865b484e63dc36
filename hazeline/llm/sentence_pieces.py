"""Encode text as SentencePiece ids and decode it, without a shuffle.

The `sentencepiece` library is used only to normalise the text. `PieceLattice` performs the segmentation.
"""

import codecs
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from hazeline.llm import arrays
from hazeline.llm.corpus import cache_per_worker, configure_session
from hazeline.llm.piece_lattice import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceLattice,
    PieceModel,
)

# SentencePiece's space marker, and the text it decodes an unknown piece to.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "


def _surface(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {
        NORMAL: piece.replace(_SPACE_MARK, " "),
        UNKNOWN: _UNKNOWN_TEXT,
        CONTROL: "",
    }[kind].encode()


class PieceCodec:
    """Per-worker batch encoder and decoder."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._normalize = SentencePieceProcessor(model_proto=content).normalize
        self._lattice, self._memo = PieceLattice(model), arrays.WordEncodingCache(
            self._encode_words, slot_bits=20
        )
        surfaces = list(map(_surface, model.pieces, model.kinds))
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._byte_ids = {
            surfaces[piece_id][0]: piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == BYTE
        }
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._opens_with_space = np.array(
            [model.adds_space and piece[0] == _SPACE_MARK for piece in model.pieces]
        )
        # Two characters that are never adjacent in a piece always form a piece boundary, so text can be split there.
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece, kind in zip(model.pieces, model.kinds, strict=True):
            for pair in pairwise(piece.encode() if kind == NORMAL else b""):
                can_split[pair] = False
        self._apart = can_split.ravel()
        codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        for path in map(self._lattice.best_path, words):
            yield (
                path
                if min(path) >= 0
                else [piece_id for piece in path for piece_id in self._spell_out(piece)]
            )

    def _spell_out(self, piece: int) -> list[int]:
        if piece >= 0:
            return [piece]
        return (
            [self._byte_ids[byte] for byte in chr(~piece).encode()]
            if self._byte_ids
            else [self._unknown_id]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids."""
        normalized = [
            self._normalize(text).encode() for text in arrays.to_python_strings(texts)
        ]
        data, bounds = arrays.to_byte_buffer(pa.array(normalized, pa.large_binary()))
        ids, bounds = self._memo.encode(
            data, bounds, self._apart[np.roll(data, 1).astype(np.uint16) << 8 | data]
        )
        if not self._byte_ids:
            text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
            keep_mask = (ids != self._unknown_id) | arrays.mark_run_starts(
                ids, text_idx
            )
            ids = ids[keep_mask]
            bounds = arrays.lengths_to_offsets(keep_mask)[bounds]
        return arrays.to_list_array(ids, bounds)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        values, bounds = arrays.flatten_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_bounds = arrays.to_byte_buffer(self._surfaces.take(ids))
        starts = piece_bounds[bounds[:-1]]
        ends = piece_bounds[bounds[1:]]
        is_nonempty = starts < ends
        first_piece_idx = (
            np.searchsorted(piece_bounds, starts[is_nonempty], "right") - 1
        )
        starts[is_nonempty] += self._opens_with_space[ids[first_piece_idx]]
        texts = [
            str(data[start:end], "utf-8", "replace_each_byte")
            for start, end in zip(starts, ends, strict=True)
        ]
        return pa.array(texts, pa.string())


class SentencePieces:
    """Column functions for a SentencePiece model. Each value is processed independently of other rows and columns."""

    def __init__(self, spark: SparkSession, model_path: str):
        content = Path(model_path).read_bytes()
        PieceModel.parse(content)
        self._codec: Callable[[], PieceCodec] = cache_per_worker(
            configure_session(spark), content, PieceCodec
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as piece ids, without BOS or EOS ids. Null or empty text gives an empty list.

        Out-of-vocabulary characters use byte fallback if the model supports it. Otherwise each run of them
        becomes one unknown piece. Ties between paths are broken in favour of the longest final piece.
        """
        get_codec = self._codec

        @arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return get_codec().encode(texts)

        return encode_pieces(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to normalised text; "▁" becomes a space. A null or empty list gives an empty string.

        Control ids produce no output, null or out-of-vocabulary ids decode as the unknown piece, and
        each invalid UTF-8 byte is replaced with U+FFFD.
        """
        get_codec = self._codec

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return decode_pieces(ids)

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `piece_ids`, `n_pieces`, and whether the ids decode back to its `text`.

        Null text is treated as empty, so its `exact_round_trip` is true. Document ids are passed through
        unchanged, including nulls and duplicates. Other columns are ignored.
        """
        get_codec = self._codec

        def encode_and_check(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = get_codec().encode(batch["text"])
                exact_round_trip = pc.equal(
                    get_codec().decode(ids), batch["text"].fill_null("")
                )
                columns = [
                    batch["doc_id"],
                    ids,
                    ids.value_lengths().cast(pa.int64()),
                    exact_round_trip,
                ]
                yield pa.record_batch(
                    columns,
                    names=["doc_id", "piece_ids", "n_pieces", "exact_round_trip"],
                )

        schema = (
            "doc_id long, piece_ids array<int>, n_pieces long, exact_round_trip boolean"
        )
        return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            encode_and_check, schema
        )
