"""Prefilter rows before a join using a bounded-size, single-hash Bloom filter.

The filter has false positives but no false negatives, and the subsequent join is exact. When a result
references few documents, this avoids shuffling the text of most others.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, shiftright, xxhash64

from hazeline.llm.corpus import cache_per_worker, row_key
from hazeline.scratch import MaterializedResult

MAX_BITS = 1 << 28

_BITS_PER_ROW = 64

BitFilter = Callable[[np.ndarray], np.ndarray]


def build_bit_filter(
    materialized: MaterializedResult, hash_col: Column, bits_per_row: int
) -> BitFilter:
    """Build an executor-side function that tests which 64-bit hashes may occur in `hash_col` of `materialized`."""
    num_bits = min(
        MAX_BITS, 64 << (bits_per_row * materialized.count // 64).bit_length()
    )
    bits_by_word = materialized.rows.select(
        hash_col.bitwiseAND(num_bits - 1).alias("bit")
    ).groupBy(shiftright("bit", 6).alias("cell"))
    nonzero_words = bits_by_word.agg(
        expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    get_bitmap = cache_per_worker(
        materialized.rows.sparkSession, bitmap.view(np.uint8), np.asarray
    )
    return (
        lambda hashes: get_bitmap().take((hashes & (num_bits - 1)) >> 3) >> (hashes & 7)
        & 1
        == 1
    )


def might_contain_row(
    materialized: MaterializedResult, key: Column | None = None
) -> Column:
    """Return a predicate matching all documents in the materialized `row` column, with few false positives."""
    might_contain = build_bit_filter(materialized, xxhash64("row"), _BITS_PER_ROW)

    @arrow_udf("boolean")
    def passes_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(hashes.to_numpy()))

    return passes_filter(xxhash64(row_key() if key is None else key))
