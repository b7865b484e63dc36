"""Remove long repeated spans from a corpus using a distributed suffix array.

A *window* is the first `window` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so equal windows have equal anchors, and adjacent windows usually do too. Suffixes are
bucketed by anchor, and a run of adjacent windows is shuffled as one *segment* of text. An anchor that
occurs only once cannot produce a match, so only text around repeated anchors is sorted.
Hashes are used only for partitioning: suffix equality is always determined by sorting the actual bytes.

A bucket that is too large for one task is split by salting. Each part is sorted and passes its
deduplicated segments to the next round, which hashes the whole window as the anchor.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from hazeline.llm import arrays
from hazeline.llm.corpus import (
    ROW_KEY_DDL,
    join_on_row_key,
    freeing_shuffles,
    configure_session,
    row_key,
    estimate_num_partitions,
)
from hazeline.llm.suffix_sort import rank_suffixes
from hazeline.scratch import MaterializedResult, materialize_with_metrics

WINDOW_BYTES = 200
BUCKET_SEGMENTS = 2000

_ANCHOR_BYTES = 64
_SEGMENT_WINDOWS = 256
# These batch sizes keep the working arrays within the CPU cache.
_HASH_BATCH_SIZE = 1 << 14
_SORT_BATCH_SIZE = 1024

_RUN_SCHEMA = (
    f"{ROW_KEY_DDL}, offset long, start int, windows int, anchor long, occurrences int"
)
_SEGMENT_SCHEMA = f"{ROW_KEY_DDL}, offset long, bytes binary, anchor long, parts long"
# Each row is either a repeated span or, if `bytes` is set, a segment for the next round.
_MATCH_SCHEMA = f"{ROW_KEY_DDL}, offset long, end long, bytes binary"
_REMOVAL_SCHEMA = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"


def _hash_substrings(data: np.ndarray, length: int, seed: int) -> np.ndarray:
    hashes = arrays.sliding_uint64_keys(data)
    covered = 8
    while step := min(covered, length - covered):
        hashes = arrays.mix_bits(hashes[:-step], seed) + hashes[step:]
        covered = covered + step
    return arrays.mix_bits(hashes, seed)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the offsets where the anchor changes, the new anchors, and the windows that end with their anchor."""
    batch_results = []
    for batch_start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _HASH_BATCH_SIZE + window - 1],
            anchor_bytes,
            seed,
        )
        min_hashes = _sliding_minimum(hashes, window - anchor_bytes + 1)
        change_offsets = np.flatnonzero(arrays.mark_run_starts(min_hashes))
        entry_offsets = np.flatnonzero(min_hashes == hashes[window - anchor_bytes :])
        batch_results.append(
            (
                batch_start + change_offsets,
                min_hashes[change_offsets],
                batch_start + entry_offsets,
            )
        )
    change_offsets, anchors, entry_offsets = map(
        np.concatenate, zip(*batch_results, strict=True)
    )
    is_change = arrays.mark_run_starts(anchors)
    return change_offsets[is_change], anchors[is_change].view(np.int64), entry_offsets


def _split_anchor_runs(
    window: int, anchor_bytes: int, seed: int, batches: Iterator[pa.RecordBatch]
):
    """Split each passage's windows into runs of bounded length that share an anchor."""
    for passages in batches:
        data, bounds = arrays.to_byte_buffer(passages["bytes"])
        change_offsets, anchors, entry_offsets = _find_anchor_changes(
            data, window, anchor_bytes, seed
        )
        window_ends = bounds[1:] - window + 1
        splits = np.unique(np.concatenate([change_offsets, bounds, window_ends]))
        passage_idx = np.searchsorted(bounds, splits[:-1], "right") - 1
        run_counts = np.where(
            splits[:-1] < window_ends[passage_idx],
            -(-np.diff(splits) // _SEGMENT_WINDOWS),
            0,
        )
        starts = np.repeat(
            splits[:-1], run_counts
        ) + _SEGMENT_WINDOWS * arrays.concat_ranges(0, run_counts)
        ends = np.minimum(starts + _SEGMENT_WINDOWS, np.repeat(splits[1:], run_counts))
        passage_idx = np.repeat(passage_idx, run_counts)
        # Two windows in the same run can be equal only if the anchor occurs again within the run.
        anchor_repeats = np.searchsorted(entry_offsets, ends) > np.searchsorted(
            entry_offsets, starts + 1
        )
        yield pa.record_batch(
            {
                "row": passages["row"].take(passage_idx),
                "offset": passages["offset"].take(passage_idx),
                "start": (starts - bounds[passage_idx]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "anchor": anchors[np.searchsorted(change_offsets, starts, "right") - 1],
                "occurrences": 1 + anchor_repeats.astype(np.int32),
            }
        )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages in batches:
        data, bounds = arrays.to_byte_buffer(passages["bytes"])
        text = data.tobytes()
        all_runs, run_bounds = arrays.flatten_lists(passages["runs"])
        run_to_passage = np.repeat(np.arange(len(passages)), np.diff(run_bounds))
        for batch_start in range(0, len(all_runs), _HASH_BATCH_SIZE):
            runs = all_runs.slice(batch_start, _HASH_BATCH_SIZE)
            passage_idx = run_to_passage[batch_start : batch_start + _HASH_BATCH_SIZE]
            run_starts = runs.field("start").to_numpy()
            starts = bounds[passage_idx] + run_starts
            ends = starts + runs.field("windows").to_numpy() + window - 1
            yield pa.record_batch(
                {
                    "row": passages["row"].take(passage_idx),
                    "offset": passages["offset"].to_numpy()[passage_idx] + run_starts,
                    "bytes": [
                        text[start:end]
                        for start, end in zip(
                            starts.tolist(), ends.tolist(), strict=True
                        )
                    ],
                    "anchor": runs.field("anchor"),
                    "parts": runs.field("parts"),
                }
            )


def _build_match_batch(
    segments: pa.RecordBatch, indices: np.ndarray, start, end, with_bytes: bool = False
) -> pa.RecordBatch:
    offset = segments["offset"].to_numpy()[indices]
    content = (
        segments["bytes"].take(indices).cast(pa.binary())
        if with_bytes
        else pa.nulls(len(indices), pa.binary())
    )
    return pa.record_batch(
        {
            "row": segments["row"].take(indices),
            "offset": offset + start,
            "end": offset + end,
            "bytes": content,
        }
    )


def _sort_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort each bucket's suffixes and emit those with equal ranks. Segments are deduplicated before sorting."""
    for segments in arrays.rebatch_by_group(
        batches, ["anchor", "salt"], _SORT_BATCH_SIZE
    ):
        bucket_ids = np.cumsum(
            arrays.mark_run_starts(
                segments["anchor"].to_numpy(), segments["salt"].to_numpy()
            )
        )
        content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
        _, unique_idx, inverse_idx, counts = np.unique(
            bucket_ids << 32 | content_ids, True, True, True
        )
        data, bounds = arrays.to_byte_buffer(segments["bytes"].take(unique_idx))
        lengths = np.diff(bounds)
        segment_idx = np.repeat(np.arange(len(unique_idx)), lengths - window + 1)
        starts = arrays.concat_ranges(bounds[:-1], lengths - window + 1)
        ranks = rank_suffixes(data, starts, bucket_ids[unique_idx][segment_idx], window)
        tied_idx = np.flatnonzero(
            (np.bincount(ranks) > 1)[ranks] & (counts == 1)[segment_idx]
        )
        is_span_start = arrays.mark_run_starts(
            starts[tied_idx] - np.arange(len(tied_idx))
        )
        first = tied_idx[is_span_start]
        last = tied_idx[np.roll(is_span_start, -1)]
        base = bounds[segment_idx[first]]
        yield _build_match_batch(
            segments,
            unique_idx[segment_idx[first]],
            starts[first] - base,
            starts[last] - base + window,
        )
        duplicate_idx = np.flatnonzero(counts[inverse_idx] > 1)
        yield _build_match_batch(
            segments, duplicate_idx, 0, lengths[inverse_idx[duplicate_idx]]
        )
        is_salted = segments["parts"].to_numpy()[unique_idx] > 1
        yield _build_match_batch(
            segments, unique_idx[is_salted], 0, lengths[is_salted], with_bytes=True
        )


def _find_repeated_runs(
    passages: DataFrame, window: int, bucket_segments: int, round_idx: int
) -> MaterializedResult:
    """Collect `runs` with a repeated anchor by passage, each with its bucket's number of salted `parts`."""
    anchor_bytes = window if round_idx else min(_ANCHOR_BYTES, max(8, window // 3))
    runs = materialize_with_metrics(
        passages.mapInArrow(
            partial(_split_anchor_runs, window, anchor_bytes, round_idx), _RUN_SCHEMA
        ),
        "anchors",
    )
    anchor_counts = (
        runs.rows.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    repeated_anchors = materialize_with_metrics(
        anchor_counts.select(
            "anchor", ceil(col("total") / bucket_segments).alias("parts")
        ),
        "anchors",
    )
    by_passage = runs.rows.join(repeated_anchors.rows, "anchor").groupBy(
        "row", "offset"
    )
    repeated_runs = materialize_with_metrics(
        by_passage.agg(
            collect_set(struct("start", "windows", "anchor", "parts")).alias("runs")
        ),
        "runs",
    )
    runs.release()
    repeated_anchors.release()
    return repeated_runs


def _run_sort_round(
    passages: DataFrame, window: int, bucket_segments: int, round_idx: int
) -> MaterializedResult:
    repeated_runs = _find_repeated_runs(passages, window, bucket_segments, round_idx)
    segments = (
        passages.join(repeated_runs.rows, ["row", "offset"])
        .mapInArrow(partial(_extract_segments, window), _SEGMENT_SCHEMA)
        .withColumn("salt", pmod(xxhash64(lit(round_idx), "row", "offset"), "parts"))
    )
    buckets = segments.repartition(
        estimate_num_partitions(passages), "anchor", "salt"
    ).sortWithinPartitions("anchor", "salt")
    matches = materialize_with_metrics(
        buckets.mapInArrow(partial(_sort_buckets, window), _MATCH_SCHEMA),
        "repeats",
        open=count("bytes"),
    )
    repeated_runs.release()
    return matches


def _find_repeated_windows(
    docs: DataFrame, window: int, bucket_segments: int
) -> DataFrame:
    """Return each `row` that has repeated windows, with the overlapping `removed` spans that cover them exactly."""
    passages = docs.filter(octet_length("text") >= window).select(
        row_key(),
        lit(0).cast("long").alias("offset"),
        col("text").cast("binary").alias("bytes"),
    )
    rounds = [_run_sort_round(passages, window, bucket_segments, 0)]
    while rounds[-1].figures["open"]:
        passages = rounds[-1].rows.filter("bytes IS NOT NULL").drop("end")
        rounds.append(_run_sort_round(passages, window, bucket_segments, len(rounds)))
    spans = reduce(
        DataFrame.unionByName,
        (matches.rows.filter("bytes IS NULL") for matches in rounds),
    )
    return spans.groupBy("row").agg(
        collect_set(struct("offset", "end")).alias("removed")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, bounds = arrays.to_byte_buffer(texts)
    flat_spans, span_bounds = arrays.flatten_lists(spans)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(span_bounds))
    starts, ends = (
        bounds[text_idx] + flat_spans.field(name).to_numpy()
        for name in ("offset", "end")
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_span_start = arrays.mark_run_starts(text_idx) | (starts > np.roll(max_ends, 1))
    text_idx, starts, ends = (
        text_idx[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )
    span_bounds = np.searchsorted(text_idx, np.arange(len(bounds)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - bounds[text_idx], ends - bounds[text_idx]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    remaining_bytes = arrays.to_binary_array(
        data[keep_mask], bounds - arrays.lengths_to_offsets(ends - starts)[span_bounds]
    )
    return pa.StructArray.from_arrays(
        [arrays.to_list_array(removed_spans, span_bounds), remaining_bytes],
        ["removed", "kept"],
    )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs elsewhere in the corpus.

    Adds `removed`, the maximal spans as UTF-8 offsets `start` and `end`, and `kept`, the remaining bytes.
    `kept` is binary because a span can end inside a character. All occurrences are removed, including the
    first and any that overlap within a document. Matches never cross document boundaries.

    Every row is returned. Null text is treated as empty, and text shorter than `window` is unchanged. Each row
    counts as an occurrence regardless of its id, so duplicate rows match each other. Other columns are preserved
    unless they share an output column's name. `bucket_segments` limits task memory and does not affect the result.
    """
    if window < 8 or bucket_segments < 8:
        raise ValueError("The window and the bucket size must both be at least 8.")
    with freeing_shuffles(configure_session(docs.sparkSession)):
        docs_with_spans = join_on_row_key(
            docs, _find_repeated_windows(docs, window, bucket_segments)
        )
    cleaned_docs = docs_with_spans.withColumn(
        "kept", arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("text", "removed")
    )
    return cleaned_docs.withColumns(
        {"removed": col("kept.removed"), "kept": col("kept.kept")}
    )
