"""Detect benchmark contamination in training documents, including edited or partly paraphrased copies.

Word n-grams of the benchmark items are *seeds*, which are located in one pass over the corpus. Every run of
seeds shared by a document and an item marks a candidate passage, however short or common the run is.
Smith-Waterman alignment then scores the passage against the item. Only a bit filter of bounded size is
broadcast, so the benchmark can be of any size. The cost scales with the number of pairs that share a seed.

A word is a run of letters, marks and digits, or a single ideograph or kana. Case and punctuation are ignored.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hazeline.llm import arrays
from hazeline.llm.bit_filter import BitFilter, build_bit_filter, might_contain_row
from hazeline.llm.corpus import (
    ROW_KEY_DDL,
    join_on_row_key,
    cache_per_worker,
    configure_session,
    row_key,
)
from hazeline.scratch import materialize, materialize_with_metrics

MATCH_SCORE, MISMATCH_COST, GAP_COST = 2, 1, 1

# Code point ranges of kana and ideographs, which are written without spaces.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))
_FILTER_BITS_PER_SEED = 4096
# Maximum passage words an alignment can span per item word: the match, plus the gaps its score offsets.
_ALIGNMENT_SPAN_FACTOR = 1 + MATCH_SCORE // GAP_COST
_WORDS_PER_BLOCK = 1 << 15

_ALIGNMENT_SCHEMA = (
    f"{ROW_KEY_DDL}, item long, item_words long, score long, start long, end long"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    The alignment score must reach `min_similarity` times that of a verbatim copy. The threshold is capped at
    the score of `sure_words` verbatim words, with a floor of `chance_words` words, or the whole item if shorter.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    sure_words: int = 13
    chance_words: int = 7

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum score that counts as a leak for each item length, given in words."""
        required_words = np.minimum(item_lengths * self.min_similarity, self.sure_words)
        return MATCH_SCORE * np.maximum(
            required_words, np.minimum(item_lengths, self.chance_words)
        )


class _TokenizedTexts(NamedTuple):
    """A tokenized batch: word hashes, their code point offsets and lengths in each text, and the text boundaries."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def seeds(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. N-grams at the end of a text extend into the next text."""
        seeds = self.hashes
        for offset in range(1, ngram_size):
            seeds = arrays.mix_bits(seeds) + np.roll(self.hashes, -offset)
        return arrays.mix_bits(seeds).view(np.int64)


class _WordTokenizer:
    def __init__(self, seed: int):
        characters = map(chr, range(_CJK_RANGES[-1][1] + 2))
        case_folded = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
            for char in characters
        ]
        self._folded = np.array(case_folded, np.uint32)
        self._weights = np.random.default_rng(seed).integers(
            1 << 63, size=256, dtype=np.uint64
        )

    def read(self, texts: pa.Array) -> _TokenizedTexts:
        codes, text_bounds = arrays.to_code_points(
            [f"{text} " for text in arrays.to_python_strings(texts)]
        )
        codes = self._folded.take(codes, mode="clip")
        in_word = codes != 0
        is_word_start = in_word & ~np.roll(in_word, 1)
        if codes.max() >= _CJK_RANGES[0][0]:
            is_cjk = np.logical_or.reduce(
                [(codes >= low) & (codes <= high) for low, high in _CJK_RANGES]
            )
            is_word_start |= in_word & (is_cjk | np.roll(is_cjk, 1))
        starts = np.flatnonzero(is_word_start)
        chars = codes[in_word]
        offsets = np.flatnonzero(is_word_start[in_word])
        lengths = np.diff(offsets, append=len(chars))
        positions = np.arange(len(chars), dtype=np.uint32).astype(np.uint8) - np.repeat(
            offsets.astype(np.uint8), lengths
        )
        hashes = np.add.reduceat(self._weights[positions] * chars, offsets)
        bounds = np.searchsorted(starts, text_bounds)
        return _TokenizedTexts(
            hashes,
            starts - np.repeat(text_bounds[:-1], np.diff(bounds)),
            lengths,
            bounds,
        )


def _find_alignment_end(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its earliest exclusive end offsets in the item and the passage."""
    gap_offsets = GAP_COST * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH_SCORE, -MISMATCH_COST)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP_COST), 0)
        # Adding back the cumulative gap cost reduces skipping passage words to a running maximum.
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        if row[end := row.argmax()] > best[0]:
            best = int(row[end]), item_end, int(end)
    return best


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end in the passage, using linear memory."""
    score, item_end, end = _find_alignment_end(item, passage)
    return (
        score,
        end - _find_alignment_end(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


def _score_alignments(
    items: list[np.ndarray], passages: list[np.ndarray]
) -> np.ndarray:
    """Return each pair's best local alignment score using concatenated DP tables. Items must be sorted longest first."""
    lengths = np.array([len(item) for item in items])
    widths = np.array([len(passage) for passage in passages])
    item_words = np.concatenate(items)
    item_starts = arrays.lengths_to_offsets(lengths)
    words = np.concatenate(passages)
    bounds = arrays.lengths_to_offsets(widths)
    # Offsets jump between passages by more than any score, so the running maximum never carries into the next one.
    gap_offsets = GAP_COST * np.arange(len(words)) + np.repeat(
        MATCH_SCORE * lengths[0] * np.arange(len(items)), widths
    )
    row = np.zeros(len(words), np.int64)
    best = np.zeros(len(words), np.int64)
    for word_index in range(lengths[0]):
        num_active = np.count_nonzero(lengths > word_index)
        stop = bounds[num_active]
        is_match = words[:stop] == np.repeat(
            item_words[item_starts[:num_active] + word_index], widths[:num_active]
        )
        diagonal = np.roll(row[:stop], 1)
        diagonal[bounds[:num_active]] = 0
        diagonal += is_match * (MATCH_SCORE + MISMATCH_COST) - MISMATCH_COST
        row = np.maximum(np.maximum(diagonal, row[:stop] - GAP_COST), 0)
        row = np.maximum.accumulate(row + gap_offsets[:stop]) - gap_offsets[:stop]
        np.maximum(best[:stop], row, out=best[:stop])
    return np.maximum.reduceat(best, bounds[:-1])


def _tokenize_items(
    reader: Callable[[], _WordTokenizer], seed_words: int, batches: Batches
) -> Batches:
    for batch in batches:
        words = reader().read(batch["text"])
        hashes = words.hashes.view(np.int64), words.seeds(seed_words)
        list_arrays = [arrays.to_list_array(values, words.bounds) for values in hashes]
        yield pa.record_batch(
            [batch["item"], *list_arrays], names=["item", "words", "seeds"]
        )


def _find_seeds(
    reader: Callable[[], _WordTokenizer],
    may_be_seed: BitFilter,
    seed_words: int,
    batches: Batches,
):
    for batch in batches:
        words = reader().read(batch["text"])
        seeds = words.seeds(seed_words)
        hits = np.flatnonzero(may_be_seed(seeds))
        doc_index = np.searchsorted(words.bounds, hits, "right") - 1
        columns = {
            "row": batch["row"].take(doc_index),
            "position": hits - words.bounds[doc_index],
            "seed": seeds[hits],
        }
        columns["before"] = pa.array(
            words.hashes[hits - 1].view(np.int64), mask=columns["position"] == 0
        )
        yield pa.record_batch(columns).filter(
            hits + seed_words <= words.bounds[doc_index + 1]
        )


def _align_passages(
    reader: Callable[[], _WordTokenizer], rule: LeakRule, batches: Batches
) -> Batches:
    """Score candidate passages in blocks, then find the start and end of those that meet the leak threshold."""
    for batch in batches:
        words = reader().read(batch["text"])
        passages, bounds = arrays.flatten_lists(batch["passages"])
        doc_index = np.repeat(np.arange(len(batch)), np.diff(bounds))
        starts = words.bounds[doc_index] + np.maximum(
            passages.field("first").to_numpy(), 0
        )
        stops = np.minimum(
            words.bounds[doc_index] + passages.field("stop").to_numpy(),
            words.bounds[doc_index + 1],
        )
        item_words, item_bounds = arrays.flatten_lists(passages.field("words"))
        items, lengths = np.split(
            item_words.to_numpy().view(np.uint64), item_bounds[1:-1]
        ), np.diff(item_bounds)
        windows = [
            words.hashes[first:stop] for first, stop in zip(starts, stops, strict=True)
        ]
        order = np.argsort(-lengths)
        scores = np.zeros(len(passages), np.int64)
        is_block_start = arrays.mark_run_starts(
            np.cumsum((stops - starts)[order]) // _WORDS_PER_BLOCK
        )
        for block in np.split(order, np.flatnonzero(is_block_start)[1:]):
            scores[block] = _score_alignments(
                [items[pair] for pair in block], [windows[pair] for pair in block]
            )
        matches = np.flatnonzero(scores >= rule.needed_scores(lengths))
        results = []
        for pair in matches:
            score, start, end = smith_waterman(items[pair], windows[pair])
            first, last = starts[pair] + start, starts[pair] + end - 1
            results.append(
                (
                    lengths[pair],
                    score,
                    words.starts[first],
                    words.starts[last] + words.lengths[last],
                )
            )
        if results:
            metrics = dict(
                zip(
                    ("item_words", "score", "start", "end"),
                    np.array(results, np.int64).T,
                    strict=True,
                )
            )
            keys = {
                "row": batch["row"].take(doc_index[matches]),
                "item": passages.field("item").take(matches),
            }
            yield pa.record_batch(keys | metrics)


def _find_run_starts(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the first seed of each run of words shared by a document and an item.

    A seed continues a run if the preceding word is the same in both. This is checked once per distinct
    (seed, preceding word) pair, so a run shared by many items is joined back to them only at its start.
    """
    seeds = seeds.withColumn("wording", xxhash64("seed", "item_before"))
    seed_contexts = seeds.select("seed", "item_before", "wording").distinct()
    run_starts = hits.join(seed_contexts, "seed").filter(
        "(before = item_before) IS NOT TRUE"
    )
    return run_starts.select("row", "position", "wording").join(seeds, "wording")


def _build_candidate_passages(run_starts: DataFrame) -> DataFrame:
    """Return the word ranges that alignments through the runs can span, merging runs in the same diagonal band.

    Bands are two item lengths wide and overlap by half. Each document's passages are split into parts of bounded size.
    """
    position = col("position")
    offset = col("offset")
    length = col("length")
    band = floor((position - offset) / length)
    cumulative_window = Window.partitionBy("row").orderBy("item", "first", "stop")
    return (
        run_starts.select(
            "row",
            "item",
            "length",
            "position",
            "offset",
            explode(array(band - 1, band)).alias("band"),
        )
        .groupBy("row", "item", "length", "band")
        .agg(
            F.min(position - _ALIGNMENT_SPAN_FACTOR * offset).alias("first"),
            F.max(position + _ALIGNMENT_SPAN_FACTOR * (length - offset)).alias("stop"),
        )
        .drop("band")
        .repartition("row")
        .distinct()
        .withColumn(
            "part", floor(F.sum("length").over(cumulative_window) / _WORDS_PER_BLOCK)
        )
    )


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    spark = configure_session(docs.sparkSession)
    reader = cache_per_worker(spark, 0, _WordTokenizer)
    texts = docs.select(row_key(), "text")
    keyed = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        xxhash64("text").alias("item"),
        "text",
    )
    # Deduplicate items so that a text with several ids is searched for only once.
    distinct_items = keyed.select("item", "text").distinct()
    item_ids = keyed.select("item", "item_id").distinct()
    schema = "item long, words array<long>, seeds array<long>"
    items = materialize(
        distinct_items.mapInArrow(
            partial(_tokenize_items, reader, rule.seed_words), schema
        ),
        "items",
    )
    previous_word = get("words", col("offset") - 1).alias("item_before")
    exploded = items.select(
        "item", "words", posexplode("seeds").alias("offset", "seed")
    )
    exploded = exploded.select(
        "item", size("words").alias("length"), "offset", "seed", previous_word
    )
    seeds = materialize_with_metrics(
        exploded.filter(col("offset") + rule.seed_words <= col("length")), "seeds"
    )
    find_hits = partial(
        _find_seeds,
        reader,
        build_bit_filter(seeds, col("seed"), _FILTER_BITS_PER_SEED),
        rule.seed_words,
    )
    hits = materialize(
        texts.mapInArrow(
            find_hits, f"{ROW_KEY_DDL}, position long, seed long, before long"
        ),
        "seed-hits",
    )
    candidates = materialize_with_metrics(
        _build_candidate_passages(_find_run_starts(hits, seeds.rows))
        .join(items, "item")
        .groupBy("row", "part")
        .agg(collect_list(struct("item", "words", "first", "stop")).alias("passages")),
        "suspects",
    )
    # Force a sort-merge join: the repeated item words compress so well that Spark would otherwise broadcast them.
    passages = candidates.rows.drop("part").hint("merge")
    candidate_texts = (
        docs.filter(might_contain_row(candidates))
        .select(row_key(), "text")
        .join(passages, "row")
    )
    aligned = candidate_texts.mapInArrow(
        partial(_align_passages, reader, rule), _ALIGNMENT_SCHEMA
    )
    leaks = aligned.withColumn(
        "similarity", col("score") / MATCH_SCORE / col("item_words")
    )
    return leaks.join(item_ids, "item").select(
        "row", "item_id", "score", "similarity", "start", "end"
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a `leaks` column listing the passages of `text` that match a `benchmark` item, highest score first.

    Each leak holds the alignment `score`, its `similarity` from 0 to 1, the `item_id`, and the passage's
    `start` and `end` in code points. When copies occur close together, only the best is reported.

    All rows are returned; null or empty texts have no leaks. Duplicate documents get the same result, and
    duplicate items count once. A match requires `seed_words` consecutive unchanged words, so shorter
    items are never detected. Null ids are passed through. An existing `leaks` column is overwritten.
    """
    sorted_leaks = sort_array(
        collect_set(struct("score", "similarity", "item_id", "start", "end")), asc=False
    )
    doc_leaks = (
        _compute_leaks(docs, benchmark, rule)
        .groupBy("row")
        .agg(sorted_leaks.alias("leaks"))
    )
    return join_on_row_key(docs, materialize(doc_leaks, "leaks")).withColumn(
        "leaks", coalesce("leaks", array())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak and return the rest unchanged."""
    contaminated = materialize_with_metrics(
        _compute_leaks(docs, benchmark, rule).select("row").distinct(), "leaks"
    )
    is_candidate = might_contain_row(contaminated)
    return docs.filter(~is_candidate).union(
        join_on_row_key(docs.filter(is_candidate), contaminated.rows, "left_anti")
    )
