"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    lit,
    nullif,
    pmod,
    xxhash64,
)

from hazeline.llm import arrays
from hazeline.llm.corpus import configure_session

UNKNOWN_LANGUAGE = "und"
SAMPLE_PER_LANGUAGE = 2000

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_BYTES_PER_BLOCK = 1 << 16
# Smoothing: the fraction of each language's trigrams assumed to be names, numbers and other noise.
_NOISE = 0.1
# Each letter appears in three overlapping trigrams, which must not count as independent evidence.
_TRIGRAM_OVERLAP = 3
# Lowercases ASCII letters and preserves non-ASCII bytes. All other bytes map to 0, the word separator.
_CASE_FOLD_TABLE = bytes(
    bytes([byte]).lower()[0] if byte >= 128 or chr(byte).isalpha() else 0
    for byte in range(256)
)


def _extract_trigrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the trigram centred on each letter, in blocks of bounded size.

    Yields each block's features, the indices of the texts that have any, and each such text's start offset.
    """
    data, offsets = arrays.to_byte_buffer(texts)
    letters = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    offsets = offsets + np.arange(len(offsets))
    for start in range(0, len(letters) - 2, _BYTES_PER_BLOCK):
        block = letters[start : start + _BYTES_PER_BLOCK + 2].astype(np.uint32)
        centres = np.flatnonzero(block[1:-1] != 0)
        hashes = (block[:-2] << 16 | block[1:-1] << 8 | block[2:]) * np.uint32(
            0x9E3779B1
        ) >> (32 - _FEATURE_BITS)
        feature_offsets = np.searchsorted(centres, offsets - start)
        text_indices = np.flatnonzero(np.diff(feature_offsets))
        if len(text_indices):
            yield hashes.take(centres).astype(np.intp), text_indices, feature_offsets[
                text_indices
            ]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    `weights` has one row per language, holding each feature's log-likelihood ratio against the unknown
    language. The unknown language is at index 0 and has a uniform trigram distribution, so it scores
    highest for scripts and noise that resemble no language in the training data.
    """

    languages: list[str]
    weights: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of likelihoods per text, normalised to sum to 1, or all zeros if the text has no letters."""
        log_scores = np.zeros((len(self.languages), len(texts)))
        has_letters = np.zeros(len(texts), bool)
        for features, text_indices, starts in _extract_trigrams(texts):
            has_letters[text_indices] = True
            for lang_id in range(1, len(self.languages)):
                log_scores[lang_id, text_indices] += np.add.reduceat(
                    self.weights[lang_id].take(features), starts
                )
        scaled = np.exp((log_scores - log_scores.max(axis=0)) / _TRIGRAM_OVERLAP)
        return (scaled / scaled.sum(axis=0) * has_letters).T


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for lang_id in pc.unique(batch["language"]).to_pylist():
            for features, _, _ in _extract_trigrams(
                batch["text"].filter(pc.equal(batch["language"], lang_id))
            ):
                counts[lang_id] = counts.get(lang_id, 0) + np.bincount(
                    features, minlength=_NUM_FEATURES
                )
    for lang_id, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "cell": lang_id * _NUM_FEATURES + features,
                "seen": feature_counts[features],
            }
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    max_languages: int | None = None,
) -> LanguageModel:
    """Train on rows of `doc_id`, `text` and `lang`, sampling about `sample_per_language` full texts per language.

    The model covers every label and uses 256 KB for each. Raises ValueError if `max_languages` is set and
    the number of labels exceeds it. Rows with no label or no letters are ignored. If no usable rows remain,
    a warning is issued and the model classifies every text as the unknown language.
    """
    configure_session(labelled_df.sparkSession)
    labels_df = (
        labelled_df.filter(col("lang") != UNKNOWN_LANGUAGE)
        .groupBy("lang")
        .agg(count("*").alias("texts"))
    )
    doc_counts = dict(sorted(labels_df.collect()))
    if max_languages is not None and len(doc_counts) > max_languages:
        raise ValueError(
            f"The corpus has {len(doc_counts)} language labels, but max_languages is {max_languages}."
        )
    languages = [UNKNOWN_LANGUAGE, *doc_counts]
    trigram_counts = np.zeros((len(languages), _NUM_FEATURES))
    if doc_counts:
        lang_id = nullif(
            array_position(lit(list(doc_counts)), col("lang")), lit(0)
        ).cast("int")
        hash_bucket = pmod(
            xxhash64("doc_id", "text"),
            element_at(lit(list(doc_counts.values())), lang_id),
        )
        sample_df = labelled_df.filter(hash_bucket < sample_per_language).select(
            lang_id.alias("language"), "text"
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_trigrams, "cell long, seen long"
        )
        totals = (
            partial_counts_df.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
        )
        trigram_counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    if not trigram_counts.any():
        warnings.warn(
            "No labelled text to learn languages from: every document will be rejected.",
            stacklevel=2,
        )
    frequencies = trigram_counts / np.maximum(
        trigram_counts.sum(axis=1, keepdims=True), 1
    )
    weights = np.log((1 - _NOISE) * frequencies * _NUM_FEATURES + _NOISE).astype(
        np.float32
    )
    weights[0] = 0
    return LanguageModel(languages, weights)
