"""Count tokens without materialising them, by running a compiled transducer over chunks of text.

Short texts are counted map-side, without a shuffle. Long texts are split into sections that
separate tasks reduce to state maps, so only these small maps are aggregated per document.
"""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
)

from hazeline.llm import arrays
from hazeline.llm.corpus import (
    ROW_KEY_DDL,
    cache_per_worker,
    configure_session,
    row_key,
)
from hazeline.llm.token_transducer import (
    STATE_MAP_DTYPE,
    TokenTransducer,
    check_compilable,
)
from hazeline.parallel import repartition_for_compute

CHUNK_CHARS = 250
SECTION_CHARS = 65_536

_COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long"
_SECTION_SCHEMA = f"{ROW_KEY_DDL}, n_bytes long, section long, tape string"
_SECTION_MAP_SCHEMA = f"{ROW_KEY_DDL}, n_bytes long, section long, head string, synced long, tokens long, exit string"

TransducerFactory = Callable[[], TokenTransducer]
Batches = Iterator[pa.RecordBatch]


def _count_text_tokens(
    compiled: TransducerFactory, chunk_chars: int, batches: Batches
) -> Batches:
    for batch in batches:
        transducer = compiled()
        transducer.trim()
        tapes = [
            transducer.tape(text) for text in arrays.to_python_strings(batch["text"])
        ]
        state_maps = transducer.state_maps(*arrays.to_code_points(tapes), chunk_chars)
        yield batch.drop_columns("text").append_column(
            "n_tokens", pa.array(state_maps["tokens"])
        )


def _split_sections(
    compiled: TransducerFactory, section_chars: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row_idx, text in enumerate(arrays.to_python_strings(batch["text"])):
            tape = compiled().tape(text)
            sections = [
                tape[start : start + section_chars]
                for start in range(0, len(tape), section_chars)
            ]
            doc_columns = batch.drop_columns("text").take([row_idx] * len(sections))
            yield doc_columns.append_column(
                "section", pa.array(range(len(sections)))
            ).append_column("tape", pa.array(sections))


def _map_sections(
    compiled: TransducerFactory, chunk_chars: int, batches: Batches
) -> Batches:
    for batch in batches:
        transducer, tapes = compiled(), batch["tape"].to_pylist()
        transducer.trim()
        state_maps = transducer.state_maps(*arrays.to_code_points(tapes), chunk_chars)
        heads = [
            tape[:length]
            for tape, length in zip(
                tapes, state_maps["head_end"] - state_maps["head_start"], strict=True
            )
        ]
        exit_states = [transducer.state_names[state] for state in state_maps["exit"]]
        key_columns = {name: batch[name] for name in ("row", "n_bytes", "section")}
        state_columns = {
            "head": heads,
            "synced": state_maps["synced"],
            "tokens": state_maps["tokens"],
            "exit": exit_states,
        }
        yield pa.record_batch(key_columns | state_columns)


def _compose_sections(compiled: TransducerFactory, batches: Batches) -> Batches:
    for batch in batches:
        transducer = compiled()
        transducer.trim()
        sections, bounds = arrays.flatten_lists(batch["sections"])
        tape, head_bounds = arrays.to_code_points(sections.field("head").to_pylist())
        state_maps = np.zeros(len(sections), STATE_MAP_DTYPE)
        state_maps["head_start"], state_maps["head_end"] = (
            head_bounds[:-1],
            head_bounds[1:],
        )
        state_maps["synced"], state_maps["tokens"] = sections.field(
            "synced"
        ), sections.field("tokens")
        state_maps["exit"] = [
            transducer.state_number(name) for name in sections.field("exit").to_pylist()
        ]
        n_tokens = transducer.scan(tape, state_maps, bounds)["tokens"][bounds[1:] - 1]
        counts = batch.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(n_tokens)
        )
        yield counts.take(np.repeat(np.arange(len(batch)), batch["copies"].to_numpy()))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    section_chars: int = SECTION_CHARS,
) -> DataFrame:
    """Return each row's `doc_id` with the UTF-8 length (`n_bytes`) and token count (`n_tokens`) of its `text`.

    No BOS or EOS token is added, and a special token's string in the text counts as that token.
    Null text is treated as empty and has no tokens. Document ids are passed through unchanged, including nulls
    and duplicates. Other columns are ignored. Chunk and section sizes do not affect the result.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    check_compilable(tokenizer_json)
    compiled = cache_per_worker(
        configure_session(docs.sparkSession), tokenizer_json, TokenTransducer
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    short_docs = docs.filter(n_bytes <= section_chars).select(
        col("doc_id").cast("long"), n_bytes.alias("n_bytes"), "text"
    )
    long_docs = docs.filter(n_bytes > section_chars).select(
        row_key(), n_bytes.alias("n_bytes"), "text"
    )
    sections = repartition_for_compute(
        long_docs.mapInArrow(
            partial(_split_sections, compiled, section_chars), _SECTION_SCHEMA
        ),
        "row",
        "section",
    )
    sorted_sections = sort_array(
        collect_set(struct("section", "head", "synced", "tokens", "exit"))
    )
    long_doc_counts = (
        sections.mapInArrow(
            partial(_map_sections, compiled, chunk_chars), _SECTION_MAP_SCHEMA
        )
        .groupBy("row", "n_bytes")
        .agg(
            sorted_sections.alias("sections"),
            count_if(col("section") == 0).alias("copies"),
        )
        .select("row.doc_id", "n_bytes", "sections", "copies")
        .mapInArrow(partial(_compose_sections, compiled), _COUNT_SCHEMA)
    )
    return short_docs.mapInArrow(
        partial(_count_text_tokens, compiled, chunk_chars), _COUNT_SCHEMA
    ).unionByName(long_doc_counts)
