"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh ly ed".split(),
    "de": "sch ung ein ver ge keit ch ü ä ß pf zu ie".split(),
    "fr": "eau ou é è ai oi que ment ç eux elle ré pa".split(),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row range position key number line lines dropped high low owner offset bytes anchor salt runs removed kept first "
    "fingerprint component copy site host declared likelihood language confidence seed item passages leaks score start "
    "end part section pivot shell radius query id value found_row"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate words from random syllables, so that texts with different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with at most two partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents in `data_dir` as `(doc_id, text)` tuples, sorted by ID."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own. Each column's value is its name."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, generate_text(4, 80)),
        (4, generate_text(4, 80)),
        (5, generate_text(5, 80)),
        (5, generate_text(55, 80)),
        (None, generate_text(6, 80, "de")),
        (None, None),
        (-7, "\n".join(generate_text(seed, 30, "fr") for seed in range(1000, 2000))),
    ]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
