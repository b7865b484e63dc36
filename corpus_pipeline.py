"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a Spark session, the output of the previous stage and the corpus directory. All stages
except the last preserve the input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hazeline.llm.corpus import freeing_shuffles, read_table, resolve_tokenizer_path
from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.language_id import filter_by_language
from hazeline.llm.language_model import train_language_model
from hazeline.llm.line_dedup import drop_duplicate_lines
from hazeline.llm.queries import PIECE_MODEL_FILE
from hazeline.llm.sentence_pieces import SentencePieces
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.scratch import scratch_scope, materialize_with_metrics
from hazeline.session import start_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted language has a probability above 0.5, and set `lang` to that language.

    Candidate languages come from the corpus labels. Documents with null text or no letters are dropped.
    No prior is applied when the source is null, and duplicate rows are preserved.
    """
    return filter_by_language(
        docs,
        train_language_model(read_table(spark, sf_dir, "documents")),
        col("source"),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute `n_chars`.

    Every row is kept, even if all its lines are removed. Null text stays null, and rows that share an id
    are treated as one document.
    """
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated by an item from the corpus benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids with a round-trip check. Null or empty text yields no ids."""
    return SentencePieces(
        spark, resolve_tokenizer_path(PIECE_MODEL_FILE)
    ).encode_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        with freeing_shuffles(spark), scratch_scope() as temp_tables:
            stage_output = materialize_with_metrics(stage(spark, docs, sf_dir), name)
            temp_tables.remove(stage_output)
        if previous_output is not None:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    """Turn a corpus folder's documents into token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
