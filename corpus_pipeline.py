"""Prepare a training corpus: filter by language, deduplicate, remove benchmark contamination, and tokenise.

``sf_dir`` is the corpus directory containing the Parquet tables ``documents`` and ``benchmark``. Each stage
consumes the full output of the previous one, and all but the last preserve the input columns. Empty input
produces empty output; see the individual operators for null and duplicate handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from stationflow.functions.columns import as_column
from stationflow.llm.bpe import Tokenizer, encode_verified
from stationflow.llm.decontamination import drop_contaminated
from stationflow.llm.jaccard import drop_near_duplicates
from stationflow.llm.language import keep_identified, train_language_filters
from stationflow.llm.line_runs import delete_repeated_runs
from stationflow.llm.tables import read_table, settle, unused_column_name
from stationflow.storage import temporary_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the document labels and drop documents that match no known language."""
    return keep_identified(docs, train_language_filters(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and long lines, update ``n_chars``, and drop documents this leaves blank."""
    removed_column = unused_column_name(docs, "removed_lines")
    is_unchanged = size(removed_column) == 0
    deduped = delete_repeated_runs(docs, removed_column=removed_column).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return deduped.withColumn("n_chars", n_chars).select(*map(as_column, docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode back to the original text)."""
    return encode_verified(docs, Tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus-stages") as temp_dir:
        for name, stage in STAGES[:-1]:
            docs = settle(stage(spark, docs, sf_dir), name, temp_dir)
        name, stage = STAGES[-1]
        return settle(stage(spark, docs, sf_dir), name)
