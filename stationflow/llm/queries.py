"""Predefined reports on a corpus directory containing the Parquet tables ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from stationflow.llm.bpe import Tokenizer, audit_round_trip
from stationflow.llm.credentials import BASE_DETECTORS, scan_credentials
from stationflow.llm.decontamination import find_overlap
from stationflow.llm.jaccard import jaccard_join
from stationflow.llm.language import identify_languages, train_language_filters
from stationflow.llm.line_runs import delete_repeated_runs
from stationflow.llm.main_text import extract_main_text, train_labellers
from stationflow.llm.repeats import remove_repeats
from stationflow.llm.spot_signatures import match_signatures
from stationflow.llm.tables import read_table, text_of


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, using labellers trained for this crawl."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_labellers(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, matching on a spot signature similarity of at least 0.75."""
    return match_signatures(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and report per-document counts and a hash of the remainder."""
    n_bytes = octet_length(text_of()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        _size_as_long("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line runs, long lines and whole texts, and return each document with its removed lines."""
    deduplicated = delete_repeated_runs(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "text",
        _size_as_long("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the hashes of its token ids and decoded text."""
    audited = audit_round_trip(read_table(spark, data_dir, "documents"), Tokenizer())
    return audited.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, treating sources as owners and documents as repositories.

    Matches of the three base patterns are counted and hashed regardless of owner. ``spans`` lists these matches
    plus the value span of every ``live`` or ``shared`` candidate, labelled with its verdict. The span of an
    assignment covers both name and value; ``base_values_sha256`` hashes only the value spans of the same matches.
    """

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_spans(
        findings: Column,
        kind_field: str,
        start_field: str,
        end_field: str,
        sort_priority: int,
    ) -> Column:
        def to_span(finding: Column) -> Column:
            label = concat_ws(
                ":", finding[kind_field], finding[start_field], finding[end_field]
            )
            return struct(
                finding[start_field].alias("start"),
                lit(sort_priority),
                finding["detector"],
                label.alias("label"),
            )

        return transform(findings, to_span)

    kinds = [detector.kind for detector in BASE_DETECTORS]
    base_spans = to_spans(filter_findings("kind", *kinds), "kind", "start", "end", 0)
    base_value_spans = sort_array(
        to_spans(filter_findings("kind", *kinds), "kind", "value_start", "value_end", 0)
    )
    verdict_spans = to_spans(
        filter_findings("verdict", "live", "shared"),
        "verdict",
        "value_start",
        "value_end",
        1,
    )
    return scan_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _size_as_long(filter_findings("kind", kind)).alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(array_join(base_spans["label"], ","), 256).alias("base_sha256"),
        array_join(
            array_distinct(sort_array(concat(base_spans, verdict_spans))["label"]), ","
        ).alias("spans"),
        *(
            _size_as_long(filter_findings("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in ("live", "shared", "example")
        ),
        sha2(array_join(base_value_spans["label"], ","), 256).alias(
            "base_values_sha256"
        ),
    )


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the similarity graph.

    Two documents share an edge if their five-word shingle sets have a Jaccard similarity of at least 0.75.
    """
    return jaccard_join(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents, chosen by id checksum, is held out from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    filters = train_language_filters(documents.filter(~col("held_out")))
    return identify_languages(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    return find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        _size_as_long("hit_words").alias("n_hit"),
        _size_as_long("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")
