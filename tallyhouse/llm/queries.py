"""Predefined corpus queries. Each takes a SparkSession and a directory of `<table>.parquet` files.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `pages` (page_id, url,
html), `benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os
import posixpath
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, lower, lpad, sha2

from tallyhouse.llm import (
    chat,
    decontamination,
    exact_dedup,
    extraction,
    language_id,
    lm_scoring,
    packing,
    simhash,
    toxicity,
    warc,
)
from tallyhouse.operators.scratch import ScratchDir, materialize

END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(str(data_dir), f"{name}.parquet"))


def get_tokenizer_file() -> Path:
    """Return the path of the byte-level BPE tokenizer file in `$TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of `doc_id` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive, fetch each URL via the index, and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    with ScratchDir(spark) as scratch:
        archive_dir = scratch.new_folder()
        warc.write_archive(pages, archive_dir, datetime.now(UTC))
        record_metadata = warc.fetch(pages, archive_dir).select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "refers_to",
        )
        return materialize(record_metadata)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on a sample of the same pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extractor = extraction.train_extractor(extraction.self_labelled_examples(pages))
    return extraction.extract_main_text(pages, extractor).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash over 4-word shingles and cluster by Hamming distance <= 4."""
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity_model(
        toxicity.sample_labelled_texts(documents, labels)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "worst_window_word",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability, training on six of seven folds."""
    is_held_out = in_fold(7, 2)
    scores = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), ~is_held_out
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = language_id.train_language_model(documents.filter(~is_held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "ambiguous",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 1,024-token training sequence."""
    pieces = packing.tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_file(), END_ID
    )
    return packing.pack_pieces(pieces.drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, and include the supporting evidence."""
    items = decontamination.split_questions_and_answers(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contamination(
        read_table(spark, data_dir, "documents"), items
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its role sequence."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return exact_dedup.flag_exact_duplicates(read_table(spark, data_dir, "documents"))
