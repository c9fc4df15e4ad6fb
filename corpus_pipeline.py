"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All stages
but the last only filter rows, preserving their values and any extra columns. Null text is treated
as empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, exact_dedup, language_id, packing, simhash
from tallyhouse.llm.queries import END_ID, in_fold, read_table, get_tokenizer_file
from tallyhouse.operators.scratch import ScratchDir, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score about equally for two languages.

    The model is trained on the `lang` labels of four of the five folds. Prediction uses only the
    text, so `lang` may be null, and duplicate rows are either all kept or all dropped.
    """
    model = language_id.train_language_model(docs.filter(~in_fold(5, 0)))
    return language_id.drop_unidentified(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest `doc_id` (nulls sort lowest)."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each cluster of SimHash near-duplicates."""
    method = simhash.SimHash(shingle_words=4, max_distance=4)
    return simhash.drop_near_duplicates(docs, method=method)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the dataset's `benchmark` table."""
    benchmark_items = decontamination.split_questions_and_answers(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into pieces and pack them into sequences of 1,024 tokens."""
    return packing.pack_pieces(
        packing.tokenize_into_pieces(docs, get_tokenizer_file(), END_ID)
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = ScratchDir(spark)
    with ScratchDir(spark) as intermediate_dir:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            target_dir = output_dir if stage_number == len(STAGES) else intermediate_dir
            with scratch_scope(spark):
                docs = target_dir.store(stage(spark, docs, sf_dir))
    return docs
