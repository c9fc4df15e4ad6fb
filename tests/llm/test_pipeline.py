from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def dataset(tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    benchmark_table = make_arrow_table(
        "item_id long, text string", [(1, BENCHMARK_ITEM), (None, None)]
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return tmp_path


def test_each_stage_drops_only_expected_documents(spark, dataset):
    base_text = generate_text("near", 3000)
    injected_rows = [
        (40, base_text, "aa"),
        (41, f"{base_text} ta", "aa"),
        (42, f"{generate_text(42, 99)} {BENCHMARK_ITEM}", "aa"),
    ]
    docs_df = documents(spark, make_edge_case_rows() + injected_rows)
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [[20, 21, 22, 23], [0, 26, None], [41], [42]]
    ):
        stage(spark, docs_df, str(dataset)).write.parquet(str(dataset / name))
        filtered_df = spark.read.parquet(str(dataset / name))
        before, after = Counter(docs_df.collect()), Counter(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and not after - before
        assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
            dropped_ids
        )
        docs_df = filtered_df
    first_pieces = (
        final_stage(spark, docs_df, str(dataset)).filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        row.doc_id for row in after.elements()
    )


def test_empty_input_returns_no_rows(spark, dataset):
    assert corpus_pipeline.run(spark, str(dataset)).isEmpty()
