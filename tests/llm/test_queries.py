"""Test the built-in queries on the sample datasets against reference SQL or held-out ground truth."""

import html
import re

import pytest

from tallyhouse.llm import queries, sql
from tests.support import assert_matches_sql, connect_duckdb


@pytest.fixture
def folder(datasets) -> str:
    return str(datasets / "sf0.01")


def test_exact_copies(spark, folder):
    assert_matches_sql(queries.exact_copies(spark, folder), folder, sql.EXACT_COPIES)


def test_archived_pages(spark, folder):
    assert_matches_sql(
        queries.archived_pages(spark, folder), folder, sql.ARCHIVED_PAGES
    )


def test_likelihoods_match_sql_and_beat_unigram_baseline_on_held_out_text(
    spark, folder
):
    scores_df = queries.document_likelihoods(spark, folder)
    assert_matches_sql(scores_df.drop("score"), folder, sql.UNIGRAM_LIKELIHOODS)
    gains = [
        row.score - row.base_score for row in scores_df.filter("held_out").collect()
    ]
    assert sum(gain > 0 for gain in gains) > 0.9 * len(gains)


def test_main_text_matches_article_element(spark, folder):
    expected = {}
    for page_id, page_html in (
        connect_duckdb(folder).sql("SELECT page_id, html FROM pages").fetchall()
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (" ".join(html.unescape(node).split()) for node in text_nodes)
        expected[page_id] = "\n".join(filter(None, lines))
    actual = queries.page_main_text(spark, folder).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_identifies_languages_of_held_out_documents(spark, folder):
    true_labels = dict(
        connect_duckdb(folder).sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    predictions = queries.document_languages(spark, folder).filter("held_out").collect()
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 100
    )


def test_held_out_toxic_documents_rank_above_clean_ones(spark, datasets):
    folder = str(datasets / "sf0.1")
    true_labels = dict(
        connect_duckdb(folder).sql("SELECT doc_id, toxic FROM labels").fetchall()
    )
    predictions = queries.document_toxicity(spark, folder).filter("held_out").collect()
    clean, toxic = (
        [row for row in predictions if true_labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    concordant_pairs = sum(
        toxic_row.score > clean_row.score for toxic_row in toxic for clean_row in clean
    )
    assert concordant_pairs >= 0.95 * len(toxic) * len(clean)
    assert sum(row.predicted for row in toxic) >= 0.85 * len(toxic)
    assert sum(row.predicted for row in clean) <= 0.03 * len(clean)


def test_flags_documents_quoting_benchmark_items_as_contaminated(spark, folder):
    flagged_df = (
        queries.benchmark_contamination(spark, folder)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_matches_sql(flagged_df, folder, sql.DOCUMENTS_QUOTING_AN_ITEM)


def test_fingerprints_are_16_hex_digits_and_duplicates_share_a_component(spark, folder):
    rows_by_id = {
        row.doc_id: row for row in queries.simhash_components(spark, folder).collect()
    }
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in rows_by_id.values()
    )
    for doc_id, keep_id, *_ in connect_duckdb(folder).sql(sql.EXACT_COPIES).fetchall():
        assert (
            rows_by_id[doc_id].component_id
            == rows_by_id[keep_id].component_id
            <= doc_id
        )


def test_renders_every_conversation_turn(spark, folder):
    rows_by_id = {
        row.conv_id: row
        for row in queries.formatted_conversations(spark, folder).collect()
    }
    for conv_id, text in (
        connect_duckdb(folder).sql("SELECT conv_id, text FROM conversations").fetchall()
    ):
        assert (
            text in rows_by_id[conv_id].text
            and rows_by_id[conv_id].roles[-1] == "assistant"
        )
