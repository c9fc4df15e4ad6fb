"""Every query with a single correct result must match its reference SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, pair_queries_with_sql, settings

QUERIES = {
    name: pair
    for package in ("jobs", "reports", "audit", "network", "streaming")
    for name, pair in pair_queries_with_sql(
        import_module(f"tallyhouse.{package}.queries"),
        import_module(f"tallyhouse.{package}.sql"),
    ).items()
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_dataset(spark, odd_dataset, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dataset), odd_dataset, sql)


@pytest.mark.parametrize("name", ["load_all", "balance_range", "month_end_close"])
def test_matches_sql_on_sample_dataset(spark, datasets, name):
    query, sql = QUERIES[name]
    folder = str(datasets / "sf0.01")
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "name",
    ["extract_profile", "first_digit_test", "log_job_stats", "stream_log_errors"],
)
def test_matches_sql_without_ansi_mode_across_dst_transition(spark, odd_dataset, name):
    query, sql = QUERIES[name]
    spark_conf = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    with settings(spark, spark_conf):
        assert_matches_sql(query(spark, odd_dataset), odd_dataset, sql)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    ["load_accounts", "postings_enriched", "account_reference_check", "log_job_stats"],
)
def test_matches_sql_without_broadcast_joins(spark, odd_dataset, name):
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dataset), odd_dataset, sql)
