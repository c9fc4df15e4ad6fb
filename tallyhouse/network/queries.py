"""Entry points for running the network analyses on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.network import communities, flows, groups, similarity
from tallyhouse.schemas import POSTINGS
from tallyhouse.sources.dataset import read_table


def account_groups(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Find connected components of accounts, exposing groups isolated from the rest of the bank."""
    return groups.find_connected_components(read_table(spark, dataset_dir, POSTINGS))


def circular_flow_groups(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Find each month's strongly connected components, in which money can flow in a cycle."""
    return groups.find_strongly_connected_components(
        read_table(spark, dataset_dir, POSTINGS)
    )


def account_rank(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the posting graph."""
    return flows.page_rank(read_table(spark, dataset_dir, POSTINGS))


def funds_trace(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Trace which accounts the most frequent payer's funds could have reached, and how soon."""
    postings = read_table(spark, dataset_dir, POSTINGS)
    return flows.trace_funds(postings, flows.find_top_payer(postings))


def same_day_round_trips(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Find same-day transfer cycles of three accounts, which inflate turnover."""
    return flows.find_round_trips(read_table(spark, dataset_dir, POSTINGS))


def account_communities(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Detect communities of accounts that transact mostly with each other."""
    return communities.detect_communities(read_table(spark, dataset_dir, POSTINGS))


def similar_accounts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Find account pairs with nearly identical counterparties, e.g. after a faulty migration."""
    return similarity.similar_accounts(read_table(spark, dataset_dir, POSTINGS))
