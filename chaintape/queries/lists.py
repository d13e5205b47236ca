"""Queries over symbol lists, shards and ticker renames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintape.operators import quotes, renames, shards, symbol_lists
from chaintape.plans import daily
from chaintape.sources.dataset import Dataset
from chaintape.sources.tables import collect_partition_values


def refresh_symbol_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing dates in a copy of the symbol list table and return all entries."""
    dataset = Dataset(spark, sf_dir)
    entries = daily.refresh_lists(dataset.listings, dataset.copy_of_lists()).read()
    is_new = ~col("list_date").isin(
        collect_partition_values(dataset.lists, "list_date")
    )
    numbered_entries = symbol_lists.with_positions(entries)
    return numbered_entries.select(
        "list_date", "list_pos", "symbol", is_new.alias("is_new")
    )


def build_symbol_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build each day's symbol list from the index constituent pages, even if one is stored."""
    return symbol_lists.build_lists(Dataset(spark, sf_dir).listings)


def latest_symbol_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct symbols in the latest list, which the next crawl will use."""
    return symbol_lists.get_latest_list(Dataset(spark, sf_dir).lists)


def symbol_list_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the effective symbol list and its age for each date in the history and feed."""
    dataset = Dataset(spark, sf_dir)
    return symbol_lists.list_freshness(
        quotes.union_quotes(dataset.snapshots, dataset.quotes), dataset.lists
    )


def list_membership_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods during which each symbol was on the list."""
    return symbol_lists.membership_periods(Dataset(spark, sf_dir).lists)


def list_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each day's symbol list with the symbols actually pulled."""
    dataset = Dataset(spark, sf_dir)
    return symbol_lists.list_coverage(dataset.snapshots, dataset.lists)


def assign_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a shard to each symbol in every list."""
    lists = Dataset(spark, sf_dir).lists
    is_latest = col("list_date") == symbol_lists.get_latest_list_date(lists).scalar()
    return shards.assign_shards(lists).withColumn("is_latest", is_latest)


def shard_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's share of its shard's daily row count."""
    dataset = Dataset(spark, sf_dir)
    return shards.shard_load(dataset.snapshots, dataset.lists)


def shard_liveness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each worker made any pulls in each 15-minute bucket."""
    dataset = Dataset(spark, sf_dir)
    return shards.shard_liveness(dataset.snapshots, dataset.lists)


def shard_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the outage periods of each worker."""
    dataset = Dataset(spark, sf_dir)
    return shards.find_shard_outages(dataset.snapshots, dataset.lists)


def balance_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the latest symbol list into shards of roughly equal crawl time."""
    dataset = Dataset(spark, sf_dir)
    return shards.balance_shards(dataset.lists, dataset.timings)


def resolve_renamed_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map every symbol ever listed to the ticker the site uses for it."""
    dataset = Dataset(spark, sf_dir)
    return renames.resolve_symbols(dataset.lists, dataset.lookups)


def symbol_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each chain of renames to its current ticker."""
    return renames.symbol_lineage(Dataset(spark, sf_dir).lookups)
