"""Snapshot history maintenance: duplicate detection, compaction and the contracts table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chaintape.functions import contracts
from chaintape.operators.joins import lookup
from chaintape.schemas import CONTRACT_KEY, CONTRACT_DAY_KEY, READING_KEY
from chaintape.sources.files import OwnFolder
from chaintape.sources.scratch import stage

# A row counts as changed if it has volume or differs from the previous row in any of these columns.
QUOTED_VALUES = ["last_price", "bid", "ask", "open_interest", "implied_volatility"]

# A contract with more rows than this in one day is treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = 100_000

_STORED_ORDER = ["download_ts", "row_id"]


def find_duplicate_snapshots(snapshots: DataFrame, folder: OwnFolder) -> DataFrame:
    """Return the redundant rows of readings stored more than once, each with its ``kept_row_id``.

    The row with the highest volume is kept, with ties broken by lowest ID. Duplicates are rare,
    so only key hashes are shuffled to find the candidate rows.
    The returned DataFrame reads from data staged in ``folder``.
    """
    hashed = snapshots.select(
        "row_id", *READING_KEY, "volume", xxhash64(*READING_KEY).alias("digest")
    )
    duplicate_hashes = stage(
        hashed.groupBy("digest").count().filter("count > 1").drop("count"), folder
    )
    candidates = stage(
        hashed.join(duplicate_hashes, "digest", "left_semi").drop("digest"), folder
    )
    kept_row_ids = candidates.groupBy(*READING_KEY).agg(
        expr("max_by(row_id, struct(volume, ~row_id)) AS kept_row_id")
    )
    duplicates = lookup(candidates, kept_row_ids, READING_KEY).filter(
        "row_id != kept_row_id"
    )
    return duplicates.select("row_id", *READING_KEY, "volume", "kept_row_id")


def compact_snapshots(
    snapshots: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Run-length encode snapshots by merging each unchanged row into the previous row.

    Each retained row gets a ``last_seen_ts`` and ``row_count`` covering its run. Input that already
    has these columns can be compacted again.

    Rows are range-partitioned by contract in one shuffle, so a pull's rows stay close and compress
    well. Only contract-days above ``skew_threshold`` rows need extra passes to be split.
    """
    runs = snapshots
    if "row_count" not in snapshots.columns:
        runs = snapshots.selectExpr(
            "*", "download_ts AS last_seen_ts", "1L AS row_count"
        )
    key_hash = xxhash64(*CONTRACT_DAY_KEY)
    key_counts = runs.groupBy(key_hash).count()
    skewed_hashes = [
        row[0] for row in key_counts.filter(col("count") > skew_threshold).collect()
    ]
    unskewed_runs = runs.filter(~key_hash.isin(skewed_hashes)).repartitionByRange(
        *CONTRACT_DAY_KEY
    )
    compacted = _merge_unchanged_runs(unskewed_runs, CONTRACT_DAY_KEY, lit(True))
    return (
        compacted.unionByName(
            _compact_skewed_contracts(runs.filter(key_hash.isin(skewed_hashes)))
        )
        if skewed_hashes
        else compacted
    )


def _compact_skewed_contracts(runs: DataFrame) -> DataFrame:
    """Compact contracts that have too many rows for one task.

    The first pass merges within evenly sized range partitions, which splits a skewed contract. The
    second merges across partition boundaries, where only a partition's first run can continue the
    previous partition's last. Interior runs are final, so each forms its own group in that pass.
    """
    partitioned = runs.repartitionByRange(*CONTRACT_DAY_KEY, *_STORED_ORDER)
    partition_cols = [*CONTRACT_DAY_KEY, "_slice"]
    partial_runs = _merge_unchanged_runs(
        partitioned.withColumn("_slice", spark_partition_id()),
        partition_cols,
        lit(True),
    )
    partition_window = Window.partitionBy(*partition_cols).orderBy(*_STORED_ORDER)
    is_first, is_last = (
        offset_fn("row_id").over(partition_window).isNull() for offset_fn in (lag, lead)
    )
    flagged_runs = partial_runs.withColumns(
        {"_opens": is_first, "_inner_id": when(~is_first & ~is_last, col("row_id"))}
    )
    merged_runs = _merge_unchanged_runs(
        flagged_runs, [*CONTRACT_DAY_KEY, "_inner_id"], col("_opens")
    )
    return merged_runs.drop("_slice", "_opens", "_inner_id")


def _merge_unchanged_runs(
    runs: DataFrame, group_cols: list[str], can_merge: Column
) -> DataFrame:
    """Merge each unchanged run with no volume into the previous run. All windows share one sort."""
    ordered_window = Window.partitionBy(*group_cols).orderBy(*_STORED_ORDER)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quote = struct(*QUOTED_VALUES)
    is_unchanged = quote.eqNullSafe(lag(quote).over(ordered_window))
    helper_cols = {
        "_is_head": ~(can_merge & expr("coalesce(volume, 0) = 0") & is_unchanged),
        "_rows_before": coalesce(F.sum("row_count").over(preceding_window), lit(0)),
        "_seen_before": lag("last_seen_ts").over(ordered_window),
        "_rows_in_all": F.sum("row_count").over(full_window),
        "_seen_in_all": F.max("last_seen_ts").over(full_window),
    }
    run_end_offset = coalesce(lead("_rows_before").over(ordered_window), "_rows_in_all")
    run_summary_cols = {
        "last_seen_ts": coalesce(
            lead("_seen_before").over(ordered_window), "_seen_in_all"
        ),
        "row_count": run_end_offset - col("_rows_before"),
    }
    return (
        runs.withColumns(helper_cols)
        .filter("_is_head")
        .withColumns(run_summary_cols)
        .drop(*helper_cols)
    )


def summarize_contracts(rows: DataFrame, is_new: bool) -> DataFrame:
    """Return each contract's terms and its first and last pull timestamps in ``rows``."""
    summary = rows.groupBy(*CONTRACT_KEY).agg(
        F.min("download_ts").alias("first_seen_ts"),
        F.max("download_ts").alias("last_seen_ts"),
    )
    return _with_contract_terms(summary.withColumn("is_new", lit(is_new)))


def combine_sightings(existing: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two ``summarize_contracts`` results. A contract is new only if all its rows are new."""
    grouped = existing.unionByName(more).groupBy(*CONTRACT_KEY)
    return _with_contract_terms(
        grouped.agg(
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("last_seen_ts").alias("last_seen_ts"),
            bool_and("is_new").alias("is_new"),
        )
    )


def _with_contract_terms(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "name_root": contracts.root(),
            "option_type": contracts.option_type(),
            "strike": contracts.strike(),
            "expiration_date": contracts.expiration_date(),
            "expiration_month": contracts.expiration_month(),
        }
    )
