"""Market analytics on snapshot history: rankings, ratios, bars, resampled chains and term structure.

Calls and puts are classified by contract name because the stored ``option_type`` is unreliable.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from chaintape.functions import clock, contracts
from chaintape.functions.expressions import evaluate_once
from chaintape.operators.activity import (
    SYMBOL_BUCKET_KEY,
    TRADED_VOLUME_SQL,
    assign_buckets,
    label_buckets,
)
from chaintape.operators.joins import lookup
from chaintape.operators.numbering import number_days
from chaintape.schemas import (
    CONTRACT_KEY,
    CONTRACT_DAY_KEY,
    DATED_PULL_KEY,
    SYMBOL_DAY_KEY,
)
from chaintape.settings import GRID, BucketGrid
from chaintape.sources.scratch import materialize

_STORED_ORDER = "struct(download_ts, row_id)"


def top_contracts(snapshots: DataFrame, count: int = 100) -> DataFrame:
    """Return each day's most traded contracts, with their share of that day's total volume.

    For ``count`` up to 1000, Spark applies the top-N limit in each task before shuffling by day.
    """
    contract_volumes = (
        snapshots.filter("volume > 0")
        .groupBy(*CONTRACT_DAY_KEY)
        .agg(F.sum("volume").alias("volume"))
    )
    daily_totals = contract_volumes.groupBy("download_date").agg(
        F.sum("volume").alias("total")
    )
    rank_window = Window.partitionBy("download_date").orderBy(
        desc("volume"), *CONTRACT_KEY
    )
    return (
        contract_volumes.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= count)
        .join(broadcast(daily_totals), "download_date")
        .selectExpr(
            "download_date",
            "rank_no",
            *CONTRACT_KEY,
            "volume",
            "volume / total AS day_share",
        )
    )


def unusual_volume(
    snapshots: DataFrame, lookback_days: int = 5, min_days: int = 3, factor: float = 3
) -> DataFrame:
    """Compare each symbol's daily volume with its mean over the prior ``lookback_days`` with data."""
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("download_date")
        .rowsBetween(-lookback_days, -1)
    )
    return (
        snapshots.groupBy(*SYMBOL_DAY_KEY)
        .agg(expr(f"sum({TRADED_VOLUME_SQL}) AS volume"))
        .withColumns(
            {
                "total": F.sum("volume").over(lookback_window),
                "days": F.count("*").over(lookback_window),
            }
        )
        .withColumn(
            "baseline", expr(f"if(days >= {min_days}, try_divide(total, days), NULL)")
        )
        .selectExpr(
            *SYMBOL_DAY_KEY,
            "volume",
            "baseline",
            "try_divide(volume, baseline) AS volume_ratio",
            f"(baseline > 0 AND volume * days >= {factor} * total) IS TRUE AS is_unusual",
        )
    )


def volume_by_expiry_and_moneyness(snapshots: DataFrame) -> DataFrame:
    """Aggregate daily volume and contract counts by expiry band and moneyness, with ``all`` subtotals."""
    expiry_band_sql = """CASE WHEN datediff(expiration_date, download_date) > 30 THEN '31+'
                   WHEN datediff(expiration_date, download_date) > 7 THEN '8-30'
                   WHEN expiration_date >= download_date THEN '0-7'
                   ELSE 'unknown' END AS expiry_band"""
    moneyness_sql = """CASE WHEN side IS NULL OR strike IS NULL OR underlying_price IS NULL
                            THEN 'unknown'
                        WHEN strike = underlying_price THEN 'at'
                        WHEN (side = 'Call') = (strike < underlying_price) THEN 'in'
                        ELSE 'out' END AS moneyness"""
    group_cols = ["download_date", "expiry_band", "moneyness"]
    per_contract = (
        _with_side(snapshots.filter("volume > 0"))
        .selectExpr(*CONTRACT_DAY_KEY, "volume", expiry_band_sql, moneyness_sql)
        .groupBy(*group_cols, *CONTRACT_KEY)
        .agg(F.sum("volume").alias("volume"))
    )
    grouping_sets = [
        group_cols,
        group_cols[:2],
        ["download_date", "moneyness"],
        ["download_date"],
    ]
    return (
        per_contract.groupingSets(grouping_sets, *group_cols)
        .agg(
            F.sum("volume").alias("volume"),
            count_distinct(*CONTRACT_KEY).alias("contracts"),
        )
        .fillna("all")
    )


def daily_flow(snapshots: DataFrame) -> DataFrame:
    """Return call, put and other volume and the last positive underlying price per symbol and day."""
    pulls = (
        _with_side(snapshots)
        .groupBy(*DATED_PULL_KEY)
        .agg(
            *_side_volume_aggregates(),
            expr(
                "max_by(underlying_price, if(underlying_price > 0, row_id, NULL)) AS price"
            ),
        )
    )
    return pulls.groupBy(*SYMBOL_DAY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("call_volume", "put_volume", "other_volume")
        ),
        expr("max_by(price, if(price IS NULL, NULL, download_ts)) AS close_price"),
    )


def put_call_ratio(snapshots: DataFrame) -> DataFrame:
    """Compute each symbol's put/call volume ratio, daily and over its last five days with data."""
    rolling_window = (
        Window.partitionBy("symbol").orderBy("download_date").rowsBetween(-4, 0)
    )
    daily_volumes = (
        _with_side(snapshots).groupBy(*SYMBOL_DAY_KEY).agg(*_side_volume_aggregates())
    )
    puts_5d = F.sum("put_volume").over(rolling_window)
    calls_5d = F.sum("call_volume").over(rolling_window)
    return daily_volumes.withColumns(
        {
            "ratio": try_divide("put_volume", "call_volume"),
            "ratio_5d": try_divide(puts_5d, calls_5d),
        }
    )


def flow_return_correlation(
    snapshots: DataFrame, horizons: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Compute the daily correlation across symbols between call-put imbalance and forward returns.

    Horizons count only the days that have data for at least one symbol.
    """
    closes = (
        daily_flow(snapshots)
        .filter("close_price IS NOT NULL")
        .join(broadcast(number_days(snapshots, "download_date")), "download_date")
        # Scale prices to whole numbers, which are exact as doubles, so equal returns compare equal.
        .selectExpr(
            *SYMBOL_DAY_KEY,
            "day_no",
            "try_divide(call_volume - put_volume, call_volume + put_volume) AS imbalance",
            "CAST(close_price * 10000 AS DOUBLE) AS close",
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    forward_closes = {
        horizon: F.max("close").over(symbol_window.rangeBetween(horizon, horizon))
        for horizon in horizons
    }
    forward_returns = [
        struct(
            lit(horizon).alias("horizon"),
            (forward_close / col("close") - 1).alias("gain"),
        )
        for horizon, forward_close in forward_closes.items()
    ]
    correlation_sql = """CASE WHEN count(*) >= 3 AND min(imbalance) < max(imbalance)
                                             AND min(gain) < max(gain)
        THEN try_divide(covar_pop(imbalance, gain), stddev_pop(imbalance) * stddev_pop(gain)) END"""
    return (
        closes.withColumn("outlooks", array(*forward_returns))
        .selectExpr("download_date", "imbalance", "inline(outlooks)")
        .dropna()
        .groupBy("download_date", "horizon")
        .agg(F.count("*").alias("pairs"), expr(correlation_sql).alias("correlation"))
    )


def underlying_bars(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Build OHLC bars for each underlying from its per-pull prices, with option volume."""
    # Pre-aggregate by pull so each step orders by a single scalar, which allows hash aggregation.
    row_order_sql = "if(underlying_price IS NULL, NULL, row_id)"
    pulls = snapshots.groupBy(*DATED_PULL_KEY).agg(
        expr(f"min_by(underlying_price, {row_order_sql}) AS open_price"),
        F.max("underlying_price").alias("high_price"),
        F.min("underlying_price").alias("low_price"),
        expr(f"max_by(underlying_price, {row_order_sql}) AS close_price"),
        F.sum("volume").alias("volume"),
    )
    pull_order_sql = "if(open_price IS NULL, NULL, download_ts)"
    buckets = assign_buckets(pulls, grid).groupBy(*SYMBOL_BUCKET_KEY)
    bars = buckets.agg(
        expr(f"min_by(open_price, {pull_order_sql}) AS open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        expr(f"max_by(close_price, {pull_order_sql}) AS close_price"),
        F.sum("volume").alias("volume"),
    )
    return label_buckets(bars, grid)


def contract_daily_bars(snapshots: DataFrame) -> DataFrame:
    """Build daily OHLC bars per contract from rows with positive volume, including VWAP."""
    trades = snapshots.filter("volume > 0 AND last_price IS NOT NULL")
    return trades.groupBy(*CONTRACT_DAY_KEY).agg(
        expr(f"min_by(last_price, {_STORED_ORDER}) AS open_price"),
        F.max("last_price").alias("high_price"),
        F.min("last_price").alias("low_price"),
        expr(f"max_by(last_price, {_STORED_ORDER}) AS close_price"),
        F.sum("volume").alias("volume"),
        expr(
            "CAST(sum(last_price * volume) AS DOUBLE) / sum(volume) AS weighted_price"
        ),
    )


def chain_as_of_buckets(snapshots: DataFrame, grid: BucketGrid = GRID) -> DataFrame:
    """Return each contract's latest quote and cumulative daily volume as of each bucket's end.

    A contract's last row in a bucket is forward-filled until its next bucket with data, so the
    as-of match needs no join, only a window over at most one row per bucket.
    """
    latest_per_bucket = (
        snapshots.withColumn("bucket", evaluate_once(greatest(grid.index(), lit(0))))
        .filter(f"bucket < {grid.size}")
        .groupBy(*CONTRACT_DAY_KEY, "bucket")
        .agg(
            expr("max(struct(download_ts, row_id, bid, ask, last_price)) AS seen"),
            expr("coalesce(sum(volume), 0) AS volume"),
        )
    )
    contract_day_window = Window.partitionBy(*CONTRACT_DAY_KEY).orderBy("bucket")
    bucket_end_sql = (
        f"{clock.to_micros(grid.first)} + (bucket + 1) * {clock.to_micros(grid.width)}L"
    )
    return (
        latest_per_bucket.withColumns(
            {
                "day_volume": F.sum("volume").over(contract_day_window),
                "replaced_in": lead("bucket", default=grid.size).over(
                    contract_day_window
                ),
            }
        )
        .withColumn("bucket", expr("explode(sequence(bucket, replaced_in - 1))"))
        .withColumn("grid_ts", clock.timestamp_at("download_date", bucket_end_sql))
        .selectExpr(*CONTRACT_KEY, "grid_ts", "seen.* EXCEPT (row_id)", "day_volume")
    )


def open_interest_change(snapshots: DataFrame) -> DataFrame:
    """Compute each contract's change in closing open interest since its previous day with a value."""
    row_order_sql = f"if(open_interest IS NULL, NULL, {_STORED_ORDER})"
    daily_interest = snapshots.groupBy(*CONTRACT_DAY_KEY).agg(
        expr(f"max_by(open_interest, {row_order_sql}) AS open_interest"),
        expr("coalesce(sum(volume), 0) AS volume"),
    )
    contract_window = Window.partitionBy(*CONTRACT_KEY).orderBy("download_date")
    return daily_interest.filter("open_interest IS NOT NULL").withColumns(
        {
            "previous_date": lag("download_date").over(contract_window),
            "previous_volume": lag("volume").over(contract_window),
            "interest_change": col("open_interest")
            - lag("open_interest").over(contract_window),
        }
    )


def atm_term_structure(snapshots: DataFrame) -> DataFrame:
    """Return closing call and put implied volatility at each expiration's nearest-the-money strike."""
    expiration_key = [*SYMBOL_DAY_KEY, "expiration_date"]
    quote_struct = "struct(download_ts, ~row_id AS precedence, underlying_price, implied_volatility)"
    strikes = (
        snapshots.withColumn("side", evaluate_once(contracts.option_type()))
        .filter("implied_volatility > 0")
        .dropna(subset=["side", "strike", "underlying_price", "expiration_date"])
        .groupBy(*expiration_key, "strike", "side")
        .agg(expr(f"max({quote_struct}) AS quote"))
    )
    strikes = materialize(strikes).withColumn("download_ts", col("quote.download_ts"))
    closing_quotes = strikes.groupBy(*expiration_key).agg(F.max("quote").alias("quote"))
    closing_prices = closing_quotes.selectExpr(
        "symbol",
        "expiration_date",
        "quote.download_ts",
        "quote.underlying_price AS price",
    )
    distance_struct = (
        "struct(abs(strike - price) AS distance, strike, quote.implied_volatility)"
    )
    nearest_strikes = (
        lookup(strikes, closing_prices, ["symbol", "expiration_date", "download_ts"])
        .groupBy(*expiration_key)
        .agg(
            F.max("download_ts").alias("download_ts"),
            F.max("price").alias("underlying_price"),
            expr(f"min({distance_struct}).strike AS strike"),
            expr(f"min(if(side = 'Call', {distance_struct}, NULL)) AS call"),
            expr(f"min(if(side = 'Put', {distance_struct}, NULL)) AS put"),
        )
    )
    return nearest_strikes.selectExpr(
        "* EXCEPT (call, put)",
        "if(call.strike = strike, call.implied_volatility, NULL) AS call_volatility",
        "if(put.strike = strike, put.implied_volatility, NULL) AS put_volatility",
    )


def _with_side(snapshots: DataFrame) -> DataFrame:
    """Add ``side`` only where volume is positive, which skips name parsing for most rows."""
    return snapshots.withColumn(
        "side", when(expr("volume > 0"), contracts.option_type())
    )


def _side_volume_aggregates() -> list:
    return [
        expr("sum(if(side = 'Call', volume, 0)) AS call_volume"),
        expr("sum(if(side = 'Put', volume, 0)) AS put_volume"),
        expr(f"sum(if(side IS NULL, {TRADED_VOLUME_SQL}, 0)) AS other_volume"),
    ]
