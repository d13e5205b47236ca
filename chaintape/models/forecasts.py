"""Forecasts of next-pull trading, afternoon volume and the direction of the next close.

To avoid data leakage, features only use rows pulled before the prediction time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, greatest, lag, lead, least, lit

from chaintape.functions import clock
from chaintape.models.linear import LinearModel
from chaintape.operators.activity import traded_volume_by_pull
from chaintape.operators.market import daily_flow
from chaintape.schemas import DATED_PULL_KEY, SYMBOL_DAY_KEY
from chaintape.settings import GRID
from chaintape.sources.scratch import materialize
from chaintape.sources.tables import collect_partition_values

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_PRIOR_DAYS_WINDOW = (
    f"OVER (PARTITION BY symbol ORDER BY download_date {_PRECEDING_ROWS_FRAME})"
)
_INTRADAY_WINDOW_SPEC = "PARTITION BY download_date, symbol ORDER BY download_ts"


@dataclass(frozen=True)
class Forecast:
    """A prediction task.

    ``examples`` transforms snapshots into rows with the inputs for ``features`` and ``known_on``,
    the date the label became available (null if still unknown). ``label`` is the SQL expression
    for the training target. ``answer`` is the SQL expression that converts the model's
    ``prediction`` to an output column, which is returned alongside the ``shown`` columns.
    """

    examples: Callable[[DataFrame], DataFrame]
    features: dict[str, str]
    label: str
    is_logistic: bool
    shown: tuple[str, ...]
    answer: str

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        """Build all examples from ``snapshots`` and compute their feature columns."""
        passthrough_cols = dict.fromkeys(["download_date", "known_on", *self.shown])
        feature_exprs = (
            f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in self.features.items()
        )
        return self.examples(snapshots).selectExpr(*passthrough_cols, *feature_exprs)

    def train(self, prepared: DataFrame, cutoff_date: date) -> LinearModel:
        """Fit a model on the examples whose label was known before ``cutoff_date``."""
        training_data = prepared.filter(col("known_on") < cutoff_date)
        return LinearModel.fit(
            training_data, list(self.features), self.label, self.is_logistic
        )

    def score(self, prepared: DataFrame, model: LinearModel) -> DataFrame:
        """Return predictions for all examples, including unlabelled ones."""
        predictions = prepared.withColumn("prediction", model.predict())
        return predictions.selectExpr(*self.shown, self.answer)

    def backtest(
        self, snapshots: DataFrame, model_path: str, test_days: int = 3
    ) -> DataFrame:
        """Hold out the last ``test_days``, train and save a model, and score labelled test rows."""
        first_test_day = min(
            sorted(collect_partition_values(snapshots))[-test_days:], default=date.max
        )
        prepared = materialize(self.prepare(snapshots).filter("known_on IS NOT NULL"))
        model = self.train(prepared, first_test_day)
        model.save(snapshots.sparkSession, model_path)
        return self.score(
            prepared.filter(col("download_date") >= first_test_day), model
        )


def _elapsed_trading_hours() -> Column:
    """Return the trading hours elapsed as of a pull, clamped to the span of the bucket grid."""
    session_micros = lit(clock.to_micros(GRID.size * GRID.width))
    elapsed = least(greatest(GRID.offset(), lit(0)), session_micros)
    return elapsed / clock.to_micros(timedelta(hours=1))


def _build_pull_examples(snapshots: DataFrame) -> DataFrame:
    """Build one example per pull, with the trading hours since the previous pull.

    Each symbol's first pull of the day is excluded.
    """
    pulls = (
        snapshots.groupBy(*DATED_PULL_KEY)
        .agg(
            expr("bool_or(volume > 0) IS TRUE AS traded"),
            expr(
                "bool_or(endswith(source_time, 'market closed')) IS TRUE AS is_closed"
            ),
        )
        .withColumn("hours", _elapsed_trading_hours())
        .selectExpr(
            *DATED_PULL_KEY,
            "traded",
            "hours",
            f"hours - lag(hours) OVER ({_INTRADAY_WINDOW_SPEC}) AS exposure",
            f"lag(traded) OVER ({_INTRADAY_WINDOW_SPEC}) AS traded_last",
            f"lag(is_closed AND hours > 0) OVER ({_INTRADAY_WINDOW_SPEC}) AS was_closed",
        )
        .filter("exposure IS NOT NULL")
        .selectExpr(
            "*",
            f"count_if(traded) OVER ({_INTRADAY_WINDOW_SPEC} {_PRECEDING_ROWS_FRAME}) AS hits_today",
            f"count_if(NOT traded AND exposure > 0) OVER ({_INTRADAY_WINDOW_SPEC} {_PRECEDING_ROWS_FRAME}) AS misses_today",
        )
    )
    pulls = materialize(pulls)
    daily_counts = pulls.groupBy(*SYMBOL_DAY_KEY).agg(
        expr("count_if(traded) AS hits"),
        expr("count_if(NOT traded AND exposure > 0) AS misses"),
    )
    historical_rates = daily_counts.selectExpr(
        *SYMBOL_DAY_KEY,
        f"""(coalesce(sum(hits) {_PRIOR_DAYS_WINDOW}, 0) + 0.5D)
            / (coalesce(sum(hits + misses) {_PRIOR_DAYS_WINDOW}, 0) + 1) AS usual_share""",
    )
    return pulls.join(historical_rates, SYMBOL_DAY_KEY).selectExpr(
        "*", "download_date AS known_on"
    )


def _build_afternoon_examples(snapshots: DataFrame) -> DataFrame:
    """Build one example per symbol and morning, labelled only if there is a pull after 15:30."""
    since_noon = expr(
        "download_ts - CAST(download_date AS TIMESTAMP_NTZ) - INTERVAL 12 HOURS"
    )
    daily_stats = (
        traded_volume_by_pull(snapshots)
        .withColumn("since_noon", since_noon)
        .withColumn("is_morning", expr("since_noon <= INTERVAL 0 HOURS"))
        .withColumn("hours", _elapsed_trading_hours())
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            expr("log1p(sum(if(is_morning, volume, NULL))) AS morning"),
            expr("max(if(is_morning, hours, 0)) AS hours_seen"),
            expr("count_if(is_morning AND volume > 0) AS hits"),
            expr("count_if(is_morning AND volume = 0) AS misses"),
            expr("max(if(is_morning, volume, 0)) AS largest"),
            expr("sum(if(is_morning, 0, volume)) AS actual_volume"),
            expr("max(since_noon) > INTERVAL 210 MINUTES AS is_complete"),
        )
        .filter("morning IS NOT NULL")
    )
    is_baseline_day = "is_complete AND (morning > 0 OR actual_volume > 0)"
    return daily_stats.selectExpr(
        "*",
        "if(is_complete, download_date, NULL) AS known_on",
        f"avg(if({is_baseline_day}, morning, NULL)) {_PRIOR_DAYS_WINDOW} AS past_morning",
        f"avg(if({is_baseline_day}, log1p(actual_volume), NULL)) {_PRIOR_DAYS_WINDOW} AS past_afternoon",
    )


def _build_direction_examples(snapshots: DataFrame) -> DataFrame:
    """Build one example per symbol and day with a closing price, labelled by the next close."""
    symbol_window = Window.partitionBy("symbol").orderBy("download_date")
    closes = daily_flow(snapshots).filter("close_price IS NOT NULL")
    return closes.withColumns(
        {
            "went_up": lead("close_price").over(symbol_window) > col("close_price"),
            "known_on": lead("download_date").over(symbol_window),
            "previous_close": lag("close_price").over(symbol_window),
            # The call/put imbalance is noisy at low volume, so shrink it towards zero.
            "balance": expr(
                "(call_volume - put_volume) / (call_volume + put_volume + 20)"
            ),
        }
    ).selectExpr("*", f"avg(balance) {_PRIOR_DAYS_WINDOW} AS past_balance")


NEXT_PULL_TRADES = Forecast(
    _build_pull_examples,
    features={
        "usual_odds": "ln(usual_share / (1 - usual_share))",
        "odds_today": "ln((hits_today + 3 * usual_share) / (misses_today + 3 * (1 - usual_share)))",
        "log_exposure": "ln(exposure + 0.002)",
        "last_pull_traded": "traded_last",
        "market_was_closed": "was_closed",
        "from_midday": "hours - 3.25",
        "from_midday_squared": "pow(hours - 3.25, 2)",
    },
    label="traded",
    is_logistic=True,
    shown=("symbol", "download_ts", "traded"),
    answer="prediction AS probability",
)

AFTERNOON_VOLUME = Forecast(
    _build_afternoon_examples,
    features={
        "log_morning": "morning",
        "log_steady_morning": "ln(greatest(exp(morning) - largest, 1))",
        "morning_hours": "hours_seen",
        "traded_share": "(hits + 0.5) / (hits + misses + 1)",
        "usual_morning": "coalesce(past_morning, morning)",
        "usual_afternoon": "coalesce(past_afternoon, morning)",
    },
    label="log1p(actual_volume)",
    is_logistic=False,
    shown=("download_date", "symbol", "actual_volume"),
    answer="expm1(least(greatest(prediction, 0), 40)) AS forecast_volume",
)

UNDERLYING_DIRECTION = Forecast(
    _build_direction_examples,
    features={
        "imbalance": "balance",
        "usual_imbalance": "coalesce(past_balance, 0)",
        "last_move": "coalesce(tanh(50 * ln(close_price / previous_close)), 0)",
    },
    label="went_up",
    is_logistic=True,
    shown=("download_date", "symbol", "went_up"),
    answer="prediction AS probability",
)
