"""Dealer trade price prediction: three naive baselines and a regression model to compare against them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    log10,
    sort_array,
    struct,
    try_divide,
    when,
)

from recordmill.operators.frames import union_by_name
from recordmill.operators.joins import lookup_join
from recordmill.operators.sequences import with_preceding_aggregates
from recordmill.plans.bonds.trades import (
    get_most_traded,
    filter_priced_dealer_trades,
    parse_trade_time,
)
from recordmill.scratch import materialize_with_metrics
from recordmill.sources.raw_tables import BOND_TRADES
from recordmill.sources.tables import Table
from recordmill.sources.warehouse import Warehouse

BOND_DAY_KEY = ["cusip", "trade_date"]
INTRADAY_ORDER = ["time_of_trade", "source_file", "line_no"]
MEASURES = {"price": "dollar_price", "yield": "yield_pct"}
PREDICTORS = ["first", "best", "last"]
ERROR_COLUMNS = [
    f"{measure}_mae_{predictor}" for measure in MEASURES for predictor in PREDICTORS
]

MODEL_ERRORS = Table(
    "bond_price_model_errors",
    "Mean absolute errors of the price model and its baseline on held-out trades.",
    {
        "fitted": "False if no training price ever moved, so that the prediction is the day's typical price alone."
    },
)

# L2 (ridge) penalty. It is divided by the training row count, so it only matters for small training sets.
_SHRINKAGE = 20.0


def _get_timed_dealer_trades(trades_df: DataFrame) -> DataFrame:
    return filter_priced_dealer_trades(trades_df).withColumn(
        "time_of_trade", parse_trade_time("time_of_trade")
    )


def compute_baseline_errors(
    trades_df: DataFrame,
    max_bonds: int,
    trades_above: int,
    dates_above: int,
    min_daily_trades: int,
) -> DataFrame:
    """Compute daily mean absolute errors for the most traded bonds, on days with at least `min_daily_trades` trades.

    'first' predicts every trade from the day's first trade, 'best' from the daily mean (a look-ahead
    baseline), and 'last' predicts the day's first trade from the bond's previous trade. The predictors
    come from daily aggregates, which avoids sorting all of a bond's trades in a single partition.
    """
    dealer_trades_df = _get_timed_dealer_trades(trades_df)
    activity_df = dealer_trades_df.groupBy("cusip").agg(
        count("*").alias("count"), count_distinct("trade_date").alias("dates")
    )
    top_cusips = get_most_traded(
        activity_df.filter(
            (col("count") > trades_above) & (col("dates") > dates_above)
        ),
        max_bonds,
    )
    dealer_trades_df = dealer_trades_df.filter(col("cusip").isin(*top_cusips))

    trade_struct = struct(*INTRADAY_ORDER, *MEASURES.values())
    daily_df = dealer_trades_df.groupBy(*BOND_DAY_KEY).agg(
        count("*").alias("num_trades"),
        F.min(trade_struct).alias("first"),
        struct(*(avg(column).alias(column) for column in MEASURES.values())).alias(
            "best"
        ),
        F.max(trade_struct).alias("last"),
    )
    daily_df = daily_df.withColumn(
        "last", lag("last").over(Window.partitionBy("cusip").orderBy("trade_date"))
    )
    active_days_df = daily_df.filter(col("num_trades") >= min_daily_trades)

    def build_mae_expr(column: str, predictor: str) -> Column:
        actual = col("first")[column] if predictor == "last" else col(column)
        return (F.max if predictor == "last" else avg)(
            F.abs(actual - col(predictor)[column])
        )

    mae_exprs = (
        build_mae_expr(column, predictor)
        for column in MEASURES.values()
        for predictor in PREDICTORS
    )
    grouped_trades = lookup_join(
        dealer_trades_df, active_days_df, BOND_DAY_KEY
    ).groupBy(*BOND_DAY_KEY, "num_trades")
    return grouped_trades.agg(
        *(expr.alias(name) for name, expr in zip(ERROR_COLUMNS, mae_exprs))
    )


def bond_baseline_pricing(
    spark: SparkSession,
    data_dir: str,
    *,
    bonds: int = 500,
    trades_above: int = 1000,
    dates_above: int = 100,
    min_daily_trades: int = 20,
) -> DataFrame:
    """Evaluate three naive price and yield predictors on high-activity days for the most traded bonds."""
    return compute_baseline_errors(
        BOND_TRADES.read(spark, data_dir),
        bonds,
        trades_above,
        dates_above,
        min_daily_trades,
    )


def summarize_errors(daily_errors_df: DataFrame) -> DataFrame:
    """Average the daily errors per bond, plus an overall row with a null cusip. Bond-days are weighted equally."""
    with_total_df = daily_errors_df.withColumn(
        "cusip", explode(array("cusip", lit(None)))
    )
    empty_total_df = daily_errors_df.sparkSession.sql("SELECT string(NULL) AS cusip")
    return (
        union_by_name([with_total_df, empty_total_df])
        .groupBy("cusip")
        .agg(
            count("trade_date").alias("num_days"),
            avg("num_trades").alias("avg_daily_trades"),
            *(avg(name).alias(name) for name in ERROR_COLUMNS),
        )
    )


def bond_baseline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the baseline errors per bond and overall, as a benchmark for pricing models."""
    return summarize_errors(bond_baseline_pricing(spark, data_dir))


def _damped_deviation(price: Column) -> Column:
    """Return the deviation from the `anchor` reference price, smoothly down-weighting outliers (likely typos)."""
    deviation = price - col("anchor")
    return deviation / (1 + deviation**4)


def _reference_price() -> Column:
    """Compute a robust reference price from the day's earlier trades.

    This is the median of the first price, the previous price and the mean of the prices between them.
    With at least three earlier trades these inputs are disjoint, so the median is robust to a single outlier.
    """
    first_price, previous_price, price_sum, trade_count = map(
        col, ("baseline_price", "previous.dollar_price", "prices", "trades")
    )
    interior_mean = when(
        trade_count > 2, (price_sum - first_price - previous_price) / (trade_count - 2)
    ).otherwise(first_price)
    return sort_array(array(first_price, previous_price, interior_mean))[1]


def _build_pricing_features(trades_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return labeled examples and feature column names, excluding the first trade of each bond-day.

    To avoid leakage, features use only earlier trades and the trade's own attributes.
    """
    price = col("dollar_price")
    log_size = log10("par_traded")
    input_cols = [
        *BOND_DAY_KEY,
        *INTRADAY_ORDER,
        "dollar_price",
        "par_traded",
        "rtrs_control_number",
        "version_number",
        "ats_indicator",
    ]
    with_history_df = with_preceding_aggregates(
        _get_timed_dealer_trades(trades_df).select(*input_cols),
        BOND_DAY_KEY,
        INTRADAY_ORDER,
        earliest={"baseline_price": price},
        latest={"previous": struct(price, "rtrs_control_number", "version_number")},
        sums={
            "prices": price,
            "trades": lit(1),
            "sizes": log_size,
            "sized_trades": log_size.isNotNull().cast("int"),
        },
    )
    with_reference_df = with_history_df.filter(col("trades") > 0).withColumn(
        "anchor", _reference_price()
    )
    drift = _damped_deviation(col("previous.dollar_price"))
    is_same_trade = col("rtrs_control_number") == col("previous.rtrs_control_number")
    feature_exprs = {
        "drift": drift,
        "opening_gap": _damped_deviation(col("baseline_price")),
        "mean_gap": _damped_deviation(col("prices") / col("trades")),
        "relative_size": log_size - try_divide("sizes", "sized_trades"),
        "drift_of_same_trade": when(is_same_trade, drift),
        "is_correction": (
            is_same_trade & F.expr("version_number != previous.version_number")
        ).cast("double"),
        "is_electronic": col("ats_indicator").isNotNull().cast("double"),
    }
    examples_df = with_reference_df.select(
        "source_file",
        "line_no",
        *BOND_DAY_KEY,
        "dollar_price",
        "baseline_price",
        "anchor",
        (price - col("anchor")).alias("label"),
        *(coalesce(expr, lit(0.0)).alias(name) for name, expr in feature_exprs.items()),
    )
    return examples_df, list(feature_exprs)


def predict_prices(
    trades_df: DataFrame, train_before: dt.date
) -> tuple[DataFrame, bool]:
    """Return price predictions for trades on or after `train_before`, and whether a model was fitted.

    Each prediction is the intraday reference price plus a linear correction trained on trades before
    `train_before`. Huber loss makes the fit robust to outliers, so they do not need to be filtered out.
    """
    examples_df, feature_cols = _build_pricing_features(trades_df)
    is_holdout = col("trade_date") >= train_before
    examples_df, metrics = materialize_with_metrics(
        examples_df,
        rows=count_if(~is_holdout),
        moves=count_if(~is_holdout & (col("label") != 0)),
    )
    prediction = col("anchor")
    fitted = metrics["moves"] > 0
    if fitted:
        train_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(examples_df.filter(~is_holdout))
        model = LinearRegression(
            loss="huber", regParam=_SHRINKAGE / metrics["rows"], tol=1e-5
        ).fit(train_df)
        terms = (
            col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        )
        prediction = sum(terms, prediction + model.intercept)
    output_cols = [
        "source_file",
        "line_no",
        *BOND_DAY_KEY,
        "dollar_price",
        "baseline_price",
    ]
    return (
        examples_df.filter(is_holdout).select(
            *output_cols, prediction.alias("predicted_price")
        ),
        fitted,
    )


def bond_price_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    train_before: dt.date = dt.date(2020, 1, 1),
) -> DataFrame:
    """Train the price model, publish its MAE alongside the first-trade baseline's, and return holdout predictions."""
    predictions_df, fitted = predict_prices(
        BOND_TRADES.read(spark, data_dir), train_before
    )
    errors_df = predictions_df.agg(
        count("*").alias("num_trades"),
        avg(F.abs(col("predicted_price") - col("dollar_price"))).alias("model_mae"),
        avg(F.abs(col("baseline_price") - col("dollar_price"))).alias("baseline_mae"),
        lit(fitted).alias("fitted"),
    )
    (warehouse or Warehouse.scratch(spark)).replace(MODEL_ERRORS, errors_df)
    return predictions_df
