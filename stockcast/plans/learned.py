"""Learned demand forecasts: one month ahead, and a whole year at once.

The year-ahead forecast is described in :mod:`stockcast.operators.seasonal_model`.
The rest of this text is about the next month's.

The model learns next month's sales as a blend of demand levels known before
the month starts: last month's sales, the trailing three- and six-month means
and the same month a year earlier, times a damping factor.  A missing level
falls back to the next more recent one.  Nothing from the current month's
sales or stock, nor any metric built on them, is an input.

Fitting is direct empirical risk minimisation of MAPE, the measure the
forecast is judged by: every candidate blend on a grid of weights is scored
on the training rows in one aggregate pass (one sum per candidate, combined
partially on every task), and the blend with the lowest training MAPE wins.
The grid contains last month's sales alone, and a blend is only kept when,
fitted on the earlier training months, it also beats last month's sales on
the held-out later ones.  Levels scale with each
product, so one blend serves products of every size.  The fitted weights are
saved as a one-row model table.
"""

from __future__ import annotations

from datetime import date
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import evaluate as ev
from stockcast.operators import forecast as fc
from stockcast.operators import seasonal_model as sm
from stockcast.plans.backtest import sales_history, split_a_predictions
from stockcast.plans.panel import feature_rows
from stockcast.sources.releases import publish

# Demand levels known before the predicted month begins, most recent first.
LEVELS = ["sales_lag_1", "sales_roll_mean_3", "sales_roll_mean_6", "sales_lag_12"]
WEIGHT_STEP = 0.2
DAMPING = (0.9, 0.95, 1.0)


def candidate_blends(step: float = WEIGHT_STEP, damping=DAMPING) -> list[tuple[float, ...]]:
    """Weights on the levels that sum to one, on a grid of ``step``, times each damping factor."""
    n = round(1 / step)
    grid = [w for w in product(range(n + 1), repeat=len(LEVELS)) if sum(w) == n]
    return [tuple(d * wi / n for wi in w) for w in grid for d in damping]


def model_inputs(features: DataFrame) -> DataFrame:
    """Levels with missing values filled from the more recent ones, and the label.

    Last month's sales falls back to the first known level; a row with no
    level at all cannot be forecast from history and gets 0.
    """
    raw = [F.col(c).cast("double") for c in LEVELS]
    filled = [F.coalesce(*raw, F.lit(0.0))]
    for value in raw[1:]:
        filled.append(F.coalesce(value, filled[-1]))
    return features.select("productid", "date", *[v.alias(c) for v, c in zip(filled, LEVELS)],
                           F.col("sales_units").cast("double").alias("label"),
                           F.col(LEVELS[0]).isNotNull().alias("__known_last"))


def blend(weights: tuple[float, ...]):
    out = F.lit(0.0)
    for w, c in zip(weights, LEVELS):
        out = out + F.lit(w) * F.col(c)
    return F.greatest(out, F.lit(0.0))


def _errors(candidates: list[tuple[float, ...]]):
    """Per row, the relative error of every candidate, as one array (a single lambda, not one column each)."""
    grid = F.array(*[F.array(*[F.lit(float(x)) for x in w]) for w in candidates])
    levels = [F.col(c) for c in LEVELS]
    y = F.col("label")

    def error(w):
        forecast = levels[0] * w[0]
        for i in range(1, len(levels)):
            forecast = forecast + levels[i] * w[i]
        return F.abs(y - F.greatest(forecast, F.lit(0.0))) / F.abs(y)

    return F.transform(grid, error)


def candidate_mape(rows: DataFrame, candidates: list[tuple[float, ...]]) -> list[float] | None:
    """Training MAPE (as a fraction) of every candidate, on rows with a non-zero label and a known last month.

    MLlib's ``Summarizer`` averages the error vectors element-wise in one
    distributed pass.
    """
    y = F.col("label")
    scored = rows.filter(y.isNotNull() & (y != 0) & F.col("__known_last"))
    means = scored.select(array_to_vector(_errors(candidates)).alias("e")).agg(
        Summarizer.mean(F.col("e")).alias("m")).first()
    if means is None or means["m"] is None:
        return None
    return [float(v) for v in means["m"].toArray()]


LAST_MONTH = (1.0, 0.0, 0.0, 0.0)


def fit(train: DataFrame, holdout_months: int = 4, candidates: list[tuple[float, ...]] | None = None):
    """The blend with the lowest training MAPE, kept only if it also wins out of sample.

    The grid is first fitted on all but the last ``holdout_months`` training
    months and compared with last month's sales on those held-out months; if
    the fitted blend does not beat it there, the model is last month's sales.
    Otherwise the blend is refitted on all training months.
    """
    candidates = candidates or candidate_blends()
    if LAST_MONTH not in candidates:
        candidates = candidates + [LAST_MONTH]
    last = train.agg(F.max("date")).first()[0]
    if last is None:
        return LAST_MONTH, None
    cut = F.add_months(F.lit(last), -holdout_months)
    early = candidate_mape(train.filter(F.col("date") <= cut), candidates)
    if early is not None:
        pick = candidates[min(range(len(candidates)), key=lambda i: (early[i], i))]
        held = candidate_mape(train.filter(F.col("date") > cut), [pick, LAST_MONTH])
        if held is not None and not held[0] < held[1]:
            full = candidate_mape(train, [LAST_MONTH])
            return LAST_MONTH, None if full is None else full[0]
    full = candidate_mape(train, candidates)
    if full is None:
        return LAST_MONTH, None
    best = min(range(len(candidates)), key=lambda i: (full[i], i))
    return candidates[best], full[best]


def learned_forecast(rows: DataFrame, train_start: date = date(2023, 12, 1),
                     train_end: date = date(2024, 12, 31), test_year: int = 2025):
    """Fit on the training months and predict every row of the test year from its own features.

    ``rows`` holds :func:`model_inputs`; it is read several times, so pass a stored table.
    """
    weights, train_mape = fit(rows.filter(F.col("date").between(F.lit(train_start), F.lit(train_end))))
    test = rows.filter(F.year("date") == test_year)
    predictions = test.select("productid", "date", blend(weights).alias("predicted_sales"),
                              F.col("label").alias("actual_sales"))
    return weights, train_mape, predictions


def learned_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the model's inputs, fit, write the fitted weights and the 2025 predictions, and return the latter."""
    written = publish(model_inputs(feature_rows(spark, base_dir)), "learned_demand_inputs")
    weights, train_mape, predictions = learned_forecast(written)
    model = spark.createDataFrame([tuple(weights) + (None if train_mape is None else train_mape * 100,)],
                                  "weight_sales_lag_1 double, weight_sales_roll_mean_3 double, "
                                  "weight_sales_roll_mean_6 double, weight_sales_lag_12 double, train_mape double")
    publish(model.coalesce(1), "learned_demand_model")
    return publish(predictions, "learned_demand_forecast")


# A whole year ahead ------------------------------------------------------------------------------

# Months known at the origins inside the two training years that settings are judged from.
ORIGINS = [12, 15, 18, 21]


def learned_year_ahead(history: DataFrame, products: DataFrame, settings: sm.Settings, origin: date = date(2024, 12, 1)) -> tuple[DataFrame, DataFrame]:
    """The fitted model, and all baselines' predictions for the year after ``origin`` beside its own.

    ``products`` holds the months up to the origin and is all that the model
    sees.  A product that never had sales in them gets its moving average, and
    otherwise 0.
    """
    model = sm.fit_model(products, settings)
    ahead = fc.month_index(F.col("date")) - (origin.year * 12 + origin.month - 1)
    baselines = split_a_predictions(history).groupBy("productid", "date", "horizon", "actual_sales").pivot("Model", fc.BASELINE_MODELS).agg(
        F.first("predicted_sales"))
    own = F.coalesce(sm.model_forecast(ahead), F.greatest(F.col(fc.MOVING_AVERAGE), F.lit(0.0)), F.lit(0.0))
    return model, baselines.join(model, "productid", "left").select(
        "productid", "date", "horizon", own.alias("predicted_sales"), "actual_sales", *[F.col(m) for m in fc.BASELINE_MODELS])


def model_errors(predictions: DataFrame) -> DataFrame:
    """Error of each baseline, and of the learned forecast on the same rows: those with sales that the baseline predicts."""
    pairs = F.array(*[F.struct(F.lit(m).alias("Model"), F.col(m).alias("p")) for m in fc.BASELINE_MODELS])
    rows = predictions.select("actual_sales", "predicted_sales", F.inline(pairs)).filter(F.col("p").isNotNull() & (F.col("actual_sales") != 0))
    actual = F.col("actual_sales")
    return rows.groupBy("Model").agg(
        F.count("*").alias("rows"), ev.mape(actual, F.col("p")).alias("mape"), ev.mape(actual, F.col("predicted_sales")).alias("learned_mape"))


def learned_year_ahead_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the model fitted on 2023 and 2024, its forecast of all of 2025, and its error beside the baselines'."""
    history = publish(sales_history(spark, base_dir), "learned_year_ahead_history")
    products = publish(sm.monthly_arrays(history, date(2023, 1, 1), date(2024, 12, 1)), "learned_year_ahead_inputs")
    settings, error = sm.choose_settings(products, ORIGINS)
    publish(spark.createDataFrame([sm.settings_row(settings, error)], "growth_pull double, season_pull double, deviation double, error double").coalesce(1), "learned_year_ahead_settings")
    model, predictions = learned_year_ahead(history, products, settings)
    publish(model, "learned_year_ahead_model")
    predictions = publish(predictions, "learned_year_ahead_predictions")
    publish(model_errors(predictions).coalesce(1), "learned_year_ahead_errors")
    return predictions.select("productid", "date", "horizon", "predicted_sales", "actual_sales")
