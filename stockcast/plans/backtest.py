"""Backtest and forecast jobs on the sales history of the metrics panel.

Split A trains on 2023-2024 and scores the three baselines on 2025; the
validation run trains the naive model on 2023 and scores it on 2024.  Both
use horizon 12.  The runs share one plan: the baselines come from one
per-product summary, predictions of all runs are unioned with a ``Model``
tag, and actuals are joined once.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockcast.functions.scalars import safe_div
from stockcast.operators import evaluate as ev
from stockcast.operators import forecast as fc
from stockcast.plans.panel import metrics_rows
from stockcast.sources.releases import publish

KEY, DATE, TARGET = "productid", "date", "sales_units"
HORIZON = 12
VALIDATION = "Naive (2024 Validation)"
ALL_RUNS = [fc.NAIVE, fc.SEASONAL, fc.MOVING_AVERAGE, VALIDATION]

SPLIT_A = (date(2023, 1, 1), date(2024, 12, 31), date(2025, 1, 1), date(2025, 12, 31))
SPLIT_B = (date(2023, 1, 1), date(2023, 12, 31), date(2024, 1, 1), date(2024, 12, 31))

PREDICTION_COLUMNS = ["Model", KEY, DATE, "horizon", "predicted_sales", "actual_sales"]


def sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(productid, date, sales_units)`` of the metrics panel."""
    return metrics_rows(spark, base_dir).select(KEY, DATE, TARGET)


def run_baselines(history: DataFrame, split: tuple, models: list[str], horizon: int = HORIZON,
                  label: dict[str, str] | None = None) -> DataFrame:
    """Matched predictions of the chosen baselines for one train/test split."""
    train, test = ev.time_split(history, *split, date=DATE)
    preds = fc.baseline_forecasts(train, KEY, DATE, TARGET, horizon=horizon, models=models)
    if label:
        mapping = F.create_map(*[F.lit(x) for kv in label.items() for x in kv])
        preds = preds.withColumn("Model", F.coalesce(mapping[F.col("Model")], F.col("Model")))
    return ev.match_actuals(preds, test, KEY, DATE, TARGET).select(*PREDICTION_COLUMNS)


RUN_A = {"split": SPLIT_A, "models": {m: m for m in fc.BASELINE_MODELS}}
RUN_B = {"split": SPLIT_B, "models": {fc.NAIVE: VALIDATION}}


def split_a_predictions(history: DataFrame) -> DataFrame:
    return fc.matched_baselines(history, [RUN_A], KEY, DATE, TARGET, HORIZON)


def validation_predictions(history: DataFrame) -> DataFrame:
    return fc.matched_baselines(history, [RUN_B], KEY, DATE, TARGET, HORIZON)


def all_predictions(history: DataFrame) -> DataFrame:
    """Matched predictions of the four runs, tagged with ``Model``, from one pass over the history."""
    return fc.matched_baselines(history, [RUN_A, RUN_B], KEY, DATE, TARGET, HORIZON)


def models_frame(spark: SparkSession, models: list[str] = ALL_RUNS) -> DataFrame:
    schema = StructType([StructField("Model", StringType(), False)])
    return spark.createDataFrame([(m,) for m in models], schema)


def horizon_mape(predictions: DataFrame) -> DataFrame:
    return ev.mape_table(predictions, ["Model", "horizon"]).select("Model", "horizon", "mape", "zero_actuals")


def product_mape(predictions: DataFrame) -> DataFrame:
    return ev.mape_table(predictions, ["Model", KEY]).select("Model", KEY, "mape", "zero_actuals")


def summary(spark: SparkSession, predictions: DataFrame, models: list[str] = ALL_RUNS) -> DataFrame:
    """One overall MAPE per run; a run with no matched rows keeps its row with null."""
    scores = predictions.groupBy("Model").agg(
        ev.mape(F.col("actual_sales"), F.col("predicted_sales")).alias("Overall_MAPE"))
    return models_frame(spark, models).join(scores, "Model", "left").select("Model", "Overall_MAPE")


def summary_without_zero_actuals(spark: SparkSession, predictions: DataFrame) -> DataFrame:
    """Overall MAPE leaving out zero actuals, with the counts that explain the difference."""
    a, p = F.col("actual_sales"), F.col("predicted_sales")
    scored = a.isNotNull() & (a != 0)
    scores = predictions.groupBy("Model").agg(
        ev.mape(a, p, skip_zero=True).alias("mape"),
        F.count_if(scored).cast("long").alias("scored_rows"),
        F.count_if(a == 0).cast("long").alias("zero_actuals"),
        F.count_if(a.isNotNull() & p.isNull()).cast("long").alias("null_predictions"),
    )
    out = models_frame(spark).join(scores, "Model", "left")
    return out.select("Model", "mape", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                         for c in ("scored_rows", "zero_actuals", "null_predictions")])


def summary_scores(spark: SparkSession, predictions: DataFrame, models: list[str] = ALL_RUNS) -> DataFrame:
    """Matched rows, sum of forecasts, MAPE and MAPE without zero actuals per run."""
    a, p = F.col("actual_sales"), F.col("predicted_sales")
    scores = predictions.groupBy("Model").agg(
        F.count(F.lit(1)).cast("long").alias("matched"),
        F.sum(p).alias("forecast_sum"),
        ev.mape(a, p).alias("mape"),
        ev.mape(a, p, skip_zero=True).alias("mape_nonzero"),
    )
    out = models_frame(spark, models).join(scores, "Model", "left")
    return out.select("Model", F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
                      "forecast_sum", "mape", "mape_nonzero")


def backtest_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write split-A predictions of the three baselines, one partition per model."""
    return publish(split_a_predictions(sales_history(spark, base_dir)), "backtest_predictions", ["Model"])


def backtest_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the 2024 validation predictions of the naive model."""
    return publish(validation_predictions(sales_history(spark, base_dir)), "backtest_validation")


def backtest_horizon_mape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(horizon_mape(all_predictions(sales_history(spark, base_dir))), "backtest_horizon_mape")


def backtest_product_mape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(product_mape(all_predictions(sales_history(spark, base_dir))), "backtest_product_mape")


def backtest_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(summary(spark, all_predictions(sales_history(spark, base_dir))), "backtest_summary")


def mape_without_zero_actuals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_without_zero_actuals(spark, all_predictions(sales_history(spark, base_dir)))


def prediction_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed, absolute and categorised error of every prediction of the four runs."""
    errs = ev.prediction_errors(all_predictions(sales_history(spark, base_dir)))
    return errs.select("Model", KEY, DATE, "forecast_error_pct", "absolute_error", "error_category")


# Production-planning forecasts from the whole history -------------------------------------------

def next_year_forecast(history: DataFrame, model: str, horizon: int = HORIZON) -> DataFrame:
    """The chosen baseline from each product's latest month over the next ``horizon`` months."""
    preds = fc.baseline_forecasts(history, KEY, DATE, TARGET, horizon=horizon, models=[model])
    return preds.select(KEY, DATE, "horizon", "predicted_sales")


def forecast_naive_next_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(next_year_forecast(sales_history(spark, base_dir), fc.NAIVE), "forecast_naive")


def forecast_seasonal_next_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(next_year_forecast(sales_history(spark, base_dir), fc.SEASONAL), "forecast_seasonal")


def forecast_moving_average_next_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(next_year_forecast(sales_history(spark, base_dir), fc.MOVING_AVERAGE),
                  "forecast_moving_average")


# Any forecaster ---------------------------------------------------------------------------------

def custom_backtest(history: DataFrame, forecast_fn, split: tuple = SPLIT_A, horizon: int = HORIZON,
                    model: str = "Custom", **forecast_kwargs) -> ev.Backtest:
    """Fixed-origin backtest of a caller-supplied forecaster, labelled ``model``."""
    bt = ev.backtest(history, *split, forecast_fn=forecast_fn, key=KEY, date=DATE, target=TARGET,
                     horizon=horizon, **forecast_kwargs)
    tag = F.lit(model).alias("Model")
    return ev.Backtest(
        predictions=bt.predictions.select(tag, "*"),
        by_horizon=bt.by_horizon.select(tag, "*"),
        by_product=bt.by_product.select(tag, "*"),
        overall=bt.overall.select(tag, "*"),
    )


def backtest_custom_forecaster_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A six-month moving average passed as a plain forecaster with a keyword argument.

    Writes predictions, horizon MAPE, product MAPE and the overall score, and
    returns the predictions.
    """
    bt = custom_backtest(sales_history(spark, base_dir), fc.moving_average_forecast,
                         model="Moving Average (6)", window=6)
    publish(bt.by_horizon, "custom_backtest_horizon_mape")
    publish(bt.by_product, "custom_backtest_product_mape")
    publish(bt.overall, "custom_backtest_overall")
    return publish(bt.predictions, "custom_backtest_predictions")


# Accuracy across origins and per-product model choice -------------------------------------------

def rolling_origin_predictions(history: DataFrame, first_origin: date = date(2023, 12, 31), origins: int = 13,
                               horizon: int = HORIZON) -> DataFrame:
    """Matched baseline predictions from successive month-end origins, in one pass.

    Each origin is one more train/test split of the same window pass over
    the product partitions: training rows up to the origin, test rows after it.
    """
    runs = []
    for i in range(origins):
        end = _month_end(first_origin, i)
        runs.append({"split": (None, end, end + timedelta(days=1), None),
                     "models": {m: m for m in fc.BASELINE_MODELS}, "origin": end})
    return fc.matched_baselines(history, runs, KEY, DATE, TARGET, horizon)


def _month_end(first: date, months: int) -> date:
    m = first.month - 1 + months
    year, month = first.year + m // 12, m % 12 + 1
    following = date(year + month // 12, month % 12 + 1, 1)
    return following - timedelta(days=1)


def rolling_origin_backtest(history: DataFrame, **kwargs) -> DataFrame:
    matched = rolling_origin_predictions(history, **kwargs)
    return matched.groupBy("Model", F.col("origin").cast("date").alias("origin"), "horizon").agg(
        F.count(F.lit(1)).cast("long").alias("matched"),
        ev.mape(F.col("actual_sales"), F.col("predicted_sales")).alias("mape"),
    )


def rolling_origin_backtest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_origin_backtest(sales_history(spark, base_dir))


def best_baseline_per_product(history: DataFrame) -> DataFrame:
    """Choose each product's baseline on the 2024 validation year, then score the choice on 2025.

    Ties on validation MAPE prefer naive, then seasonal naive, then moving
    average.  Both splits run in one window pass, their product scores in
    one aggregate, and the choice in one window over each product's rows.
    """
    validation_run = {"split": SPLIT_B, "models": {m: "validation:" + m for m in fc.BASELINE_MODELS}}
    scores = product_mape(fc.matched_baselines(history, [validation_run, RUN_A], KEY, DATE, TARGET))
    is_validation = F.col("Model").startswith("validation:")
    model = F.regexp_replace("Model", "^validation:", "")
    preference = F.create_map(*[F.lit(x) for i, m in enumerate(fc.BASELINE_MODELS) for x in (m, i)])
    product = Window.partitionBy(KEY)
    candidate = F.when(is_validation & F.col("mape").isNotNull(), F.struct(
        F.col("mape").alias("m"), preference[model].alias("p"), model.alias("name")))
    ranked = scores.withColumn("__best", F.min(candidate).over(product))
    chosen = F.col("__best.name")
    ranked = ranked.withColumn("test_mape", F.max(F.when(~is_validation & (F.col("Model") == chosen),
                                                          F.col("mape"))).over(product))
    picked = ranked.filter(is_validation & (model == chosen))
    return picked.select(KEY, chosen.alias("chosen_model"), F.col("mape").alias("validation_mape"), "test_mape")


def best_baseline_per_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_baseline_per_product(sales_history(spark, base_dir))


# Planning decisions from forecasts ---------------------------------------------------------------

MANUAL_PLAN = "Manual Plan"


def plan_accuracy_vs_baselines(spark: SparkSession, metrics: DataFrame) -> DataFrame:
    """The manual 2025 plan against the three baselines on annual totals per product.

    Products are scored when all twelve naive rows of 2025 have an actual;
    a model's annual forecast is the sum of its twelve predictions, null when
    one is missing.  The MAPE of each source skips products without a forecast.
    The plan rides along on the prediction rows, so one pass and one
    aggregate per (model, product) serve every source.
    """
    preds = fc.matched_baselines(metrics.select(KEY, DATE, TARGET, "plan_2025_units"), [RUN_A], KEY, DATE, TARGET,
                                 HORIZON, carry=["plan_2025_units"])
    per_model = preds.groupBy("Model", KEY).agg(
        F.count(F.lit(1)).alias("__n"), F.count("actual_sales").alias("__na"), F.sum("actual_sales").alias("__a"),
        F.count("predicted_sales").alias("__np"), F.sum("predicted_sales").alias("__s"),
        F.max("plan_2025_units").cast("double").alias("__plan"))
    # The naive run decides which products are scored and gives their actual total.
    product = Window.partitionBy(KEY)
    is_naive = F.col("Model") == fc.NAIVE
    naive_complete = is_naive & (F.col("__n") == 12) & (F.col("__na") == 12)
    scored = per_model.withColumns({
        "__scored": F.max(naive_complete).over(product),
        "actual": F.max(F.when(is_naive, F.col("__a"))).over(product),
    }).filter(F.col("__scored"))
    complete = (F.col("__n") == 12) & (F.col("__np") == 12)
    entries = F.array(
        F.struct(F.col("Model").alias("source"), F.when(complete, F.col("__s")).alias("forecast")),
        F.when(is_naive, F.struct(F.lit(MANUAL_PLAN).alias("source"), F.col("__plan").alias("forecast"))))
    joined = scored.select("actual", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("__e")).select(
        "actual", "__e.source", "__e.forecast")
    err = F.abs(F.col("actual") - F.col("forecast")) / F.greatest(F.abs(F.col("actual")), F.lit(ev.EPS))
    scores = joined.groupBy("source").agg(
        (F.avg(F.when(F.col("forecast").isNotNull(), err)) * F.lit(100.0)).alias("mape"),
        F.count("forecast").cast("long").alias("products"))
    names = models_frame(spark, fc.BASELINE_MODELS + [MANUAL_PLAN]).withColumnRenamed("Model", "source")
    return names.join(scores, "source", "left").select(
        "source", "mape", F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"))


def plan_accuracy_vs_baselines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_accuracy_vs_baselines(spark, metrics_rows(spark, base_dir))


def inventory_recommendations(metrics: DataFrame, window: int = 3) -> DataFrame:
    """Whether to reorder now and how much, from the latest stock and the moving-average forecast.

    ``demand`` is next month's moving-average forecast: the mean of the
    non-null sales among the product's latest ``window`` rows.
    ``reorder_level`` is that demand times lead time plus safety stock in
    months; an order tops the stock up to that level plus one month of
    demand, rounded up to whole units.  The latest row and the forecast come
    from one aggregate per product.
    """
    latest_first = Window.partitionBy(KEY).orderBy(F.col(DATE).desc())
    ranked = metrics.withColumn("__rn", F.row_number().over(latest_first))
    rows = ranked.groupBy(KEY).agg(
        F.max_by(F.struct("inventory_level", "lead_time_months", "safety_stock_months"), F.col(DATE)).alias("__l"),
        F.avg(F.when(F.col("__rn") <= window, F.col(TARGET))).alias("demand"))
    stock, d = F.col("__l.inventory_level"), F.col("demand")
    lead, safety = F.col("__l.lead_time_months"), F.col("__l.safety_stock_months")
    known = stock.isNotNull() & d.isNotNull() & lead.isNotNull() & safety.isNotNull()
    level = d * (lead + safety)
    now = stock <= level
    order = F.when(now, F.ceil(level + d - stock).cast("double")).otherwise(F.lit(0.0))
    return rows.select(
        KEY,
        F.when(known, stock).alias("stock"),
        F.when(known, d).alias("demand"),
        F.when(known, level).alias("reorder_level"),
        F.when(known, now).alias("reorder_now"),
        F.when(known, order).alias("order_units"),
    )


def inventory_recommendations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return publish(inventory_recommendations(metrics_rows(spark, base_dir)), "inventory_recommendations")


# Bias of the baselines ------------------------------------------------------------------------------

def forecast_bias(predictions: DataFrame) -> DataFrame:
    """Whether each run over- or under-forecasts each product.

    Over the rows where both the prediction and the actual are known:
    ``mean_error`` is the mean of predicted minus actual, and ``bias_pct`` is
    the summed error as a percentage of summed actual sales (null when the
    actuals sum to 0).  A planner reads a steady positive bias as stock that
    a baseline would have over-produced.
    """
    known = F.col("predicted_sales").isNotNull() & F.col("actual_sales").isNotNull()
    err = F.when(known, F.col("predicted_sales") - F.col("actual_sales"))
    agg = predictions.groupBy("Model", KEY).agg(
        F.count(err).cast("long").alias("rows"),
        F.avg(err).alias("mean_error"),
        F.sum(err).alias("__e"),
        F.sum(F.when(known, F.col("actual_sales"))).alias("__a"))
    return agg.select("Model", KEY, "rows", "mean_error",
                      (F.lit(100.0) * safe_div(F.col("__e"), F.col("__a"))).alias("bias_pct"))


def forecast_bias_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias per run and product for the four backtest runs."""
    return forecast_bias(all_predictions(sales_history(spark, base_dir)))
