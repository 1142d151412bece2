"""Baseline forecasters: naive, seasonal naive and moving average.

A forecaster takes training rows ``(key, date, target)`` and returns
``(key, date, horizon, predicted_sales)`` for the ``horizon`` month starts
after each product's own last training date (its origin), even when the
value at the origin is null.  Predictions are not rounded.

Every forecaster is one aggregate per product: ``max_by`` over a date that is
nulled where the value is missing gives the last non-null value, and a
descending row number inside the same product partition limits the moving
average to the latest rows.  The per-product summary is tiny next to the
training rows, and the horizon rows are generated from it.

``group`` adds grouping columns in front of the key, which lets one plan run
many training sets at once.

Backtests against known test rows use :func:`matched_baselines` instead: a
prediction that can be matched always falls on one of the product's own test
rows, so the baselines become window aggregates over the product's sorted
rows, with no generated targets and no join, for any number of splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "productid"
DATE = "date"
TARGET = "sales_units"

NAIVE = "Naive"
SEASONAL = "Seasonal Naive"
MOVING_AVERAGE = "Moving Average"
BASELINE_MODELS = [NAIVE, SEASONAL, MOVING_AVERAGE]


def _summary(train: DataFrame, key: str, date: str, target: str, window: int, group: list[str]) -> DataFrame:
    keys = list(group) + [key]
    latest_first = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    ranked = train.withColumn("__rn", F.row_number().over(latest_first))
    return ranked.groupBy(*keys).agg(
        F.max(date).alias("__origin"),
        F.max_by(F.col(target), F.when(F.col(target).isNotNull(), F.col(date))).alias("__last"),
        F.avg(F.when(F.col("__rn") <= window, F.col(target))).alias("__mean"),
    )


def _horizons(summary: DataFrame, date: str, horizon: int) -> DataFrame:
    return summary.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        date, F.add_months(F.col("__origin"), F.col("horizon")))


def _seasonal_lookup(targets: DataFrame, train: DataFrame, key: str, date: str, target: str,
                     period: int, group: list[str]) -> DataFrame:
    """The product's training value exactly ``period`` months before each target, else null."""
    keys = list(group) + [key]
    history = train.select(*keys, F.col(date).alias("__ref"), F.col(target).alias("__seasonal"))
    with_ref = targets.withColumn("__ref", F.add_months(F.col(date), -period))
    return with_ref.join(history, on=keys + ["__ref"], how="left")


def _finish(df: DataFrame, key: str, date: str, value: str, group: list[str]) -> DataFrame:
    return df.select(*group, key, date, F.col("horizon").cast("int").alias("horizon"),
                     F.col(value).cast("double").alias("predicted_sales"))


def naive_forecast(train: DataFrame, key: str = KEY, date: str = DATE, target: str = TARGET,
                   horizon: int = 12, group: list[str] = ()) -> DataFrame:
    """The last non-null training value, repeated over the horizon."""
    targets = _horizons(_summary(train, key, date, target, 1, list(group)), date, horizon)
    return _finish(targets, key, date, "__last", list(group))


def moving_average_forecast(train: DataFrame, key: str = KEY, date: str = DATE, target: str = TARGET,
                            horizon: int = 12, window: int = 3, group: list[str] = ()) -> DataFrame:
    """Mean of the non-null values among the latest ``window`` rows, repeated.

    A null still takes one of the ``window`` slots; the result is null when
    every slot is null.  It is not recursive.
    """
    targets = _horizons(_summary(train, key, date, target, window, list(group)), date, horizon)
    return _finish(targets, key, date, "__mean", list(group))


def seasonal_naive_forecast(train: DataFrame, key: str = KEY, date: str = DATE, target: str = TARGET,
                            horizon: int = 12, period: int = 12, group: list[str] = ()) -> DataFrame:
    """The training value ``period`` months before each target month.

    Null when that row is absent or null, and therefore always null beyond
    one season (``horizon > period``), since the season is not repeated.
    """
    targets = _horizons(_summary(train, key, date, target, 1, list(group)), date, horizon)
    looked_up = _seasonal_lookup(targets, train, key, date, target, period, list(group))
    return _finish(looked_up, key, date, "__seasonal", list(group))


def baseline_forecasts(train: DataFrame, key: str = KEY, date: str = DATE, target: str = TARGET,
                       horizon: int = 12, window: int = 3, period: int = 12,
                       group: list[str] = (), models: list[str] = tuple(BASELINE_MODELS)) -> DataFrame:
    """All three baselines from one shared per-product summary, tagged with ``Model``.

    Sharing the summary means one aggregate and one seasonal lookup serve
    every model; the model rows are then fanned out with a three-element
    array, not by re-reading the training rows.
    """
    group = list(group)
    targets = _horizons(_summary(train, key, date, target, window, group), date, horizon)
    if SEASONAL in models:
        targets = _seasonal_lookup(targets, train, key, date, target, period, group)
    else:
        targets = targets.withColumn("__seasonal", F.lit(None).cast("double"))
    value_of = {NAIVE: "__last", SEASONAL: "__seasonal", MOVING_AVERAGE: "__mean"}
    choices = F.array(*[
        F.struct(F.lit(m).alias("Model"), F.col(value_of[m]).cast("double").alias("v")) for m in models
    ])
    fanned = targets.withColumn("__m", F.explode(choices))
    return fanned.select(
        F.col("__m.Model").alias("Model"), *group, key, date,
        F.col("horizon").cast("int").alias("horizon"), F.col("__m.v").alias("predicted_sales"))


def month_index(date_col) -> "F.Column":
    """Months since year 0, so a range frame of ``-n`` months is an exact calendar offset."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def _within(d, start, end):
    """``start <= d <= end``; a bound of None leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond


def matched_baselines(history: DataFrame, runs: list[dict], key: str = KEY, date: str = DATE,
                      target: str = TARGET, horizon: int = 12, window: int = 3, period: int = 12,
                      carry: list[str] = ()) -> DataFrame:
    """Baseline predictions matched to test rows for several train/test splits in one pass.

    ``runs`` holds dicts with ``split`` (train start, train end, test start,
    test end, ends inclusive, None for an open end) and ``models``, a mapping from baseline name to
    the ``Model`` label of its rows.  For a fixed origin every prediction a
    product can be matched with lands on one of its own test rows, so the
    baselines are window aggregates over the product's rows: the origin and
    the last non-null training value over the whole partition, the mean of
    the last ``window`` training rows, and the training value exactly
    ``period`` months earlier through a range frame on a month index.  One
    sort per product partition serves every run; no join and no second scan
    of the history is needed.  Rows come out as
    ``(Model, key, date, horizon, predicted_sales, actual_sales)``, followed
    by the ``carry`` columns of the matched row and, when runs give one, the
    run's ``origin`` label.
    """
    d, y = F.col(date), F.col(target).cast("double")
    w = Window.partitionBy(key).orderBy("__m")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    later = w.rowsBetween(1, Window.unboundedFollowing)
    season = w.rangeBetween(-period, -period)
    base = history.select(key, date, y.alias(target), month_index(d).alias("__m"), *carry)
    first: dict = {}
    for i, run in enumerate(runs):
        train_start, train_end, test_start, test_end = run["split"]
        train = _within(d, train_start, train_end)
        first[f"__train{i}"] = train
        first[f"__test{i}"] = _within(d, test_start, test_end)
        first[f"__origin{i}"] = F.max(F.when(train, F.col("__m"))).over(whole)
        first[f"__last{i}"] = F.max_by(F.col(target), F.when(train & F.col(target).isNotNull(), F.col("__m"))).over(whole)
        first[f"__seasonal{i}"] = F.max(F.when(train, F.col(target))).over(season)
        first[f"__after{i}"] = F.count(F.when(train, F.lit(1))).over(later)
    staged = base.withColumns(first)
    second = {f"__mean{i}": F.avg(F.when(F.col(f"__train{i}") & (F.col(f"__after{i}") < window), F.col(target)))
              .over(whole) for i in range(len(runs))}
    staged = staged.withColumns(second)
    value_of = {NAIVE: "__last", SEASONAL: "__seasonal", MOVING_AVERAGE: "__mean"}
    entries = []
    for i, run in enumerate(runs):
        h = F.col("__m") - F.col(f"__origin{i}")
        matched = F.col(f"__test{i}") & h.between(1, horizon)
        for model, label in run["models"].items():
            entries.append(F.when(matched, F.struct(
                F.lit(label).alias("Model"), h.cast("int").alias("horizon"),
                F.col(f"{value_of[model]}{i}").cast("double").alias("predicted_sales"),
                F.lit(run.get("origin")).alias("origin"))))
    rows = staged.select(key, date, F.col(target).alias("actual_sales"), *carry,
                         F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("__p"))
    tagged = [F.col("__p.origin").alias("origin")] if any("origin" in r for r in runs) else []
    return rows.select(F.col("__p.Model").alias("Model"), key, date, F.col("__p.horizon").alias("horizon"),
                       F.col("__p.predicted_sales").alias("predicted_sales"), "actual_sales", *carry, *tagged)
