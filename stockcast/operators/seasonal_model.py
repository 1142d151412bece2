"""A forecast of each month of a coming year, learned from all products' monthly sales.

Each product's sales are described by a level, a yearly growth and a wave of one
year's length, on the logarithmic scale.  Two years of noisy months say little
about growth and season, so both are drawn towards none, and single odd months
are cut back.  How strongly is common to all products: several months inside the
history serve as origins, the months after them are forecast under every
setting, and the setting with the least relative error wins.  A month without
sales says nothing about the size of a demand, and no relative error can be
measured on it, so only months with sales count.

The fits are least-squares problems with four unknowns, solved for a whole Arrow
batch of products at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.operators.forecast import month_index

KEY, DATE, TARGET = "productid", "date", "sales_units"
COEFFICIENTS = ["level", "growth", "wave_sin", "wave_cos"]
YEAR = 12


@dataclass(frozen=True)
class Settings:
    """Pull of growth and of the season towards none, and the largest deviation of a month that counts (natural log)."""

    growth_pull: float
    season_pull: float
    deviation: float


GRID = [Settings(*s) for s in product((2.0, 8.0, 30.0, 100.0), (0.3, 1.0, 3.0, 10.0), (1.0, 2.0))]
_LEVEL_PULL = 0.01  # keeps the equations solvable for a product with a single month


def _basis(months: np.ndarray) -> np.ndarray:
    """What each coefficient is multiplied with in months counted from the origin (the last known month is 0)."""
    angle = 2 * np.pi * months / YEAR
    return np.stack([np.ones(len(months)), months / YEAR, np.sin(angle), np.cos(angle)], axis=1)


def fit_products(sales: np.ndarray, settings: Settings) -> np.ndarray:
    """Coefficients of each row of monthly sales, the latest month last; NaN for rows without sales."""
    months = _basis(np.arange(1 - sales.shape[1], 1))
    known = sales > 0
    logs = np.log(np.where(known, sales, 1.0))
    out = np.full((len(sales), len(COEFFICIENTS)), np.nan)
    some = known.any(axis=1)
    if not some.any():
        return out
    known, logs = known[some], logs[some]
    middle = np.nanmedian(np.where(known, logs, np.nan), axis=1, keepdims=True)
    off = np.where(known, np.clip(logs - middle, -settings.deviation, settings.deviation), 0.0)
    pull = np.diag([_LEVEL_PULL, settings.growth_pull, settings.season_pull, settings.season_pull])
    normal = np.einsum("nt,ti,tj->nij", known.astype(float), months, months) + pull
    found = np.linalg.solve(normal, (off @ months)[:, :, None])[:, :, 0]
    found[:, 0] += middle[:, 0]
    out[some] = found
    return out


def monthly_arrays(history: DataFrame, start: date, end: date) -> DataFrame:
    """One row per product with its sales of every month from ``start`` to ``end``, null where unknown."""
    first, last = (d.year * YEAR + d.month - 1 for d in (start, end))
    known = history.filter(F.col(DATE).between(F.lit(start), F.lit(end)) & F.col(TARGET).isNotNull())
    by_month = known.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct(month_index(F.col(DATE)), TARGET))).alias("m"))
    months = F.sequence(F.lit(first), F.lit(last))
    return by_month.select(KEY, F.transform(months, lambda i: F.try_element_at("m", i).cast("double")).alias("sales"))


def _matrix(arrays: pd.Series) -> np.ndarray:
    return np.array([np.asarray(a, float) for a in arrays])  # a null becomes NaN


def choose_settings(products: DataFrame, origins: list[int], grid: list[Settings] = GRID) -> tuple[Settings, float | None]:
    """The settings with the least mean relative error over all origins, and that error.

    ``products`` comes from :func:`monthly_arrays`; ``origins`` are numbers of
    months known at each.  Every task adds up the errors of its products, so one
    row per setting and task reaches the final sum.
    """
    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, scored = np.zeros(len(grid)), np.zeros(len(grid))
        for batch in batches:
            sales = _matrix(batch["sales"]) if len(batch) else np.empty((0, 1))
            for known, (i, settings) in product(origins, enumerate(grid)):
                real = sales[:, known: known + YEAR]
                forecast = np.exp(fit_products(sales[:, :known], settings) @ _basis(np.arange(1, real.shape[1] + 1)).T)
                fit = (real > 0) & ~np.isnan(forecast)
                total[i] += (np.abs(real - forecast)[fit] / real[fit]).sum()
                scored[i] += fit.sum()
        yield pd.DataFrame({"setting": range(len(grid)), "error": total, "scored": scored})

    sums = products.select("sales").mapInPandas(errors, "setting int, error double, scored double")
    rows = sums.groupBy("setting").agg(F.sum("error").alias("error"), F.sum("scored").alias("scored")).collect()
    means = {r.setting: r.error / r.scored for r in rows if r.scored}
    if not means:
        return grid[0], None
    best = min(means, key=lambda i: (round(means[i], 12), i))
    return grid[best], means[best]


def fit_model(products: DataFrame, settings: Settings) -> DataFrame:
    """The coefficients of every product that has ever had sales."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = pd.DataFrame(fit_products(_matrix(batch["sales"]), settings), columns=COEFFICIENTS)
                yield pd.concat([batch[[KEY]].reset_index(drop=True), found], axis=1).dropna(subset=COEFFICIENTS)

    return products.mapInPandas(fit, f"{KEY} string, " + ", ".join(f"{c} double" for c in COEFFICIENTS))


def model_forecast(months_ahead: Column) -> Column:
    """The forecast from the coefficient columns, so many months after the last known one."""
    angle = months_ahead * F.lit(2 * np.pi / YEAR)
    return F.exp(F.col("level") + F.col("growth") * months_ahead / YEAR + F.col("wave_sin") * F.sin(angle) + F.col("wave_cos") * F.cos(angle))


def settings_row(settings: Settings, error: float | None) -> tuple:
    """The settings and their error on the history, for a one-row table."""
    return *astuple(settings), error
