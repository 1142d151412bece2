"""From wide monthly measure files to the long product-by-month panel.

The plan unpivots each measure file on its own (so the union never pads
months that one file lacks), hash-partitions the cells by product once, and
pivots the two measures with conditional aggregates whose values are known up
front.  Because the pivot keys start with the product id, the product
partitioning also serves the dimension joins and every per-product window
downstream, so the whole panel-to-features chain needs a single exchange on
the large side.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.scalars import clean_text, nan_to_null
from stockcast.operators.cleaning import drop_duplicates, normalize_headers

KEY = "productid"
NAME = "product_name"
MEASURE_IDS = [KEY, NAME, "type"]

# Measure names of the wide files (trimmed, case-folded) and the panel column each fills.
MEASURE_COLUMNS = {"inventory_level": "inventory_level", "sales": "sales_units"}

_MONTH_HEADER = re.compile(r"^m(\d{4})(0[1-9]|1[0-2])$")


def month_columns(df: DataFrame, id_cols: list[str] = MEASURE_IDS) -> list[str]:
    """The month columns of a wide measure table; any other header is an error."""
    months = [c for c in df.columns if c not in id_cols]
    bad = [c for c in months if not _MONTH_HEADER.match(c)]
    if bad:
        raise ValueError(f"month headers must look like mYYYYMM, got {bad}")
    return months


def parse_year_month(ym):
    """First day of a ``yyyyMM`` label as a date; a malformed label fails the job."""
    return F.to_date(F.concat(ym, F.lit("01")), "yyyyMMdd")


def clean_keys(df: DataFrame, columns: tuple[str, ...] = (KEY, NAME)) -> DataFrame:
    """Trim Unicode white space from ids and names and lower-case them; empty becomes null."""
    return df.withColumns({c: clean_text(F.col(c)) for c in columns if c in df.columns})


def prepare_dimension(df: DataFrame) -> DataFrame:
    """Normalised headers, cleaned ids and names, exact repeats dropped."""
    return drop_duplicates(clean_keys(normalize_headers(df)))


def unpivot_months(df: DataFrame, id_cols: list[str] = MEASURE_IDS) -> DataFrame:
    """One row per input row and month column, keeping null cells.

    ``year_month`` is the month header without its leading ``m``.
    """
    months = month_columns(df, id_cols)
    long = df.unpivot(id_cols, months, "month_header", "value")
    return long.select(
        *id_cols,
        F.substring(F.col("month_header"), 2, 6).alias("year_month"),
        nan_to_null(F.col("value")).cast("double").alias("value"),
    )


def measure_cells(df: DataFrame) -> DataFrame:
    """Cleaned long cells of one wide measure file.

    Ids, names and the measure type are trimmed and case-folded.  Repeated
    rows need no removal here, because the pivot keeps the smallest value of
    repeated cells and a repeat cannot change a minimum.
    """
    wide = clean_keys(normalize_headers(df)).withColumn("type", clean_text(F.col("type")))
    return unpivot_months(wide)


def pivot_measures(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (productid, product_name, year_month) with a known measure.

    Cells with a null id, name or value, and measures other than sales and
    stock, are dropped first.  Disagreeing repeated cells keep the smallest
    value.  The conditional ``min`` aggregates are the pivot with its values
    given, so Spark plans one partial and one final aggregate.
    """
    keep = (
        F.col(KEY).isNotNull() & F.col(NAME).isNotNull() & F.col("value").isNotNull()
        & F.col("type").isin(list(MEASURE_COLUMNS))
    )
    filtered = cells.filter(keep)
    shuffled = filtered.repartition(partitions, KEY) if partitions else filtered.repartition(KEY)
    aggs = [
        F.min(F.when(F.col("type") == measure, F.col("value"))).alias(column)
        for measure, column in sorted(MEASURE_COLUMNS.items())
    ]
    return shuffled.groupBy(KEY, NAME, "year_month").agg(*aggs)


def join_dimension(facts: DataFrame, dim: DataFrame, suffix: str, key: str = KEY) -> DataFrame:
    """Left join on ``key``; right-side columns that collide get ``suffix``.

    A key repeated in the dimension repeats the fact row and a missing key
    gives nulls, as a plain left join does.  No broadcast hint is forced: the
    optimizer broadcasts the dimension when its measured size is under the
    broadcast threshold and shuffles it on the key otherwise.
    """
    taken = set(facts.columns)
    renamed = dim.select(
        *[F.col(c).alias(c + suffix if (c in taken and c != key) else c) for c in dim.columns]
    )
    return facts.join(renamed, on=key, how="left")


def build_panel(train: DataFrame, test: DataFrame | None, parameters: DataFrame, plan: DataFrame,
                partitions: int | None = None) -> DataFrame:
    """Merge wide measures with parameters and plan into the product-month panel.

    ``test`` may be None to build the panel from the training file alone.
    """
    cells = measure_cells(train)
    if test is not None:
        cells = cells.unionByName(measure_cells(test))
    panel = pivot_measures(cells, partitions)
    panel = join_dimension(panel, prepare_dimension(parameters), "_params")
    panel = join_dimension(panel, prepare_dimension(plan), "_plan")
    return panel.withColumn("date", parse_year_month(F.col("year_month")))


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns that must exist; Spark's own ``drop`` ignores unknown names."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return df.drop(*columns)


def trim_panel(panel: DataFrame) -> DataFrame:
    """Drop the name columns the dimension joins added."""
    return drop_columns(panel, ["product_name_params", "product_name_plan"])
