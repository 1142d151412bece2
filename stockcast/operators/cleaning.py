"""Profiling and cleaning of raw tables.

Statistics that fill or bound values (medians, means, modes, quartiles) are
computed for all columns in one aggregate and applied as literals: the
aggregate returns a single row, so fetching it costs one small job and keeps
the cleaning plan flat instead of stacking joins.  Only the interquartile
removal, whose every column is judged on the survivors of the previous one,
needs one aggregate per column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from stockcast.functions.scalars import clean_text, normalize_header

PLACEHOLDER = "unknown"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`, by position.

    Renaming by position also handles raw headers with dots or spaces, which
    would not resolve as column references.  Two headers that normalise to the
    same name are an error rather than a silent overwrite.
    """
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, row count and non-null count.

    A single aggregate computes every count in one pass over the table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}") for i, f in enumerate(fields)
    ]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return (
        counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("e.column_name").alias("column_name"),
            F.col("e.position").cast("int").alias("position"),
            F.col("e.data_type").alias("data_type"),
            F.col("rows").cast("long").alias("rows"),
            F.col("e.non_null").cast("long").alias("non_null"),
            (F.col("rows") - F.col("e.non_null")).cast("long").alias("nulls"),
        )
    )


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows (nulls equal to nulls) and their difference.

    Wrapping the columns in one struct makes nulls compare equal; a plain
    multi-column distinct count would skip every row holding a null.
    """
    whole_row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows")
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove rows that exactly repeat another row."""
    return df.dropDuplicates()


def numeric_as_double(df: DataFrame) -> DataFrame:
    """Cast every numeric column to double, so a fractional fill is not truncated."""
    nums = set(numeric_columns(df))
    return df.select(*[F.col(c).cast("double").alias(c) if c in nums else F.col(c) for c in df.columns])


def _single_row(df: DataFrame, aggs: list[Column]) -> dict:
    row = df.agg(*aggs).first()
    return row.asDict() if row is not None else {}


# Columns with fewer values are judged whole; the sketch below is exact to one in SKETCH ranks.
WHOLE_VALUES, SKETCH = 100_000, 10_000


def exact_quantiles(df: DataFrame, columns: list[str], fractions: list[float], whole: int = WHOLE_VALUES,
                    sketch: int = SKETCH) -> tuple[int, dict[str, list[float] | None]]:
    """The number of rows, and the exact interpolated quantiles of each column, None for one without values.

    A sketch of bounded size first brackets each quantile.  Values outside a
    bracket are then moved to its edges, which leaves the quantile as it is, so
    the exact aggregate keeps only the distinct values inside: a few in
    ``sketch`` of a large column.  ``whole`` must be ten times ``sketch`` at least.
    """
    if not columns:
        return df.count(), {}
    edges = F.array(*[F.lit(min(1.0, max(0.0, f + d / sketch))) for f in fractions for d in (-3, 3)])
    seen = df.agg(F.count(F.lit(1)).alias("rows"), *[a for i, c in enumerate(columns) for a in (
        F.count(c).alias(f"n{i}"), F.percentile_approx(F.col(c).cast("double"), edges, sketch).alias(f"e{i}"))]).first()
    exact = []
    for i, c in enumerate(columns):
        for k, f in enumerate(fractions):
            value = F.col(c).cast("double")
            if seen[f"n{i}"] >= whole:
                low, high = seen[f"e{i}"][2 * k: 2 * k + 2]
                value = F.when(value.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), value)))
            exact.append(F.percentile(value, F.lit(f)).alias(f"q{i}_{k}"))
    row = df.agg(*exact).first()
    return seen["rows"], {c: [row[f"q{i}_{k}"] for k in range(len(fractions))] if seen[f"n{i}"] else None
                          for i, c in enumerate(columns)}


def column_statistics(df: DataFrame, columns: list[str], statistic: str) -> dict:
    """One statistic of the non-null values of each column; None for a column without any.

    ``statistic`` is ``median`` (exact, the mean of the two middle values for
    an even count), ``mean``, ``approx_median`` (a quantile sketch with a rank
    error of at most 1/10,000 of the count, for very large tables) or ``mode``
    (most frequent value, the smallest on ties).  All columns share one
    aggregate.
    """
    if not columns:
        return {}
    makers = {
        "mean": lambda c: F.avg(c),
        "approx_median": lambda c: F.percentile_approx(c, 0.5, 10000),
    }
    if statistic == "mode":
        return most_frequent(df, columns)
    if statistic == "median":
        return {c: q[0] if q else None for c, q in exact_quantiles(df, columns, [0.5])[1].items()}
    if statistic in makers:
        return _single_row(df, [makers[statistic](F.col(c)).alias(c) for c in columns])
    raise ValueError(f"unknown statistic {statistic!r}")


def fill_values(df: DataFrame, fills: dict) -> DataFrame:
    """Fill nulls of each named column with its value; a value of None fills nothing."""
    fills = {c: v for c, v in fills.items() if v is not None}
    if not fills:
        return df
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items()
    })


def fill_with_statistic(df: DataFrame, columns: list[str], statistic: str) -> DataFrame:
    """Fill nulls of each column with its :func:`column_statistics`; an all-null column stays null."""
    return fill_values(df, column_statistics(df, columns, statistic))


def most_frequent(df: DataFrame, columns: list[str]) -> dict:
    """The most frequent non-null value of each column, the smallest on ties.

    Values of all columns are counted in one distributed aggregate keyed by
    (column, value); the winner per column is then picked with ``min_by``,
    which keeps one candidate per task, so no task ever holds all distinct
    values of a column.  Columns are compared as text, in binary order.
    """
    if not columns:
        return {}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.*").filter(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    winners = counts.groupBy("column_name").agg(
        F.min_by(F.col("value"), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("value"))
    return {r["column_name"]: r["value"] for r in winners.collect()}


def fill_placeholder(df: DataFrame, columns: list[str] | None = None, value: str = PLACEHOLDER) -> DataFrame:
    """Fill null text with a placeholder."""
    columns = string_columns(df) if columns is None else columns
    return df.na.fill(value, subset=columns) if columns else df


def drop_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows with no null in ``columns``."""
    return df.na.drop(how="any", subset=columns) if columns else df


def null_in_any(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def handle_missing(df: DataFrame, num_strategy: str = "median", cat_strategy: str = "placeholder") -> DataFrame:
    """Fill or drop nulls: numeric columns first, then text columns.

    Numeric strategies: ``median``, ``mean``, ``approx_median`` or ``drop``;
    text strategies: ``placeholder``, ``mode`` or ``drop``.  Numeric columns
    become double.  Text statistics see the rows left after a numeric drop.
    """
    if num_strategy not in {"median", "mean", "approx_median", "drop"}:
        raise ValueError(f"unknown numeric strategy {num_strategy!r}")
    if cat_strategy not in {"placeholder", "mode", "drop"}:
        raise ValueError(f"unknown text strategy {cat_strategy!r}")
    nums = numeric_columns(df)
    out = numeric_as_double(df)
    out = drop_nulls(out, nums) if num_strategy == "drop" else fill_with_statistic(out, nums, num_strategy)
    texts = string_columns(out)
    if cat_strategy == "placeholder":
        out = fill_placeholder(out, texts)
    elif cat_strategy == "mode":
        out = fill_with_statistic(out, texts, "mode")
    else:
        out = drop_nulls(out, texts)
    return out


def handle_missing_in_order(df: DataFrame, num_strategy: str = "mean", cat_strategy: str = "drop",
                            ids: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Fill or drop nulls column by column, from left to right.

    Strategies are those of :func:`handle_missing`.  A column's statistic sees
    the rows that the columns to its left have left over, and no later drop
    changes it.  Filling never decides a drop, so all statistics and the
    dropped rows come from one look at the table, each column masked by what is
    dropped before it.  Number columns become double, except ``ids``, which are
    neither filled nor judged.  Returns the rows and how many each column dropped.
    """
    numbers = [c for c in numeric_columns(df) if c not in ids]
    out = df.withColumns({c: F.col(c).cast("double") for c in numbers})
    alive, seen, drops = F.lit(True), {}, {}
    strategy = {c: num_strategy for c in numbers} | {c: cat_strategy for c in string_columns(df)}
    strategy = {c: strategy[c] for c in df.columns if c in strategy and c not in ids}
    for c, how in strategy.items():
        if how == "drop":
            drops[c] = F.count_if(alive & F.col(c).isNull()).alias(c)
            alive = alive & F.col(c).isNotNull()
        else:
            seen[c] = F.when(alive, F.col(c)).alias(c)
    dropped = _single_row(out, list(drops.values())) if drops else {}
    masked = out.select(*seen.values())
    fills = {c: PLACEHOLDER for c, how in strategy.items() if how == "placeholder"}
    for how in sorted(set(strategy.values()) - {"drop", "placeholder"}):
        fills |= column_statistics(masked, [c for c in seen if strategy[c] == how], how)
    return fill_values(drop_nulls(out, list(drops)), fills), dropped


def normalize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip Unicode white space and lower-case every text column; empty becomes null."""
    columns = string_columns(df) if columns is None else columns
    return df.withColumns({c: clean_text(F.col(c)) for c in columns}) if columns else df


def _widened(quartiles: list[float] | None, factor: float) -> tuple:
    if quartiles is None:
        return None, None
    low, high = quartiles
    return low - factor * (high - low), high + factor * (high - low)


def quartile_bounds(df: DataFrame, columns: list[str], factor: float = 1.5) -> dict[str, tuple]:
    """Exact interpolated first and third quartiles of each column, widened by ``factor`` IQRs."""
    return {c: _widened(q, factor) for c, q in exact_quantiles(df, columns, [0.25, 0.75])[1].items()}


@dataclass
class IqrRemoval:
    """Result of :func:`iqr_remove`: the surviving rows and what each column removed."""

    rows: DataFrame
    removed: dict[str, int] = field(default_factory=dict)
    bounds: dict[str, tuple] = field(default_factory=dict)


def iqr_remove(df: DataFrame, columns: list[str] | None = None, factor: float = 1.5) -> IqrRemoval:
    """Remove outlying rows column by column with the interquartile-range rule.

    Each column's quartiles are computed on the rows that survived the columns
    before it, so the columns run in turn; each column's aggregates also return
    the row count, which gives the previous column's removals.  Rows with a null in the judged column are removed too.
    """
    columns = numeric_columns(df) if columns is None else columns
    current = df
    removed: dict[str, int] = {}
    bounds: dict[str, tuple] = {}
    previous_rows = None
    previous_col = None
    for c in columns:
        rows, quartiles = exact_quantiles(current, [c], [0.25, 0.75])
        if previous_col is not None:
            removed[previous_col] = previous_rows - rows
        lo, hi = bounds[c] = _widened(quartiles[c], factor)
        current = current.filter(F.lit(False) if lo is None else F.col(c).between(F.lit(lo), F.lit(hi)))
        previous_rows, previous_col = rows, c
    if previous_col is not None:
        removed[previous_col] = previous_rows - current.count()
    return IqrRemoval(current, removed, bounds)


def iqr_cap(df: DataFrame, columns: list[str] | None = None, factor: float = 1.5) -> tuple[DataFrame, dict]:
    """Clip each numeric column to its interquartile-range bounds; nulls stay null.

    Returns the clipped rows (numeric columns as double) and the bounds.  The
    clipped-value counts are :func:`clip_counts` of the input and bounds.
    """
    columns = numeric_columns(df) if columns is None else columns
    bounds = quartile_bounds(df, columns, factor)
    out = numeric_as_double(df)
    clipped = {}
    for c in columns:
        lo, hi = bounds[c]
        if lo is None:
            continue
        x = F.col(c)
        clipped[c] = F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)
    return out.withColumns(clipped) if clipped else out, bounds


def clip_counts(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """One row per column with the number of values outside its bounds."""
    aggs = []
    for c, (lo, hi) in bounds.items():
        if lo is None:
            aggs.append(F.lit(0).alias(c))
        else:
            aggs.append(F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c))
    wide = df.agg(*aggs)
    return wide.unpivot([], list(bounds), "column_name", "clipped").withColumn(
        "clipped", F.col("clipped").cast("long"))


def clean_table(df: DataFrame, num_strategy: str = "median", cat_strategy: str = "placeholder",
                dedupe: bool = True, text: bool = True) -> DataFrame:
    """Headers, repeated rows, missing values, then text, in that order.

    Text is normalised last, so values that differ only by case or padding
    survive deduplication as separate rows, and a blank string ends as null
    rather than as the placeholder.
    """
    out = normalize_headers(df)
    if dedupe:
        out = drop_duplicates(out)
    out = handle_missing(out, num_strategy, cat_strategy)
    if text:
        out = normalize_text(out)
    return out
