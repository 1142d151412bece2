"""Cleaning and profiling jobs over the raw tables.

``clean_*_job`` writes a cleaned copy of one raw table and a one-row report
of the repeated rows it dropped.  The counts are taken with Spark
observations during the write itself, so reporting costs no extra pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import cleaning as cl
from stockcast.operators.panel import clean_keys, unpivot_months
from stockcast.sources.schemas import BUSINESS_TABLES
from stockcast.sources.releases import publish
from stockcast.sources.tables import read_raw, table_path


def _report(spark: SparkSession, name: str, values: dict) -> None:
    """Write a one-row report table of counts gathered by a job."""
    row = spark.createDataFrame([tuple(values.values())], list(values.keys()))
    publish(row.coalesce(1), name)


def clean_raw_table(spark: SparkSession, base_dir: str, table: str, num_strategy: str = "median",
                    cat_strategy: str = "placeholder") -> DataFrame:
    """Clean one raw table, write it, and report the repeated rows dropped."""
    raw = cl.normalize_headers(read_raw(spark, base_dir, table))
    before, after = Observation(f"{table}_in"), Observation(f"{table}_out")
    deduped = cl.drop_duplicates(raw.observe(before, F.count(F.lit(1)).alias("rows")))
    deduped = deduped.observe(after, F.count(F.lit(1)).alias("rows"))
    cleaned = cl.normalize_text(cl.handle_missing(deduped, num_strategy, cat_strategy))
    written = publish(cleaned, f"{table}_clean")
    rows_in, rows_out = before.get["rows"], after.get["rows"]
    _report(spark, f"{table}_clean_report", {
        "table_name": table, "rows_in": rows_in, "rows_out": rows_out, "repeated_rows_dropped": rows_in - rows_out,
    })
    return written


def clean_named_table_job(spark: SparkSession, base_dir: str, table: str = "hospitals", num_strategy: str = "mean",
                          cat_strategy: str = "drop", ids: tuple[str, ...] = ("hospital_id",)) -> DataFrame:
    """Clean any table by name, with the columns and types that its file has.

    Missing values are handled from left to right, so a mean counts just the
    rows that the columns before it kept.  ``ids`` are number columns to leave
    as they are.  The rows dropped per column are written as a report.
    """
    rows = cl.drop_duplicates(cl.normalize_headers(spark.read.parquet(table_path(base_dir, table))))
    kept, dropped = cl.handle_missing_in_order(rows, num_strategy, cat_strategy, ids)
    written = publish(cl.normalize_text(kept), f"{table}_clean")
    report = spark.createDataFrame(list(dropped.items()), "column_name string, rows_dropped long")
    publish(report.coalesce(1), f"{table}_clean_report")
    return written


def clean_product_parameters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_raw_table(spark, base_dir, "product_parameters")


def clean_financial_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_raw_table(spark, base_dir, "financial_plan")


def clean_measures_train_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_raw_table(spark, base_dir, "measures_train")


def clean_measures_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_raw_table(spark, base_dir, "measures_test")


def profile_tables_job(spark: SparkSession, base_dir: str, tables: list[str] = BUSINESS_TABLES) -> DataFrame:
    """Per raw table and column: position, type, rows, non-null and null counts."""
    parts = [cl.profile(read_raw(spark, base_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def count_duplicates_job(spark: SparkSession, base_dir: str, tables: list[str] = BUSINESS_TABLES) -> DataFrame:
    """Per raw table: rows, distinct whole rows and the repeats a deduplication drops."""
    parts = [cl.duplicate_counts(read_raw(spark, base_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


def _parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.normalize_headers(read_raw(spark, base_dir, "product_parameters"))


def impute_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product parameters with numeric nulls filled by the column mean; text untouched."""
    df = cl.numeric_as_double(_parameters(spark, base_dir))
    return cl.fill_with_statistic(df, cl.numeric_columns(df), "mean")


def _drop_with_report(spark: SparkSession, df: DataFrame, columns: list[str], name: str) -> DataFrame:
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows_in"),
                          F.count_if(cl.null_in_any(columns)).alias("dropped"))
    kept = cl.drop_nulls(observed, columns)
    written = publish(kept, name)
    _report(spark, f"{name}_report", {"rows_in": obs.get["rows_in"], "rows_dropped": obs.get["dropped"]})
    return written


def drop_null_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product parameter rows with every numeric column present; the drop count is reported."""
    df = _parameters(spark, base_dir)
    return _drop_with_report(spark, df, cl.numeric_columns(df), "parameters_drop_null_numeric")


def drop_null_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product parameter rows with every text column present; the drop count is reported."""
    df = _parameters(spark, base_dir)
    return _drop_with_report(spark, df, cl.string_columns(df), "parameters_drop_null_text")


def impute_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product parameters with null text filled by the column's most frequent value."""
    df = _parameters(spark, base_dir)
    return cl.fill_with_statistic(df, cl.string_columns(df), "mode")


def iqr_remove_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product parameter rows that survive the column-by-column interquartile rule."""
    result = cl.iqr_remove(_parameters(spark, base_dir))
    written = publish(result.rows, "parameters_iqr_remove")
    removed = spark.createDataFrame(
        [(c, int(n), result.bounds[c][0], result.bounds[c][1]) for c, n in result.removed.items()],
        "column_name string, rows_removed long, low double, high double")
    publish(removed.coalesce(1), "parameters_iqr_remove_report")
    return written


def iqr_cap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product parameters clipped to interquartile bounds, with clipped counts per column."""
    df = _parameters(spark, base_dir)
    capped, bounds = cl.iqr_cap(df)
    written = publish(capped, "parameters_iqr_cap")
    publish(cl.clip_counts(df, bounds), "parameters_iqr_cap_report")
    return written


def impute_median_approx_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide training measures with each month's nulls filled by an approximate median."""
    df = cl.normalize_headers(read_raw(spark, base_dir, "measures_train"))
    months = [c for c in df.columns if c.startswith("m") and c[1:].isdigit()]
    return cl.fill_with_statistic(df, months, "approx_median")


def dimension_key_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids with more than one row in the parameters or the plan, leaving out exact repeats.

    Ids count as equal however they are written, while rows that differ in the
    writing of an id or name are two rows all the same: each would multiply panel
    rows.  ``differing`` tells whether they disagree in more than the writing.
    """
    parts = []
    for table in ("product_parameters", "financial_plan"):
        dim = clean_keys(cl.drop_duplicates(cl.normalize_headers(read_raw(spark, base_dir, table))))
        others = [c for c in dim.columns if c != "productid"]
        per_key = dim.groupBy("productid").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*others)).alias("__variants"),
        ).filter(F.col("rows") > 1)
        parts.append(per_key.select(F.lit(table).alias("table_name"), "productid",
                                    F.col("rows").cast("long"), (F.col("__variants") > 1).alias("differing")))
    return parts[0].unionByName(parts[1])


def orphan_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids present in some but not all of the measures, parameters and plan."""
    def ids(table: str, flag: str) -> DataFrame:
        df = clean_keys(cl.normalize_headers(read_raw(spark, base_dir, table)), ("productid",))
        return df.select("productid").filter(F.col("productid").isNotNull()).distinct().withColumn(flag, F.lit(True))

    measures = ids("measures_train", "in_measures").unionByName(ids("measures_test", "in_measures")).distinct()
    joined = (measures.join(ids("product_parameters", "in_parameters"), "productid", "full")
              .join(ids("financial_plan", "in_plan"), "productid", "full"))
    flags = ["in_measures", "in_parameters", "in_plan"]
    out = joined.select("productid", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags])
    return out.filter(~(F.col("in_measures") & F.col("in_parameters") & F.col("in_plan")))


def wide_to_long_measures_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of both wide measure files as (productid, product_name, type, year_month, value)."""
    def long(table: str) -> DataFrame:
        df = read_raw(spark, base_dir, table)
        return unpivot_months(df.toDF(*[c.lower() for c in df.columns]))

    return long("measures_train").unionByName(long("measures_test"))

