"""Side reports that jobs write next to their tables."""

from __future__ import annotations

from stockcast.plans import cleaning
from stockcast.sources.releases import read_release


def test_clean_job_reports_repeats_dropped(spark, tables_odd):
    cleaned = cleaning.clean_product_parameters_job(spark, tables_odd)
    report = read_release(spark, "product_parameters_clean_report").first()
    dupes = {r.table_name: r for r in cleaning.count_duplicates_job(spark, tables_odd).collect()}
    assert report.repeated_rows_dropped == dupes["product_parameters"].duplicate_rows
    assert report.rows_out == cleaned.count()


def test_drop_jobs_report_their_drops(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/product_parameters.parquet").count()
    kept = cleaning.drop_null_numeric_job(spark, tables_odd).count()
    report = read_release(spark, "parameters_drop_null_numeric_report").first()
    assert report.rows_in == raw and report.rows_dropped == raw - kept
    kept_text = cleaning.drop_null_text_job(spark, tables_odd).count()
    report = read_release(spark, "parameters_drop_null_text_report").first()
    assert report.rows_dropped == raw - kept_text


def test_interquartile_reports(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/product_parameters.parquet").count()
    kept = cleaning.iqr_remove_job(spark, tables_odd).count()
    removed = read_release(spark, "parameters_iqr_remove_report").collect()
    assert [r.column_name for r in removed] == ["storage_cost_pln_per_unit_month", "shelf_life_months",
                                                 "lead_time_months", "safety_stock_months", "price_pln_per_unit"]
    assert sum(r.rows_removed for r in removed) == raw - kept
    cleaning.iqr_cap_job(spark, tables_odd)
    clipped = read_release(spark, "parameters_iqr_cap_report").collect()
    assert len(clipped) == 5 and all(r.clipped >= 0 for r in clipped)
