"""Operators on small rows built here, with results worked out by hand."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.functions.scalars import normalize_header
from stockcast.operators import cleaning as cl
from stockcast.operators import features as feat
from stockcast.operators import forecast as fc
from stockcast.operators import metrics as met
from stockcast.operators.panel import build_panel, pivot_measures, unpivot_months

D = date


def series(spark, rows):
    schema = "productid string, date date, sales_units double"
    return spark.createDataFrame(rows, schema)


def by_date(df, col):
    return [r[col] for r in df.orderBy("date").collect()]


# One series with a gap in March and a zero in May.
JAN_TO_JUN = [("p1", D(2023, 1, 1), 10.0), ("p1", D(2023, 2, 1), 20.0), ("p1", D(2023, 4, 1), 40.0),
              ("p1", D(2023, 5, 1), 0.0), ("p1", D(2023, 6, 1), 30.0)]


def test_gap_filling_and_window_features(spark):
    filled = feat.fill_month_gaps(series(spark, JAN_TO_JUN))
    out = feat.lag_roll_features(filled)
    assert by_date(out, "date") == [D(2023, m, 1) for m in range(1, 7)]
    assert by_date(out, "sales_units") == [10, 20, None, 40, 0, 30]
    assert by_date(out, "sales_lag_1") == [None, 10, 20, None, 40, 0]
    assert by_date(out, "sales_roll_mean_3") == [None, 10, 15, 15, 30, 20]
    stds = by_date(out, "sales_roll_std_3")
    assert stds[:2] == [0, 0]
    assert stds[2:] == pytest.approx([7.0711, 7.0711, 14.1421, 28.2843], abs=1e-4)
    assert by_date(out, "sales_mom_1") == [0, 1, 0, 0, -1, 0]


def test_metrics_round_half_to_even(spark):
    rows = [("p1", "2023%02d" % m, D(2023, m, 1), 40.0 if m < 12 else 46.0, 50.0 if m < 12 else 44.0,
             20.62, 0.34, 3, 0.7) for m in range(1, 13)]
    schema = ("productid string, year_month string, date date, sales_units double, inventory_level double, "
              "price_pln_per_unit double, storage_cost_pln_per_unit_month double, lead_time_months long, "
              "safety_stock_months double")
    out = met.add_derived_metrics(spark.createDataFrame(rows, schema)).orderBy("date").collect()
    assert all(r["annual_sales"] is None for r in out[:11])
    last = out[-1]
    assert last["monthly_revenue"] == 948.52
    assert last["inventory_carrying_cost"] == 14.96
    assert last["annual_sales"] == 486
    assert last["average_inventory"] == 50
    assert last["average_monthly_demand"] == 40
    assert last["excess_inventory"] == -2
    assert last["inventory_turnover"] == pytest.approx(9.72)
    assert last["lead_time_demand"] == 120
    assert last["reorder_point"] == 171
    assert last["expiration_risk"] == pytest.approx(-41.24)
    additive = met.reorder_point_additive(met.add_derived_metrics(spark.createDataFrame(rows, schema)))
    assert additive.orderBy(F.desc("date")).first()["reorder_point_additive"] == 148


def test_division_by_zero_gives_null(spark):
    rows = [("p1", "2023%02d" % m, D(2023, m, 1), 1.0, 0.0, 1.0, 1.0, 1, 0.0) for m in range(1, 13)]
    schema = ("productid string, year_month string, date date, sales_units double, inventory_level double, "
              "price_pln_per_unit double, storage_cost_pln_per_unit_month double, lead_time_months long, "
              "safety_stock_months double")
    last = met.add_derived_metrics(spark.createDataFrame(rows, schema)).orderBy(F.desc("date")).first()
    assert last["inventory_turnover"] is None and last["reorder_point"] is None


def test_header_normalisation():
    assert normalize_header(" Unit Price (PLN) ") == "unit_price_pln"
    assert normalize_header("ProductID") == "productid"


def test_duplicates_count_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "x int, y string")
    assert cl.duplicate_counts(df, "t").first()["duplicate_rows"] == 1


def test_median_mean_and_mode_fills(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert [r.x for r in cl.fill_with_statistic(df, ["x"], "median").collect()][-1] == 2.5
    assert [r.x for r in cl.fill_with_statistic(df, ["x"], "mean").collect()][-1] == 4.0
    text = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "s string")
    assert [r.s for r in cl.fill_with_statistic(text, ["s"], "mode").collect()][-1] == "a"


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.x for r in cl.fill_with_statistic(df, ["x"], "median").collect()] == [None, None]


def test_text_normalisation(spark):
    # Made-up values with a tab, an ideographic space and a no-break space around them.
    df = spark.createDataFrame([("\t Ab ",), ("  ",), ("　X ",), (None,)], "s string")
    assert [r.s for r in cl.normalize_text(df).collect()] == ["ab", None, "x", None]


def test_interquartile_rules(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    removed = cl.iqr_remove(df, ["x"])
    assert sorted(r.x for r in removed.rows.collect()) == [1, 2, 3, 4]
    assert removed.bounds["x"] == (-1.0, 7.0)
    assert removed.removed == {"x": 2}
    capped, bounds = cl.iqr_cap(df, ["x"])
    assert [r.x for r in capped.collect()] == [1, 2, 3, 4, 7, None]
    assert cl.clip_counts(df, bounds).first()["clipped"] == 1


def test_clean_table_keeps_case_variants_and_blank_names(spark):
    # Made-up product rows: a repeat, a case variant of an id and a blank name.
    rows = [("P1", "Name", 1.0), ("P1", "Name", 1.0), ("p1 ", "Name", None), ("P2", " ", 3.0), ("P3", None, 5.0)]
    df = spark.createDataFrame(rows, "ProductID string, Product_name string, Price_PLN_per_unit double")
    out = sorted(cl.clean_table(df).collect(), key=lambda r: (r.productid, r.price_pln_per_unit))
    assert [tuple(r) for r in out] == [("p1", "name", 1.0), ("p1", "name", 3.0), ("p2", None, 3.0),
                                       ("p3", "unknown", 5.0)]


def test_pivot_keeps_smallest_non_null_and_drops_unknown_measures(spark):
    cells = spark.createDataFrame(
        [("p1", "n", "sales", "202301", None), ("p1", "n", "sales", "202301", 9.0),
         ("p1", "n", "sales", "202301", 7.0), ("p1", "n", "returns", "202301", 5.0),
         ("p1", None, "sales", "202302", 1.0)],
        "productid string, product_name string, type string, year_month string, value double")
    out = pivot_measures(cells).collect()
    assert [(r.year_month, r.sales_units, r.inventory_level) for r in out] == [("202301", 7.0, None)]


def test_unpivot_rejects_bad_month_headers(spark):
    df = spark.createDataFrame([("p", "n", "sales", 1.0)], "productid string, product_name string, type string, "
                                                          "m202313 double")
    with pytest.raises(ValueError):
        unpivot_months(df)


def test_panel_repeats_rows_for_a_repeated_dimension_key(spark):
    train = spark.createDataFrame([(" P1", "A ", "Sales ", 5.0)],
                                  "ProductID string, Product_name string, Type string, m202301 double")
    params = spark.createDataFrame([("P1", "a", 1.0), ("p1", "a", 2.0)],
                                   "ProductID string, Product_name string, Price_PLN_per_unit double")
    plan = spark.createDataFrame([("P2", "b", 10)], "ProductID string, Product_name string, Plan_2023_units long")
    panel = build_panel(train, None, params, plan)
    rows = panel.orderBy("price_pln_per_unit").collect()
    assert [r.price_pln_per_unit for r in rows] == [1.0, 2.0]
    assert rows[0].product_name_params == "a" and rows[0].plan_2023_units is None
    good, rejected = met.split_repeated_dates(panel.drop("product_name_params", "product_name_plan"))
    assert good.count() == 0 and rejected.count() == 2


def test_calendar_features_on_inserted_months(spark):
    filled = feat.calendar_features(feat.fill_month_gaps(series(spark, JAN_TO_JUN)))
    march = filled.filter(F.col("date") == D(2023, 3, 1)).first()
    assert march.month == 3 and march.year == 2023
    assert march.month_sin == pytest.approx(math.sin(2 * math.pi * 3 / 12))


def test_moving_average_with_window_one_equals_naive_without_nulls(spark):
    history = series(spark, [r for r in JAN_TO_JUN])
    a = fc.moving_average_forecast(history, horizon=4, window=1).orderBy("date").collect()
    b = fc.naive_forecast(history, horizon=4).orderBy("date").collect()
    assert [r.predicted_sales for r in a] == [r.predicted_sales for r in b]


def test_profile_counts(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], schema)
    rows = {r.column_name: r for r in cl.profile(df, "t").collect()}
    assert rows["a"].data_type == "bigint" and rows["a"].non_null == 2 and rows["b"].nulls == 2
    assert rows["b"].position == 2 and rows["a"].rows == 3


def test_quantiles_of_large_columns_are_exact(spark):
    # small limits, so that the sketch brackets a few values of 3000; heavy ties, nulls and an empty column
    rows = spark.range(3000).select(
        ((F.col("id") * 7919) % 3000 / 7.0).alias("spread"), F.when(F.col("id") % 3 > 0, F.floor(F.sqrt("id"))).alias("ties"),
        F.lit(None).cast("double").alias("none"))
    count, got = cl.exact_quantiles(rows, ["spread", "ties", "none"], [0.25, 0.5, 0.75], whole=1000, sketch=100)
    frame = rows.toPandas()
    assert count == 3000 and got.pop("none") is None
    for column, values in got.items():
        assert values == pytest.approx(frame[column].quantile([0.25, 0.5, 0.75]).tolist(), abs=1e-12)
