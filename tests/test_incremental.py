"""Streaming, incremental and approximate jobs against exact batch results."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockcast.operators import movements as mv
from stockcast.plans import learned, movements, panel, pipeline, refresh
from stockcast.sources.schemas import STOCK_MOVEMENTS
from stockcast.streaming import movements as st


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def feed_parts(tables_small):
    """The movement feed cut into four files in load order, in a fresh folder of this test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(tables_small, "stock_movements.parquet")).sort_by("loaded_at")
    n = table.num_rows
    parts = []
    for i in range(4):
        part = table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4)
        parts.append(part)
    return folder, parts


def test_stream_survives_restart_and_replay(spark, tables_small, feed_parts):
    folder, parts = feed_parts
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, checkpoint = os.path.join(out, "current"), os.path.join(out, "checkpoint")
    monthly = st.monthly_shipments_table(os.path.join(out, "monthly"))
    # First run sees half of the feed, one file per micro-batch.
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))
    st.run_movement_stream(spark, folder, table, checkpoint, [monthly], max_files_per_trigger=1)
    # A restart picks up the rest, and a replayed copy of the first file changes nothing.
    for i in (2, 3):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i}.parquet"))
    pq.write_table(parts[0], os.path.join(folder, "part-0-replayed.parquet"))
    st.run_movement_stream(spark, folder, table, checkpoint, [monthly], max_files_per_trigger=1)
    # Running again with nothing new is a no-op.
    st.run_movement_stream(spark, folder, table, checkpoint, [monthly], max_files_per_trigger=1)

    batch = movements.current_rows(spark, tables_small)
    _same(st.read_current(spark, table).select(*mv.COLUMNS), batch.select(*mv.COLUMNS))
    expected = mv.monthly_shipments(batch)
    got = st.read_derived(spark, os.path.join(out, "monthly")).select(*expected.columns)
    _same(got, expected)


def test_stock_position_stream_equals_batch(spark, tables_small):
    got = movements.stock_position_by_month_job(spark, tables_small)
    _same(got, mv.stock_position_by_month(movements.current_rows(spark, tables_small)))


def test_panel_refresh_is_idempotent(spark, tables_small):
    expected = panel.panel_rows(spark, tables_small)
    first = refresh.panel_refresh_with_test_year_job(spark, tables_small)
    _same(first, expected)
    second = refresh.panel_refresh_with_test_year_job(spark, tables_small)
    _same(second, expected)


def test_feature_refresh_equals_full_build(spark, tables_small):
    got = refresh.feature_refresh_by_month_job(spark, tables_small)
    _same(got, panel.feature_rows(spark, tables_small))
    again = refresh.feature_refresh_by_month_job(spark, tables_small)
    _same(again, panel.feature_rows(spark, tables_small))


def test_learned_forecast_is_no_worse_than_last_month(spark, tables_small):
    preds = learned.learned_demand_forecast_job(spark, tables_small)
    assert preds.filter(F.col("predicted_sales").isNull() | (F.col("predicted_sales") < 0)).count() == 0
    feats = panel.feature_rows(spark, tables_small).select("productid", "date", "sales_lag_1")
    rows = preds.join(feats, ["productid", "date"]).filter(
        F.col("actual_sales").isNotNull() & (F.col("actual_sales") != 0) & F.col("sales_lag_1").isNotNull())

    def mape(c):
        return F.avg(F.abs(F.col("actual_sales") - F.col(c)) / F.abs(F.col("actual_sales")))

    got = rows.agg(mape("predicted_sales").alias("m"), mape("sales_lag_1").alias("b")).first()
    assert got["m"] <= got["b"] + 1e-12


def test_approximate_answers_are_within_their_bounds(spark, tables_small):
    current = movements.current_rows(spark, tables_small)
    ships = mv.with_month(current).filter(
        (F.col("movement_type") == "shipment") & F.col("hospital_id").isNotNull())
    exact = ships.groupBy("productid", "month").agg(F.count_distinct("hospital_id").alias("exact"))
    est = movements.approx_distinct_hospitals_job(spark, tables_small)
    joined = est.join(exact, ["productid", "month"], "full")
    assert joined.filter(F.col("exact").isNull() | F.col("hospitals_estimate").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("hospitals_estimate") - F.col("exact"))
                         > F.greatest(F.lit(1.0), 0.05 * F.col("exact"))).count() == 0

    quantiles = movements.approx_shipment_size_quantiles_job(spark, tables_small).collect()
    sizes = {}
    for r in current.filter(F.col("movement_type") == "shipment").select("productid", "quantity").collect():
        sizes.setdefault(r.productid, []).append(r.quantity)
    import math
    for r in quantiles:
        values = sorted(sizes[r.productid])
        n = len(values)
        assert r.shipments == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            target = math.ceil(p * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1

    top = movements.approx_top_products_by_units_job(spark, tables_small).orderBy("rank").collect()
    t, q = F.col("movement_type"), F.col("quantity")
    net = {r.productid: r.n for r in current.filter(t.isin("shipment", "return")).groupBy("productid").agg(
        F.sum(F.when(t == "shipment", q).otherwise(-q)).alias("n")).collect()}
    ordered = sorted(net.values(), reverse=True)
    slack = 0.01 * sum(v for v in net.values() if v > 0)
    assert len(top) == min(20, len(net))
    for r in top:
        assert abs(r.net_units_estimate - net[r.productid]) <= 0.01 * abs(net[r.productid])
        assert net[r.productid] >= ordered[len(top) - 1] - slack


def test_csv_export_writes_thirteen_keyed_files(spark, tables_small):
    listing = {r.file_name: r.rows for r in pipeline.backtest_csv_export_job(spark, tables_small).collect()}
    assert len(listing) == 13
    out = spark.conf.get("stockcast.output.dir") + "/backtest_csv"
    for name, rows in listing.items():
        with open(os.path.join(out, name)) as fh:
            lines = fh.read().splitlines()
        assert len(lines) == rows + 1
    with open(os.path.join(out, "baseline_naive_product_mape.csv")) as fh:
        assert fh.readline().strip() == "Model,productid,mape,zero_actuals"
    again = {r.file_name: r.rows for r in pipeline.backtest_csv_export_job(spark, tables_small).collect()}
    assert again == listing


def test_watermarked_stream_never_exceeds_exact_shipments(spark, tables_small):
    got = movements.watermarked_monthly_shipments_job(spark, tables_small)
    feed = mv.normalize_movements(movements.feed_rows(spark, tables_small)).dropDuplicates(
        ["movement_id", "revision"])
    exact = mv.with_month(feed).filter(F.col("movement_type") == "shipment").groupBy("productid", "month").agg(
        F.count(F.lit(1)).alias("all_rows"))
    joined = got.join(exact, ["productid", "month"], "left")
    assert joined.filter(F.col("all_rows").isNull() | (F.col("movements") > F.col("all_rows"))).count() == 0


def test_watermark_drops_rows_of_closed_months(spark, tables_small):
    # Two feed files built here: March rows first, then a late January row.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = pq.read_table(os.path.join(tables_small, "stock_movements.parquet")).to_pandas()
    ships = feed[feed["movement_type"].str.strip().str.lower() == "shipment"]
    march = ships[(ships.event_time.dt.year == 2024) & (ships.event_time.dt.month == 3)].head(5)
    april = ships[(ships.event_time.dt.year == 2024) & (ships.event_time.dt.month == 4)].head(5)
    late_january = ships[(ships.event_time.dt.year == 2024) & (ships.event_time.dt.month == 1)].head(1)
    import pyarrow as pa

    schema = pq.read_schema(os.path.join(tables_small, "stock_movements.parquet"))
    for i, part in enumerate([march, april, late_january]):
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False),
                       os.path.join(folder, f"part-{i}.parquet"))
    stream = st.read_feed_stream(spark, folder, max_files_per_trigger=1)
    query = (st.watermarked_monthly_shipments(stream).writeStream.outputMode("append").format("parquet")
             .option("path", os.path.join(out, "rows")).option("checkpointLocation", os.path.join(out, "cp"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = spark.read.parquet(os.path.join(out, "rows"))
    months = {r.month.month for r in got.select("month").distinct().collect()}
    assert 1 not in months
    assert 3 in months


def test_feature_months_need_only_recent_rows(spark, tables_odd):
    """Repeated months, gaps and late starts give the same table as a full build."""
    _same(refresh.feature_refresh_by_month_job(spark, tables_odd), panel.feature_rows(spark, tables_odd))


def test_small_batch_reads_only_its_part_of_the_log(spark, tmp_path):
    """Corrections, late older revisions and moves between months, against the newest revision of each movement."""
    monthly = st.monthly_shipments_table(f"{tmp_path}/monthly")
    sink = st.MovementSink(f"{tmp_path}/current", [monthly])

    def batch(*rows):  # made-up movements: id, revision, month, quantity
        found = spark.createDataFrame(rows, "movement_id long, revision int, month int, quantity double")
        given = {"productid": "'p'", "movement_type": "'shipment'", "event_time": "make_timestamp_ntz(2024, month, 5, 0, 0, 0)"}
        columns = {f.name: given.get(f.name, f.name if f.name in found.columns else "null") for f in STOCK_MOVEMENTS}
        return found.selectExpr(*[f"cast({columns[f.name]} as {f.dataType.simpleString()}) {f.name}" for f in STOCK_MOVEMENTS])

    def units():
        rows = st.read_derived(spark, f"{tmp_path}/monthly").collect()
        return {r["month"].month: r["shipped_units"] for r in rows}

    sink(batch(*[(i, 0, 1 + i % 3, 1.0) for i in range(300)], (1000, 2, 1, 5.0)), 0)
    assert units() == {1: 105.0, 2: 100.0, 3: 100.0}
    sink(batch((0, 1, 2, 7.0), (1000, 1, 3, 50.0)), 1)  # one moves from January to February, one is older than what is known
    assert units() == {1: 104.0, 2: 107.0, 3: 100.0}
    for _ in range(2):  # the second time as after a restart
        sink(batch((0, 2, 4, 8.0)), 2)
        assert units() == {1: 104.0, 2: 100.0, 3: 100.0, 4: 8.0}
    sink(batch((0, 3, 1, 9.0)), 3)
    assert units() == {1: 113.0, 2: 100.0, 3: 100.0}
    bucket = spark.range(1).select(st.product_bucket("id", st.ID_BUCKETS)).first()[0]
    log = st.read_log(spark, f"{tmp_path}/current")
    assert log.where(F.col("id_bucket") == bucket).count() < 40 < log.count()
    assert log.where("batch = 3").select("id_bucket").distinct().collect() == [(bucket,)]


def test_a_month_is_shuffled_once_and_leaves_only_what_later_months_need(spark):
    rows = [("p", "Pills", date(2023 + i // 12, i % 12 + 1, 1), 1.0, 2.0, 3.0) for i in range(20)]
    rows += [("twice", "Pills", date(2024, 1, 1), 1.0, 2.0, 3.0)] * 2
    panel = spark.createDataFrame(rows, "productid string, product_name string, date date, sales_units double, inventory_level double, "
                                        "price_pln_per_unit double")
    steps = refresh.step_rows(panel.filter("false").withColumn("rejected", F.lit(False)), panel)
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    recent = refresh.recent_rows(steps)
    assert "product_name" not in recent.columns
    left = [(r.productid, r.rejected, r.date) for r in recent.collect()]
    assert sorted(left) == [*[("p", False, r[2]) for r in rows[8:20]], ("twice", True, date(2024, 1, 1))]
