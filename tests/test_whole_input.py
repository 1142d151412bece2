"""Jobs take in all of their input, and reruns replace all of their output."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockcast.operators import analytics as an
from stockcast.operators import cleaning as cl
from stockcast.operators import movements as mv
from stockcast.plans import movements
from stockcast.plans import panel as panel_jobs
from stockcast.plans import refresh
from stockcast.sources.tables import write_parquet
from stockcast.streaming import movements as st


@pytest.fixture
def tables_copy(tables_small, tmp_path) -> str:
    for name in os.listdir(tables_small):
        shutil.copyfile(os.path.join(tables_small, name), tmp_path / name)
    return str(tmp_path)


def rename_month(folder: str, old: str, new: str) -> None:
    path = f"{folder}/measures_test.parquet"
    table = pq.read_table(path)
    pq.write_table(table.rename_columns([new if c == old else c for c in table.column_names]), path)


def test_panel_has_every_month_of_the_files(spark, tables_copy):
    rename_month(tables_copy, "m202512", "m202601")
    months = panel_jobs.build_panel_job(spark, tables_copy).select("year_month").distinct().toPandas()["year_month"]
    assert "202601" in set(months) and "202512" not in set(months)


def test_header_that_is_no_month_is_refused(spark, tables_copy):
    rename_month(tables_copy, "m202512", "m202513")
    with pytest.raises(ValueError, match="m202513"):
        panel_jobs.build_panel_job(spark, tables_copy)


def test_feed_may_be_a_folder_or_a_file_that_has_grown(spark, tables_copy):
    path = f"{tables_copy}/stock_movements.parquet"
    whole = pq.read_table(path)
    everything = len(set(whole.column("movement_id").to_pylist()))
    pq.write_table(whole.slice(0, 500), path)
    assert movements.current_movements_job(spark, tables_copy).count() < everything
    pq.write_table(whole, path)
    assert movements.current_movements_job(spark, tables_copy).count() == everything
    folder = f"{tables_copy}/parts/stock_movements.parquet"
    os.makedirs(folder)
    for i in range(3):
        pq.write_table(whole.slice(i * len(whole) // 3, (i + 1) * len(whole) // 3 - i * len(whole) // 3), f"{folder}/part-{i}.parquet")
    assert movements.current_movements_job(spark, f"{tables_copy}/parts").count() == everything


def test_watermark_keeps_the_running_month_open(spark, tables_small, tmp_path):
    # made-up shipments: five files of March, then two of June, then a late one of March
    schema = pq.read_schema(f"{tables_small}/stock_movements.parquet")
    feed, days = tmp_path / "feed", [datetime(2025, 3, 5 * i + 1) for i in range(5)] + [
        datetime(2025, 6, 2), datetime(2025, 6, 3), datetime(2025, 3, 9), datetime(2025, 9, 1)]
    feed.mkdir()
    for i, day in enumerate(days):
        rows = [{"movement_id": 10 * i + k, "revision": 0, "productid": "p1", "movement_type": "shipment", "quantity": 1.0,
                 "event_time": day, "loaded_at": day} for k in range(8)]
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), feed / f"{i}.parquet")
        os.utime(feed / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    stream = st.watermarked_monthly_shipments(st.read_feed_stream(spark, str(feed), max_files_per_trigger=1))
    out = str(tmp_path / "out")
    (stream.writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", out + "-state")
     .trigger(availableNow=True).start().awaitTermination())
    counted = {r["month"].month: r["movements"] for r in spark.read.parquet(out).collect()}
    assert counted[3] == 40


def test_rewriting_a_partitioned_table_leaves_no_old_partition(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    write_parquet(rows, f"{tmp_path}/t", ["part"])
    write_parquet(rows.where("x = 1"), f"{tmp_path}/t", ["part"])
    assert [r["x"] for r in spark.read.parquet(f"{tmp_path}/t").collect()] == [1]


@pytest.mark.parametrize("ranges", [1, 7, 64])
def test_abc_shares_equal_a_plain_running_sum(spark, tmp_path, ranges):
    write_parquet(spark.range(3000).select(
        F.concat(F.lit("p"), "id").alias("productid"), (F.pmod(F.hash("id"), F.lit(900)) - 50).cast("double").alias("revenue")), f"{tmp_path}/r")
    stored = spark.read.parquet(f"{tmp_path}/r")
    rows = sorted(((-r["revenue"], r["productid"]) for r in stored.collect() if r["revenue"] > 0))
    total, before, expected = -sum(r[0] for r in rows), 0.0, {}
    for revenue, key in rows:
        expected[key] = before / total
        before -= revenue
    shares = an.running_share(stored.where("revenue > 0"), "revenue", "productid", ranges).collect()
    assert {r["productid"]: r["prior_share"] for r in shares} == pytest.approx(expected)
    classes = {r["productid"]: r["abc_class"] for r in an.abc_classification(stored).collect()}
    assert len(classes) == 3000 and all(classes[k] == ("A" if s < 0.8 else "B" if s < 0.95 else "C") for k, s in expected.items())


def test_month_that_a_correction_empties_is_gone(spark, tables_small, tmp_path):
    # made-up shipment of March that a later revision moves to April
    schema = pq.read_schema(f"{tables_small}/stock_movements.parquet")
    (tmp_path / "feed").mkdir()
    monthly = st.monthly_shipments_table(f"{tmp_path}/monthly")
    for revision, day in enumerate([datetime(2025, 3, 5), datetime(2025, 4, 5)]):
        row = {"movement_id": 1, "revision": revision, "productid": "p1", "movement_type": "shipment", "quantity": 5.0, "event_time": day, "loaded_at": day}
        pq.write_table(pa.Table.from_pylist([row], schema=schema), f"{tmp_path}/feed/{revision}.parquet")
        st.run_movement_stream(spark, f"{tmp_path}/feed", f"{tmp_path}/current", f"{tmp_path}/state", [monthly])
        assert [r["month"].month for r in st.read_derived(spark, f"{tmp_path}/monthly").collect()] == [day.month]


def test_hot_product_is_checked_in_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    # made-up movements: all of one product, with a quantity that is not allowed and no hospital
    rows = spark.range(400).selectExpr("id movement_id", "0 revision", "'p1' productid", "'receipt' movement_type",
                                       "cast(null as bigint) hospital_id", "-1D quantity")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = mv.quarantine(rows, spark.sql("select 'P1' ProductID"), spark.sql("select 1L hospital_id"))
        tasks = found.groupBy(F.spark_partition_id().alias("task"), "reason").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r["reason"] for r in tasks} == {"bad_quantity"} and sum(r["count"] for r in tasks) == 400
    assert len(tasks) > 1


def test_missing_values_from_left_to_right(spark):
    rows = spark.createDataFrame([(1, 1.0, "x", 10), (2, 3.0, None, 90), (3, None, "y", None), (4, None, "x", 20)], "id long, a double, t string, b int")
    kept, dropped = cl.handle_missing_in_order(rows, "mean", "drop", ids=("id",))
    assert dropped == {"t": 1}
    assert sorted(map(tuple, kept.collect())) == [(1, 1.0, "x", 10.0), (3, 2.0, "y", 15.0), (4, 2.0, "x", 20.0)]
    kept, dropped = cl.handle_missing_in_order(rows, "drop", "mode", ids=("id",))
    assert dropped == {"a": 2, "b": 0} and [r["t"] for r in kept.orderBy("id").collect()] == ["x", "x"]


def test_panel_refresh_takes_in_a_corrected_file(spark, tables_copy):
    refresh.panel_refresh_with_test_year_job(spark, tables_copy)
    rename_month(tables_copy, "m202512", "m202601")
    months = {r[0] for r in refresh.panel_refresh_with_test_year_job(spark, tables_copy).select("year_month").distinct().collect()}
    assert "202601" in months and "202512" not in months
