"""Published tables, and the feature table after its input has changed."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from stockcast.operators.panel import trim_panel
from stockcast.plans import panel, refresh
from stockcast.session import output_path
from stockcast.sources import releases


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_release_stays_readable_and_is_replaced_as_a_whole(spark):
    first = releases.publish(spark.range(5), "numbers", release="a")
    other = releases.publish(spark.range(7), "numbers", release="b")
    second = releases.publish(spark.range(3), "numbers", release="a")
    assert [df.count() for df in (first, other, second)] == [5, 7, 3]
    with pytest.raises(PySparkException):
        releases.publish(spark.sql("SELECT id, raise_error('stopped') AS x FROM range(9)"), "numbers", release="a")
    assert releases.read_release(spark, "numbers", "a").count() == 3 and releases.releases(spark, "numbers") == ["a", "b"]
    with pytest.raises(FileNotFoundError):
        releases.read_release(spark, "numbers", "c")


def _copy(tables: str, change) -> str:
    """The planning tables in a new folder, with the 2025 measures changed."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _overwrite(tables, folder, change)
    return folder


def _overwrite(tables: str, folder: str, change) -> None:
    for name in ("measures_train", "measures_test", "product_parameters", "financial_plan"):
        table = pq.read_table(os.path.join(tables, f"{name}.parquet"))
        pq.write_table(change(table) if name == "measures_test" else table, os.path.join(folder, f"{name}.parquet"))


def _refresh(spark, folder):
    """Start with September 2025, to keep the number of steps small."""
    rows = trim_panel(panel.panel_rows(spark, folder))
    stored = releases.publish(rows, "refresh_input", ["year_month"])
    return refresh.feature_refresh(spark, stored, refresh.feature_refresh_name(folder), date(2025, 9, 30))


def _steps(spark, folder) -> set[str]:
    return set(os.listdir(output_path(spark, refresh.feature_refresh_name(folder)) + "/steps"))


def test_feature_table_follows_corrected_added_and_removed_months(spark, tables_odd):
    def doubled(table):
        at = table.column_names.index("m202510")
        return table.set_column(at, "m202510", pc.multiply(table.column(at), 2.0))

    def added(table):
        return doubled(table).append_column("m202601", table.column("m202512"))

    def removed(table):
        return table.drop_columns(["m202511", "m202512"])

    folder, known = _copy(tables_odd, lambda t: t), set()
    # each run works on just the steps from the first changed month on
    for change, new_steps in ((lambda t: t, 4), (lambda t: t, 0), (doubled, 3), (added, 1), (removed, 0), (lambda t: t, 0)):
        _overwrite(tables_odd, folder, change)
        got = _refresh(spark, folder)
        _same(got, panel.feature_rows(spark, folder))
        _same(refresh.read_features(spark, refresh.feature_refresh_name(folder)), got)
        steps = _steps(spark, folder)
        assert len(steps - known) == new_steps
        known |= steps


def test_products_return_once_a_repeated_month_is_corrected(spark, tables_small):
    def second_name(table):
        """Made up: one product appears under another name too, so its months are there twice."""
        row = table.slice(0, 2)
        return pa.concat_tables([table, row.set_column(1, "Product_name", pa.array(["another name"] * len(row)))])

    folder = _copy(tables_small, second_name)
    _same(_refresh(spark, folder), panel.feature_rows(spark, folder))
    _overwrite(tables_small, folder, lambda t: t)
    _same(_refresh(spark, folder), panel.feature_rows(spark, folder))
