"""The planning tables read from CSV files equal those read from Parquet."""

from __future__ import annotations

import csv

import pyarrow.parquet as pq
import pytest

from stockcast.plans.panel import build_panel_job, panel_from_csv_job
from stockcast.sources.tables import MISSING_TOKENS, read_planning_csv


def write_csv(path, columns, rows):
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f).writerows([columns, *rows])


def test_csv_and_parquet_give_the_same_panel(spark, tables_odd, tmp_path):
    for name in ("measures_train", "measures_test", "product_parameters", "financial_plan"):
        table = pq.read_table(f"{tables_odd}/{name}.parquet")
        rows = [["NA" if v is None or v != v else v for v in r.values()] for r in table.to_pylist()]
        write_csv(tmp_path / f"{name}.csv", table.column_names, rows)
    expected = build_panel_job(spark, tables_odd)
    found = panel_from_csv_job(spark, str(tmp_path))
    assert found.dtypes == expected.dtypes
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_missing_tokens_and_bad_numbers(spark, tmp_path):
    # made-up rows: every missing token, then a text with commas, quotes and line breaks
    names = ["ProductID", "Product_name", "Type", "m202601"]
    rows = [[f"p{i}", token, "Sales", token] for i, token in enumerate(MISSING_TOKENS)]
    write_csv(tmp_path / "a.csv", names, [*rows, ["x", ' a, "b"\r\n\tc ', "Sales", "3"], ["y", "nan ", "Sales", "1e2"]])
    found = {r["ProductID"]: (r["Product_name"], r["m202601"]) for r in read_planning_csv(spark, str(tmp_path / "a.csv"), "measures_test").collect()}
    assert all(found[f"p{i}"] == (None, None) for i in range(len(rows)))
    assert found["x"] == (' a, "b"\r\n\tc ', 3.0) and found["y"] == ("nan ", 100.0)
    write_csv(tmp_path / "b.csv", names, [["x", "n", "Sales", "three"]])
    with pytest.raises(Exception, match="holds no number"):
        read_planning_csv(spark, str(tmp_path / "b.csv"), "measures_test").collect()
