"""Product master, production lead times and safety stocks against plain Python."""

from __future__ import annotations

import calendar
import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest

from stockcast.operators.panel import prepare_dimension
from stockcast.plans import master, panel
from stockcast.sources.tables import read_csv, read_raw

TABLES = ("product_parameters", "financial_plan", "measures_train", "measures_test")


@pytest.fixture(params=["tables_small", "tables_odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def _votes(spark, tables) -> dict:
    votes = defaultdict(lambda: defaultdict(Counter))
    for table in TABLES:
        for r in prepare_dimension(read_raw(spark, tables, table)).collect():
            if r.productid is None:
                continue
            votes[r.productid]["product_name"][r.product_name] += 1
            for column, value in r.asDict().items():
                if table in TABLES[:2] and column not in ("productid", "product_name"):
                    name = column + "_plan" if table == "financial_plan" and column == "price_pln_per_unit" else column
                    votes[r.productid][name][value] += 1
    return votes


def test_product_master_takes_the_most_frequent_value(spark, tables):
    votes, got = _votes(spark, tables), master.product_master_job(spark, tables).collect()
    assert sorted(r.productid for r in got) == sorted(votes)
    for r in got:
        conflicts = 0
        for column in r.asDict().keys() - {"productid", "conflicts"}:
            known = {v: n for v, n in votes[r.productid][column].items() if v is not None and v == v}
            conflicts += len(known) > 1
            assert r[column] == (min(known, key=lambda v: (-known[v], v)) if known else None), (r.productid, column)
        assert r.conflicts == conflicts


def _later(d: date, n: int) -> date:
    m = d.year * 12 + d.month - 1 + n
    year, month = m // 12, m % 12 + 1
    return date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def test_lead_times_equal_counting_months(spark, tables):
    assumed = {r.productid: r.lead_time_months for r in master.product_master_job(spark, tables).collect()}
    orders = defaultdict(list)
    for r in read_raw(spark, tables, "production_orders").collect():
        if r.released_on and r.released_on >= r.ordered_on:
            orders[r.productid.strip().lower() or None].append(((r.released_on - r.ordered_on).days, next(n for n in range(999) if r.released_on <= _later(r.ordered_on, n))))
    got = {r.productid: r for r in master.production_lead_times_job(spark, tables).collect()}
    assert got.keys() == orders.keys()
    for product, rows in orders.items():
        r, lead = got[product], assumed.get(product)
        lead = None if lead is None or lead < 0 else lead
        months = sorted(m for _, m in rows)
        assert (r.orders, r.median_days, r.lead_time_months) == (len(rows), statistics.median(d for d, _ in rows), lead)
        assert r.late_orders == (None if lead is None else sum(m > lead for m in months))
        assert r.observed_lead_time_months == months[math.ceil(0.9 * len(rows) - 1e-9) - 1]


def test_safety_stock_equals_testing_each_month(spark, tables):
    series = defaultdict(dict)
    for r in panel.metrics_rows(spark, tables).collect():
        series[r.productid][r.date] = r
    expected = {}
    for product, rows in series.items():
        dates = sorted(rows)
        lead, safety = rows[dates[-1]].lead_time_months, rows[dates[-1]].safety_stock_months
        if lead is None or lead <= 0 or safety is None or safety < 0:
            continue
        needs = []
        for i, d in enumerate(dates):
            recent = [rows[x].sales_units for x in dates[max(0, i - 2): i + 1] if rows[x].sales_units is not None]
            after = [rows.get(_later(d, n)) for n in range(1, lead + 1)]
            if recent and sum(recent) > 0 and all(x is not None and x.sales_units is not None for x in after):
                needs.append(max(sum(x.sales_units for x in after) / (sum(recent) / len(recent)) - lead, 0))
        if needs:
            needs.sort()
            expected[product] = (lead, safety, len(needs), sum(n <= safety + 1e-9 for n in needs) / len(needs), needs[math.ceil(0.95 * len(needs) - 1e-9) - 1])
    got = {r.productid: tuple(r)[1:] for r in master.safety_stock_review_job(spark, tables).collect()}
    assert expected and got.keys() == expected.keys()
    for product, row in expected.items():
        assert got[product] == pytest.approx(row, abs=1e-9), product


def test_releases_agree_on_the_months_they_share(spark, tables):
    got = {(r.release, r.year_month): tuple(r)[2:] for r in panel.panel_releases_job(spark, tables).collect()}
    old = {m: v for (release, m), v in got.items() if release == "2024"}
    new = {m: v for (release, m), v in got.items() if release == "2025"}
    assert old == {m: v for m, v in new.items() if m <= "202412"} and len(new) > len(old)


def test_metrics_file_without_lead_time(spark, tables_small, tmp_path):
    """Columns in another order, two files, and no lead time: its demand is then 0."""
    rows = panel.metrics_rows(spark, tables_small).drop("lead_time_demand", "lead_time_months")
    rows.select(*reversed(rows.columns)).repartition(2).write.option("header", True).option("escape", '"').csv(f"{tmp_path}/m")
    got = panel.features_from_csv_job(spark, f"{tmp_path}/m")
    assert {r.lead_time_demand for r in got.collect()} == {0.0} and got.count() == panel.feature_rows(spark, tables_small).count()
    assert dict(read_csv(spark, f"{tmp_path}/m", date_columns=["date"]).dtypes)["date"] == "date"
