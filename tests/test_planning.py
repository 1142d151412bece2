"""Production plans and ordering replays against plain loops over months."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import pytest

from stockcast.plans import panel, planning
from stockcast.sources.releases import read_release


@pytest.fixture(params=["tables_small", "tables_odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def _later(d: date, n: int) -> date:
    m = d.year * 12 + d.month - 1 + n
    return date(m // 12, m % 12 + 1, 1)


def _series(spark, tables) -> dict[str, list]:
    out = defaultdict(list)
    for r in panel.metrics_rows(spark, tables).collect():
        out[r.productid].append(r)
    return {k: sorted(v, key=lambda r: r.date) for k, v in out.items()}


def _mean(rows) -> float | None:
    sales = [r.sales_units for r in rows[-3:] if r.sales_units is not None]
    return sum(sales) / len(sales) if sales else None


def _bad(*values) -> bool:
    return any(v is None or math.isnan(v) or v < 0 for v in values)


def test_production_plan_equals_a_loop(spark, tables):
    expected = {}
    for product, rows in _series(spark, tables).items():
        last, sales, plan = rows[-1], {r.date: r.sales_units for r in rows}, {}
        if _bad(last.inventory_level, last.lead_time_months, last.safety_stock_months):
            continue
        stock = last.inventory_level
        for h in range(1, 13):
            month = _later(last.date, h)
            demand = sales.get(_later(month, -12))
            demand = _mean(rows) if demand is None else demand
            if demand is None:
                plan = {}
                break
            demand = max(demand, 0)
            early = h <= last.lead_time_months
            receipt = 0 if early else max(demand + last.safety_stock_months * demand - stock, 0)
            short = max(demand - stock - receipt, 0)
            closing = stock + receipt - demand + short
            plan[product, month] = (h, demand, stock, receipt, None if early else _later(month, -last.lead_time_months), short, closing)
            stock = closing
        expected |= plan
    got = {(r.productid, r.month): tuple(r)[2:] for r in planning.production_plan_next_year_job(spark, tables).collect()}
    assert expected and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key][4] == row[4] and got[key][:4] + got[key][5:] == pytest.approx(row[:4] + row[5:], abs=1e-6), key


def test_ordering_replay_equals_a_loop(spark, tables):
    expected = {}
    for product, rows in _series(spark, tables).items():
        known, sales = [r for r in rows if r.date <= date(2024, 12, 1)], {r.date: r.sales_units for r in rows}
        if not known or known[-1].date != date(2024, 12, 1):
            continue
        start, mean = known[-1], _mean(known)
        price, storage, lead, safety = start.price_pln_per_unit, start.storage_cost_pln_per_unit_month, start.lead_time_months, start.safety_stock_months
        if _bad(start.inventory_level, price, storage, lead, safety, start.plan_2025_units, mean):
            continue
        for policy, expect in (("plan", start.plan_2025_units / 12), ("forecast", mean)):
            stock, arriving, wanted, lost, held = start.inventory_level, defaultdict(float), 0, 0, 0
            for month in range(1, 13):
                arriving[month + lead] += max(expect * (lead + safety + 1) - stock - sum(arriving.values()), 0)
                stock += arriving.pop(month, 0)
                demand = max(sales.get(date(2025, month, 1)) or 0, 0)
                wanted, lost = wanted + demand, lost + max(demand - stock, 0)
                stock = max(stock - demand, 0)
                held += stock
            expected[policy, product] = (wanted, lost, lost * price, held * storage)
    replay = planning.planning_impact_2025_job(spark, tables).collect()
    got = {(r.policy, r.productid): tuple(r)[2:] for r in replay}
    assert expected and len(got) == len(replay) and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9, abs=1e-6), key
    totals = {r.policy: r for r in read_release(spark, "planning_impact_2025_totals").collect()}
    assert totals["plan"].lost_units == pytest.approx(sum(v[1] for k, v in expected.items() if k[0] == "plan"))
