"""Expiry order of shipments: equal times, expired lots, busy products."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta

from stockcast.operators import lots
from stockcast.plans import movements

SCHEMA = "productid string, movement_type string, lot_code string, quantity double, expires_on date, event_time timestamp_ntz"


def _breaches(spark, rows) -> dict:
    history = lots.lot_history(spark.createDataFrame([("p", *r) for r in rows], SCHEMA))
    return {r.month.month: (r.shipments, r.breaches, r.breach_units) for r in lots.fefo_violations(history).collect()}


def test_least_over_equals_trying_every_span(spark):
    rng = random.Random(1)
    spans = [("ab"[rng.randint(0, 1)], lo, lo + rng.choice([0, 1, 5, 300]), rng.randint(0, 99)) for lo in (rng.randint(0, 900) for _ in range(250))]
    points = [(k, at) for k in "abc" for at in range(0, 1200, 3)]
    got = lots.least_over(spark.createDataFrame(points, "k string, at long"), spark.createDataFrame(spans, "k string, lo long, hi long, v int"), ["k"], "v")
    found = {(r.k, r.at): r.v for r in got.collect() if r.v is not None}
    assert found == {(k, at): min(v) for k, at in points if (v := [s[3] for s in spans if s[0] == k and s[1] <= at <= s[2]])}


def test_stock_counts_from_after_its_arrival_until_it_is_used_up(spark):
    early, late, noon = date(2025, 6, 1), date(2025, 9, 1), datetime(2025, 1, 10, 12)
    rows = [
        ("receipt", "late", 100.0, late, noon - timedelta(days=1)),
        ("receipt", "early", 5.0, early, noon),
        ("shipment", "late", 1.0, late, noon),  # the early lot arrives at this very time
        ("shipment", "late", 2.0, late, noon + timedelta(microseconds=1)),
        ("shipment", "early", 5.0, early, noon + timedelta(seconds=1)),
        ("shipment", "late", 4.0, late, noon + timedelta(seconds=1)),  # and is used up at this one
        ("shipment", "late", 8.0, late, noon + timedelta(seconds=2)),
    ]
    assert _breaches(spark, rows) == {1: (5, 2, 6.0)}


def test_expired_lots_and_lots_without_a_date_are_not_missed(spark):
    late = date(2025, 9, 1)
    rows = [
        ("receipt", "early", 5.0, date(2025, 2, 3), datetime(2025, 1, 1)),
        ("receipt", "undated", 5.0, None, datetime(2025, 1, 1)),
        ("receipt", "late", 50.0, late, datetime(2025, 1, 1)),
        ("shipment", "undated", 1.0, None, datetime(2025, 1, 5)),
        ("shipment", "late", 1.0, late, datetime(2025, 2, 3, 23, 59, 59)),
        ("shipment", "late", 1.0, late, datetime(2025, 2, 4)),
        ("shipment", "late", 0.0, late, datetime(2025, 2, 2)),
    ]
    assert _breaches(spark, rows) == {2: (2, 1, 1.0)}


def test_a_busy_product_is_looked_up_by_day(spark, tables_small):
    """No join pairs lots with shipments, and no window holds all rows of a product."""
    history = lots.lot_history(movements.current_rows(spark, tables_small))
    plan = lots.fefo_violations(history)._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and not re.search(r"Window \[.*\], \[productid#\d+\]", plan)


def test_lot_history_sorts_its_rows_once(spark):
    """A task holds its rows for each sort, so a second one would double its memory."""
    rows = [("p", "receipt", "a", 5.0, None, datetime(2025, 1, 1)), ("p", "shipment", "a", 2.0, date(2025, 6, 1), datetime(2025, 1, 2))]
    history = lots.lot_history(spark.createDataFrame(rows, SCHEMA))
    assert history._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert sorted((r.expires_on, r.stock) for r in history.collect()) == [(date(2025, 6, 1), 3.0), (date(2025, 6, 1), 5.0)]
