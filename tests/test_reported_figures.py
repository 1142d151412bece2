"""Reported shipment figures against computing every month close by itself."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pytest

from stockcast.operators import reported_figures as rf
from stockcast.plans import movements


def _next(d: date) -> date:
    return date(d.year + d.month // 12, d.month % 12 + 1, 1)


def _closes(rows) -> list[date]:
    """All closes from the first month on until every row is loaded and every month closed."""
    month = min(r.event_time.date() for r in rows).replace(day=1)
    end, out = max(max(r.loaded_at, r.event_time) for r in rows), []
    while not out or datetime(*out[-1].timetuple()[:3]) < end or out[-1] < _next(end.date()):
        month = _next(month)
        out.append(month.replace(day=4))
    return out


def _figures(rows, close: date) -> dict:
    latest = {}
    for r in rows:
        if r.loaded_at <= datetime(close.year, close.month, close.day) and (r.movement_id not in latest or latest[r.movement_id].revision < r.revision):
            latest[r.movement_id] = r
    out = defaultdict(lambda: [0.0, 0.0, 0.0])
    for r in latest.values():
        month, kind = r.event_time.date().replace(day=1), r.movement_type.strip().lower()
        if kind in ("shipment", "return") and _next(month).replace(day=4) <= close:
            sums, paid = out[r.productid.strip().lower() or None, month], r.quantity * (r.unit_price or 0)
            sums[kind == "return"] += r.quantity
            sums[2] += paid if kind == "shipment" else -paid
    return {k: (a, b, a - b, c) for k, (a, b, c) in out.items()}


@pytest.mark.parametrize("tables", ["tables_small", "tables_odd"])
def test_history_equals_every_close(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = movements.feed_rows(spark, folder).drop("note").collect()
    expected, before = {}, {}
    closes = _closes(rows)
    for close in closes:
        now = _figures(rows, close)
        now |= {k: (0.0, 0.0, 0.0, 0.0) for k in before.keys() - now.keys()}
        for key, figures in now.items():
            if key not in before or max(abs(a - b) for a, b in zip(figures, before[key], strict=True)) >= rf.SAME:
                expected[(*key, close)] = figures
        before = now
    history = movements.shipment_figures_as_reported_job(spark, folder)
    found = history.collect()
    got = {(r.productid, r.month, r.reported_on): tuple(r)[4:] for r in found}
    assert expected and len(found) == len(got) and got.keys() == expected.keys()
    for key, figures in expected.items():
        assert got[key] == pytest.approx(figures, abs=1e-3), key
    later = defaultdict(list)
    for product, month, on in got:
        later[product, month].append(on)
    for r in found:
        assert r.superseded_on == min((d for d in later[r.productid, r.month] if d > r.reported_on), default=None)
    close = closes[len(closes) // 2]
    shown = {(r.productid, r.month): r.shipped_units for r in rf.figures_at(history, close).collect()}
    assert {k: v for k, v in shown.items() if v} == pytest.approx({k: v[0] for k, v in _figures(rows, close).items() if v[0]})
