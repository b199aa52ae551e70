"""Credit over a visitor with most visits and leads agrees with sharing each lead out one by one."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from clickcredit.operators.multitouch import linear_credit, position_credit, time_decay_credit, touch_lead_events
from clickcredit.sources.schemas import LEADS, SESSIONS

START = datetime(2025, 1, 1)


def _tables(spark):
    visits = [("hot", START + timedelta(hours=i // 2), "/", "vk", "cpc", f"c{i % 5}", None) for i in range(400)]
    visits += [(f"v{i % 60}", START + timedelta(hours=i), "/", "vk", "cpm", None, None) for i in range(180)]
    leads = [("hot", START + timedelta(hours=3 * i), f"h{i}") for i in range(70)] + [(f"v{i}", START + timedelta(hours=90), f"l{i}") for i in range(9)]
    rows = [{"visitor_id": v, "created_at": at, "lead_id": lead, "status_id": 142, "amount": 10} for v, at, lead in leads]
    rows = [tuple(row.get(f.name) for f in LEADS.fields) for row in rows]
    return visits, leads, spark.createDataFrame(visits, SESSIONS), spark.createDataFrame(rows, LEADS)


def _check(credit, shares, spark):
    """``shares`` gives the credit of each of a lead's touches (time, campaign), in order, for a lead at a time."""
    visits, leads, sessions, lead_rows = _tables(spark)
    expected = defaultdict(float)
    for visitor, at, _ in leads:
        touches = sorted((v[1], v[5] or "~") for v in set(visits) if v[0] == visitor and v[1] <= at)
        for (_, campaign), share in zip(touches, shares(touches, at) if touches else []):
            expected[campaign] += share
    found = {r.utm_campaign or "~": r for r in credit(sessions, lead_rows).collect()}
    assert {c: r.credited_leads for c, r in found.items()} == pytest.approx(dict(expected))
    assert {c: r.credited_revenue for c, r in found.items()} == pytest.approx({c: 10 * e for c, e in expected.items()})


def test_only_visits_of_visitors_with_a_lead_are_kept(spark):
    _, _, sessions, leads = _tables(spark)
    events = touch_lead_events(sessions, leads)
    assert {r.visitor_id for r in events.where("kind = 0").collect()} == {"hot", *(f"v{i}" for i in range(9))}
    assert events.where("visitor_id = 'hot'").select("_slice").distinct().count() > 1


def test_linear_credit(spark):
    _check(linear_credit, lambda touches, at: [1 / len(touches)] * len(touches), spark)


def test_time_decay_credit(spark):
    def shares(touches, at):
        weights = [2 ** (-(at - time).total_seconds() / 86400 / 7) for time, _ in touches]
        return [weight / sum(weights) for weight in weights]

    _check(time_decay_credit, shares, spark)


def test_position_credit(spark):
    def shares(touches, at):
        k = len(touches)
        return [1.0] if k == 1 else [0.5, 0.5] if k == 2 else [0.4, *[0.2 / (k - 2)] * (k - 2), 0.4]

    _check(position_credit, shares, spark)
