"""Queries without a plain SQL statement, checked against brute force, exact counts or held-out data.

Channel attribution is recomputed in plain Python from the collected rows;
sketches are held to their stated error against exact Spark counts; the
sample is checked for whole visitors and its size bound; the learned models
are checked on held-out rows and on series whose answer is known.  All
hand-built rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickcredit.plans import campaign, models, traffic
from clickcredit.operators.conversion import first_touch_per_lead
from clickcredit.sources.tables import load_tables
from tests.fixture import LEGACY_REASON, WON_REASON, ads_df, leads_df, sessions_df, ts

PAID = {"cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social"}


def channel(source, medium):
    return f"{'null' if source is None else source} / {'null' if medium is None else medium}"


def nulls_last(v):
    return (v is None, v if v is not None else "")


def brute_paths(sessions, leads):
    """visitor -> (collapsed channel list, has lead) from collected rows."""
    with_lead = {r.visitor_id for r in leads if r.visitor_id is not None}
    by_visitor = defaultdict(list)
    for r in sessions:
        if r.visitor_id is not None:
            by_visitor[r.visitor_id].append(r)
    out = {}
    for v, rows in by_visitor.items():
        dated = sorted(
            (r for r in rows if r.visit_date is not None),
            key=lambda r: (r.visit_date, nulls_last(r.source), nulls_last(r.medium), nulls_last(r.campaign)),
        )
        chans = [channel(r.source, r.medium) for r in dated]
        collapsed = [c for i, c in enumerate(chans) if i == 0 or c != chans[i - 1]]
        out[v] = (collapsed, v in with_lead)
    return out


def brute_markov(sessions, leads):
    """Removal effects by value iteration over the counted transitions."""
    steps = Counter()
    converters = 0
    for chans, lead in brute_paths(sessions, leads).values():
        states = ["start", *chans, "conv" if lead else "null"]
        converters += lead
        for a, b in zip(states, states[1:]):
            steps[(a, b)] += 1
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    channels = sorted({s for pair in steps for s in pair} - {"start", "conv", "null"})

    def p_conv(removed=None):
        p = defaultdict(float, conv=1.0)
        for _ in range(5000):
            nxt = defaultdict(float, conv=1.0)
            for (a, b), n in steps.items():
                target = "null" if b == removed else b
                nxt[a] += n / leaving[a] * p[target]
            p = nxt
        return p["start"]

    base = p_conv()
    if base == 0:
        return {c: (None, None, None) for c in channels}
    effects = {c: 1 - p_conv(c) / base for c in channels}
    total = sum(effects.values())
    return {c: (e, e / total, e / total * converters) for c, e in effects.items()}


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def odd_path_tables(spark):
    sessions = sessions_df(spark, [
        ("a", ts(1, 9), "vk", "cpc", "x"),
        ("a", ts(1, 9), "google", "organic", None),   # same instant: google sorts first
        ("a", ts(2, 9), "vk", "cpc", "x"),
        ("a", ts(2, 9), "vk", "cpc", "x"),            # an exact repeat
        ("b", ts(1, 8), "yandex", None, "y"),         # NULL medium
        ("b", ts(3, 8), "vk", "cpc", None),
        ("c", None, "vk", "cpc", "x"),                # no time: path of no channel
        ("d", ts(2, 7), "google", "organic", None),
        ("d", ts(2, 8), "google", "organic", None),   # collapsed into one entry
        ("e", ts(4, 7), "yandex", None, "y"),
        (None, ts(1, 1), "vk", "cpc", "x"),           # no visitor: no path
    ])
    leads = leads_df(spark, [
        ("a", "l1", 100, ts(3), WON_REASON, 142),
        ("a", "l1", 100, ts(3), WON_REASON, 142),     # the same lead exported twice
        ("c", "l2", 0, ts(3), None, 143),
        ("d", "l3", 50, ts(3), LEGACY_REASON, 143),
        ("z", "l4", 10, ts(3), None, 142),            # visitor with no visit
    ])
    return sessions, leads


def check_markov(result, expected):
    got = {r.channel: (r.removal_effect, r.share, r.attributed_leads) for r in result.collect()}
    assert sorted(got) == sorted(expected)
    for c, values in expected.items():
        assert all(approx(g, e) for g, e in zip(got[c], values)), (c, got[c], values)


# ------------------------------------------------------------------ Shapley

def brute_shapley(sessions, leads):
    """Shapley values by averaging marginal gains over every order of the channels."""
    used = defaultdict(set)
    for r in sessions:
        if r.visitor_id is not None:
            used[r.visitor_id].add(channel(r.source, r.medium))
    converting = [used[v] for v in {r.visitor_id for r in leads if r.visitor_id is not None} if v in used]
    players = sorted(set().union(*used.values()))

    def value(coalition):
        return sum(1 for s in converting if s <= coalition)

    totals = defaultdict(float)
    orders = list(itertools.permutations(players))
    for order in orders:
        seen = set()
        for p in order:
            before = value(seen)
            seen.add(p)
            totals[p] += value(seen) - before
    return {p: totals[p] / len(orders) for p in players if totals[p] > 0}


# ----------------------------------------------------------------- sketches

def within(v, e, rel=0.05, floor=2):
    return abs(v - e) <= max(rel * e, floor)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_visitors_by_key_stay_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    keys = ["visit_day", "utm_source", "utm_medium", "utm_campaign"]
    approx_rows = traffic.approx_unique_visitors_by_key(spark, folder)
    exact = campaign.unique_visitors_by_key(spark, folder)
    cond = [approx_rows[k].eqNullSafe(exact[k]) for k in keys]
    joined = exact.alias("e").join(approx_rows.alias("a"), cond, "full_outer").select(
        F.col("e.visitors").alias("ev"), F.col("a.visitors").alias("av"),
        F.col("e.visits").alias("en"), F.col("a.visits").alias("an"),
    ).collect()
    assert len(joined) == exact.count() == approx_rows.count()
    for r in joined:
        assert r.en == r.an and within(r.av, r.ev)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_daily_visitors_stay_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sessions = load_tables(spark, folder, "sessions").sessions
    exact = {
        r.visit_day: r
        for r in sessions.where(F.col("visit_date").isNotNull())
        .groupBy(F.to_date("visit_date").alias("visit_day"))
        .agg(F.count_distinct("visitor_id").alias("visitors"),
             F.count_distinct(F.when(F.col("medium").isin(*PAID), F.col("visitor_id"))).alias("paid"))
        .collect()
    }
    got = {r.visit_day: r for r in traffic.approx_daily_visitors(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, r in got.items():
        assert within(r.visitors, exact[d].visitors) and within(r.paid_visitors, exact[d].paid)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_top_pages_hold_their_count_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sessions = load_tables(spark, folder, "sessions").sessions
    n = sessions.count()
    exact = Counter(
        {r.page: r.c for r in sessions.groupBy(F.substring_index("landing_page", "?", 1).alias("page"))
         .agg(F.count(F.lit(1)).alias("c")).collect()}
    )
    got = {r.page: r.visits for r in traffic.approx_top_landing_pages(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    for page, visits in got.items():
        assert abs(visits - exact[page]) <= 0.005 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for page, c in exact.items():
        if c > twentieth + 0.01 * n:
            assert page in got


# ------------------------------------------------------------------- sample

@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_visitor_sample_keeps_whole_visitors_reproducibly(spark, data_root, scale):
    sessions = load_tables(spark, f"{data_root}/{scale}", "sessions").sessions
    sample = traffic.build_sampled_visitor_sessions(sessions, 0.01, seed=5)
    again = traffic.build_sampled_visitor_sessions(sessions.repartition(7, "landing_page"), 0.01, seed=5)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    chosen = sample.select("visitor_id").distinct()
    assert sample.where(F.col("visitor_id").isNull()).count() == 0
    whole = sessions.join(chosen, "visitor_id", "left_semi")
    assert sample.exceptAll(whole.select(*sample.columns)).count() == 0
    assert whole.select(*sample.columns).exceptAll(sample).count() == 0
    n = sessions.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct().count()
    assert abs(chosen.count() - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    leads = load_tables(spark, f"{data_root}/{scale}", "leads").leads
    lead_pick = leads.where(traffic.visitor_sample_filter(F.col("visitor_id"), 0.01, 5)).select("visitor_id").distinct()
    known = leads.join(sessions.select("visitor_id").distinct(), "visitor_id", "left_semi")
    assert known.join(lead_pick, "visitor_id", "left_semi").select("visitor_id").distinct().subtract(chosen).count() == 0


# ------------------------------------------------------------------- models

def test_propensity_model_scores_every_lead_and_beats_chance_on_held_out_leads(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.1", "sessions", "leads")
    scored = models.build_purchase_propensity_model(t.sessions, t.leads)
    labels = models.lead_features(t.sessions, t.leads).select("lead_id", "label", "closed")
    joined = scored.join(labels, "lead_id", "inner").cache()
    distinct = t.leads.where(F.col("lead_id").isNotNull()).select("lead_id").distinct().count()
    assert scored.count() == scored.select("lead_id").distinct().count() == distinct == joined.count()
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert joined.where(F.col("holdout") & ~F.col("closed")).count() == 0
    held = joined.where("holdout")
    closed = joined.where("closed").count()
    assert abs(held.count() - 0.2 * closed) <= 4 * math.sqrt(closed * 0.2 * 0.8) + 1
    counts = {r.label: r["count"] for r in held.groupBy("label").count().collect()}
    assert min(counts.get(0.0, 0), counts.get(1.0, 0)) >= 200
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert auc >= 0.58


def test_propensity_features_ignore_the_outcome_and_later_visits(spark):
    sessions = sessions_df(spark, [
        ("v", ts(1, 9), "vk", "cpc", "x"),
        ("v", ts(2, 9), "google", "organic", None),
        ("v", ts(9, 9), "vk", "cpc", "x"),            # after the lead: must not count
        ("w", None, "vk", "cpc", "x"),
    ])
    won = leads_df(spark, [("v", "l", 900, ts(5), WON_REASON, 142, "online"), ("w", "m", 0, ts(5), None, 143)])
    lost = leads_df(spark, [("v", "l", 0, ts(5), "Закрыто", 143, "online"), ("w", "m", 0, ts(5), None, 143)])
    drop = ["label"]
    a = models.lead_features(sessions, won).drop(*drop).orderBy("lead_id").collect()
    b = models.lead_features(sessions, lost).drop(*drop).orderBy("lead_id").collect()
    assert a == b
    v = a[0]
    assert (v.visits_before, v.paid_before, v.organic_before) == (2.0, 1.0, 1.0)
    assert a[1].visits_before == 0.0


def test_forecast_follows_a_known_linear_series(spark):
    start = dt.datetime(2024, 1, 1, 12)
    rows = []
    for i in range(56):
        day = start + dt.timedelta(days=i)
        for k in range(100 + i):
            rows.append((f"u{i}-{k}", day, "google", "organic", None))
    sessions = sessions_df(spark, rows)
    spend = ads_df(spark, [(start + dt.timedelta(days=i), "vk", "cpc", "x", 10) for i in range(56)])
    out = models.build_organic_traffic_forecast(sessions, spend, spend.limit(0)).orderBy("cam_date").collect()
    assert [r.cam_date for r in out] == [(start + dt.timedelta(days=56 + i)).date() for i in range(14)]
    for i, r in enumerate(out):
        assert abs(r.organic_forecast - (156 + i)) <= 3, (i, r.organic_forecast)
        assert r.planned_spend == pytest.approx(10.0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecast_on_the_tables_covers_the_next_two_weeks(spark, data_root, scale):
    out = models.organic_traffic_forecast(spark, f"{data_root}/{scale}").collect()
    days = sorted(r.cam_date for r in out)
    assert len(days) == 14 and all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert all(r.organic_forecast >= 0 for r in out)
