"""Click ids for purchases, significance of correlations and clean visits, on small tables made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from clickcredit.plans import budgets, conversions, hygiene, organic, traffic
from clickcredit.sources.export import UPLOAD_OPTIONS
from clickcredit.sources.tables import load_tables
from tests.fixture import WON_REASON, ads_df, leads_df, sessions_df, ts


@pytest.mark.parametrize("url, found", [
    ("https://a.test/?yclid=1", "1"), ("https://a.test/?x=1&yclid=%D0%B0+b&yclid=2", "%D0%B0+b"), ("https://a.test/?yclid=&yclid=3", "3"),
    ("https://a.test/?ayclid=1&YCLID=2", None), ("https://a.test/yclid=1", None), ("https://a.test/?a=1#&yclid=4", None),
    ("https://a.test/?a=?yclid=5&yclid=6#x", "6"), ("https://a.test/?yclid", None), ("https://a.test/?yclid=" + "я" * 3000, "я" * 3000),
])
def test_query_parameter_is_read_as_written(spark, url, found):
    row = spark.createDataFrame([(url,)], "url string").select(conversions.query_parameter(F.col("url"), "yclid").alias("id")).first()
    assert row.id == found


def test_purchases_of_a_visitor_with_most_clicks_get_the_latest_one(spark):
    rng = random.Random(5)
    visits = [("bot", ts(rng.randint(1, 28), rng.randint(0, 23), rng.randint(0, 59)), f"{rng.randrange(10**6)}") for _ in range(900)]
    visits += [(f"v{i % 40}", ts(rng.randint(1, 28), rng.randint(0, 23)), f"{i}") for i in range(300)] + [("v1", None, "0")]
    bought = [(rng.choice(["bot", "v1", "v2", "v3", "none", None]), f"l{i}", i or None, ts(rng.randint(1, 28), rng.randint(0, 23), rng.randint(0, 59))) for i in range(80)]
    sessions = sessions_df(spark, [(v, at, "ya", "cpc", "a", f"https://a.test/?yclid={i}") for v, at, i in visits + visits[:50]])
    leads = leads_df(spark, [(v, lead, amount, at, WON_REASON, 142) for v, lead, amount, at in bought + bought[:9]] + [("bot", "lost", 1, ts(9), None, 143)])
    expected = {}
    for visitor, lead, amount, at in bought:
        before = [(-(time - ts(1)).total_seconds(), click) for v, time, click in visits if v == visitor and time and time <= at]
        if before:
            expected[lead] = (min(before)[1], at, amount or 0)
    found = conversions.build_offline_conversions(sessions.repartition(5), leads).collect()
    assert len(found) == len(expected) and {r.lead_id: (r.yclid, r.conversion_time, r.revenue) for r in found} == expected


def test_upload_file_holds_the_rows(spark, data_root, scratch_dir):
    rows = conversions.write_offline_conversions(spark, f"{data_root}/sf0.01", f"{scratch_dir}/out")
    again = spark.read.options(**UPLOAD_OPTIONS).schema(rows.schema).csv(f"{scratch_dir}/out/upload")
    assert rows.count() > 0 and sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("t, freedom, p", [
    (12.7062, 1, 0.05), (2.2281, 10, 0.05), (2.75, 30, 0.01), (1.9799, 120, 0.05), (3.3735, 120, 0.001), (1.0, 1, 0.5), (0.6745, 10**6, 0.5), (0, 9, 1),
])
def test_p_values_equal_the_table(t, freedom, p):
    corr = t / math.sqrt(t * t + freedom)
    assert organic.correlation_p_value(corr, freedom + 2) == pytest.approx(p, rel=2e-3)
    assert organic.correlation_p_value(-corr, freedom + 2) == organic.correlation_p_value(corr, freedom + 2)


def test_significance_of_short_constant_and_exact_series(spark):
    def rows(days):
        visits = [(f"v{n}", ts(d + 1), "google", "organic", None) for d in range(days) for n in range(d + 1)]
        vk, ya = ads_df(spark, [(ts(d + 1), "vk", "cpc", "a", 10 * d + 10) for d in range(days)]), ads_df(spark, [(ts(1), "yandex", "cpc", "b", 0)])
        series = organic.build_organic_vs_spend(sessions_df(spark, visits), vk, ya)
        return {r.series: (r.days, r["corr"], r.p_value) for r in organic.build_spend_significance(series, vk.union(ya)).collect()}

    assert rows(5) == {"vk": (5, 1.0, 0.0), "yandex": (5, None, None), "total": (5, 1.0, 0.0)}
    assert rows(2) == {"vk": (2, 1.0, None), "yandex": (2, None, None), "total": (2, 1.0, None)}
    assert rows(0) == {"vk": (0, None, None), "yandex": (0, None, None), "total": (0, None, None)}


def test_significance_agrees_with_the_correlation_report(spark, data_root):
    found = {r.series: r for r in organic.organic_spend_significance(spark, f"{data_root}/sf0.01").collect()}
    report = organic.spend_correlation(spark, f"{data_root}/sf0.01").first()
    assert found["vk"]["corr"] == pytest.approx(report.corr_vk) and found["yandex"]["corr"] == pytest.approx(report.corr_ya)
    assert all(0 <= r.p_value <= 1 for r in found.values())


def test_visits_without_a_time_are_set_aside_unchanged(spark, data_root, scratch_dir):
    visits = hygiene.write_curated_visits(spark, f"{data_root}/odd", f"{scratch_dir}/out")
    sessions = spark.read.parquet(f"{data_root}/odd/sessions.parquet")
    aside = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    undated = sessions.where("visit_date is null")
    assert undated.count() == aside.count() > 0 and aside.exceptAll(undated).isEmpty()
    assert visits.count() == visits.distinct().count()


def test_shared_audiences_are_within_the_stated_error(spark, data_root):
    sessions = spark.read.parquet(f"{data_root}/sf0.01/sessions.parquet")
    found = {tuple(r)[:6]: tuple(r)[6:] for r in traffic.build_campaign_audience_overlap(sessions.union(sessions.limit(500))).collect()}
    audiences = {}
    for r in sessions.where(F.col("medium").isin("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social") & F.col("campaign").isNotNull()).collect():
        audiences.setdefault((r.source, r.medium, r.campaign), set()).add(r.visitor_id)
    pairs = [(a, b) for a in audiences for b in audiences if tuple(x.encode() for x in a) < tuple(x.encode() for x in b)]
    assert len(pairs) == len(found) > 0
    for a, b in pairs:
        one, other = audiences[a], audiences[b]
        for estimate, exact, whole in zip(found[a + b], (len(one), len(other), len(one & other)), (len(one), len(other), len(one | other))):
            assert abs(estimate - exact) <= max(2, 0.03 * whole)


def test_spend_of_days_with_clicks_is_shared_out_whole(spark, data_root):
    t = load_tables(spark, f"{data_root}/odd")
    cost = budgets.build_visitor_profitability(t.sessions, t.leads, t.vk_ads, t.ya_ads).agg(F.sum("ad_cost")).first()[0]
    clicked = t.sessions.where("visit_date is not null and medium in ('cpc', 'cpm', 'cpa', 'youtube', 'cpp', 'tg', 'social')").select(
        F.to_date("visit_date").alias("day"), F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign")
    ).distinct()
    spent = t.vk_ads.union(t.ya_ads).withColumn("day", F.to_date("campaign_date")).join(clicked, clicked.columns).agg(F.sum("daily_spent")).first()[0]
    assert cost == pytest.approx(spent) and spent


def test_newer_clicks_take_credit_over_from_their_month_on(spark):
    sessions = sessions_df(spark, [("v", ts(5), "vk", "cpc", "a"), ("v", ts(9, month=5), "ya", "cpc", "b"), ("v", None, "ok", "cpc", "c")])
    leads = leads_df(spark, [
        ("v", "l1", 10, ts(6), None, 142), ("v", "l1", 10, ts(6), None, 142), ("v", "l2", None, ts(1, month=4), None, 142),
        ("v", "l3", 5, ts(1, month=5), None, 142), ("v", "l4", 7, ts(10, month=5), None, 143), ("x", "l5", 1, ts(1, month=7), None, 142),
    ])
    found = {(r.as_of_month.month, r.click_month.month, r.utm_source): tuple(r)[3:] for r in conversions.build_attribution_restatements(sessions, leads).collect()}
    assert found == {(3, 3, "vk"): (1, 1, 10), (4, 3, "vk"): (2, 2, 10), (5, 5, "ya"): (1, 0, 0), (7, 5, "ya"): (1, 0, 0)}
