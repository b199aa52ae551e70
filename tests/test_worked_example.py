"""The reports on a small worked example whose results were derived by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clickcredit.plans import campaign, conversion, organic
from tests.fixture import ads_df, leads_df, sessions_df, ts, worked_example


@pytest.fixture(scope="module")
def tables(spark):
    return worked_example(spark)


def d(day):
    return dt.date(2024, 3, day)


def test_paid_click_leads_order_and_unpaired_click(tables):
    sessions, leads, _, _ = tables
    rows = campaign.build_paid_click_leads(sessions, leads).collect()
    assert [(r.visitor_id, r.lead_id, r.amount) for r in rows] == [
        ("v1", "l1", 1000), ("v4", "l5", 700), ("v1", "l2", 500), ("v2", None, None),
    ]


def test_campaign_performance_nulls_and_duplicate_spend(tables):
    rows = campaign.top_campaign_days(campaign.build_campaign_daily(*tables)).collect()
    assert [tuple(r) for r in rows] == [
        (d(1), 2, "yandex", "cpc", "a", 100, 2, 2, 1500),
        (d(2), 1, "telegram", "tg", None, None, None, None, None),
        (d(3), 1, "vk", "cpc", "b", 40, 0, 0, None),
    ]


def test_campaign_funnel_keeps_only_spending_keys(tables):
    rows = {tuple(r) for r in campaign.build_campaign_funnel(*tables).collect()}
    assert rows == {
        ("yandex", "cpc", "a", "01-03-2024", 1, 100, 1, 1, 1000),
        ("vk", "cpc", "b", "03-03-2024", 1, 40, 1, 1, 300),
        ("vk", "cpc", "b", "04-03-2024", 0, 25, 0, 0, 0),
    }


def test_days_to_convert_is_null_below_ninety_leads(tables):
    sessions, leads, _, _ = tables
    assert [tuple(r) for r in conversion.build_days_to_convert(sessions, leads).collect()] == [(None,)]


def test_organic_vs_spend_lags_follow_the_spend_day_order(tables):
    sessions, _, vk_ads, ya_ads = tables
    rows = [tuple(r) for r in organic.build_organic_vs_spend(sessions, vk_ads, ya_ads).collect()]
    assert rows == [
        (d(1), 1, 0, 100, None, None, None, None),
        (d(2), 1, 0, 0, 40, 10, 0, 100),
        (d(3), 1, 40, 10, 0, 100, None, None),
    ]


def test_cumulative_leads(tables):
    sessions, leads, _, _ = tables
    rows = sorted(tuple(r) for r in conversion.build_cumulative_leads(sessions, leads).collect())
    assert rows == [(0, 2), (1, 3), (2, 5)]


def test_unit_costs(tables):
    rows = {r.utm_source: (r.cpu, r.cpl, r.cppu) for r in campaign.build_unit_costs(campaign.build_campaign_funnel(*tables)).collect()}
    assert rows == {"yandex": (100.0, 100.0, 100.0), "vk": (65.0, 65.0, 65.0)}


def test_spend_correlation_is_null_for_a_constant_series(tables):
    sessions, _, vk_ads, ya_ads = tables
    series = organic.build_organic_vs_spend(sessions, vk_ads, ya_ads)
    assert [tuple(r) for r in organic.build_spend_correlation(series).collect()] == [(None,) * 6]


# ----------------------------------------------------------- further cases

def test_same_instant_paid_visits_go_to_the_smaller_tags(spark):
    sessions = sessions_df(spark, [("v", ts(1, 9), "vk", "cpc", "b"), ("v", ts(1, 9), "vk", "cpc", "a"),
                                   ("v", ts(1, 9), "vk", "cpc", None)])
    from clickcredit.operators.touches import last_paid_touch
    assert [r.utm_campaign for r in last_paid_touch(sessions).collect()] == ["a"]


def test_null_time_paid_visit_wins_and_joins_no_lead(spark):
    sessions = sessions_df(spark, [("v", ts(1, 9), "vk", "cpc", "a"), ("v", None, "vk", "cpc", "b")])
    leads = leads_df(spark, [("v", "l", 10, ts(2), None, 143)])
    rows = campaign.build_attributed_leads(sessions, leads).collect()
    assert [(r.utm_campaign, r.visit_date, r.lead_id) for r in rows] == [("b", None, None)]


def test_null_visitor_click_counts_no_visitor(spark):
    sessions = sessions_df(spark, [(None, ts(1, 9), "vk", "cpc", "a"), (None, ts(1, 10), "vk", "cpc", "a")])
    leads = leads_df(spark, [(None, "l", 10, ts(2), None, 142)])
    vk = ads_df(spark, [(ts(1), "vk", "cpc", "a", 5)])
    rows = campaign.build_campaign_daily(sessions, leads, vk, vk.limit(0)).collect()
    assert [(r.visitors_count, r.leads_count, r.total_cost) for r in rows] == [(0, 0, 5)]


def test_repeated_and_null_lead_ids(spark):
    sessions = sessions_df(spark, [("v", ts(1), "g", "organic", None)])
    leads = leads_df(spark, [("v", "l", 0, ts(2), None, 143), ("v", "l", 0, ts(2), None, 143),
                             ("v", None, 0, ts(3), None, 143), ("v", None, 0, ts(5), None, 143)])
    from clickcredit.operators.conversion import delay_histogram, first_touch_per_lead
    assert first_touch_per_lead(sessions, leads).count() == 1
    with_null = first_touch_per_lead(sessions, leads, keep_null_lead=True)
    assert sorted(((r.lead_id or ""), r.day_dif) for r in with_null.collect()) == [("", 2), ("l", 1)]
    hist = {r.day_dif: (r.rows, r.leads) for r in delay_histogram(with_null).collect()}
    assert hist == {1: (1, 1), 2: (1, 0)}
    assert sorted(tuple(r) for r in conversion.build_cumulative_leads(sessions, leads).collect()) == [(1, 1), (2, 1)]


def test_negative_amount_is_paying_and_cancelled_spend_drops_the_key(spark):
    sessions = sessions_df(spark, [("v", ts(1), "vk", "cpc", "a"), ("w", ts(1), "vk", "cpc", "z")])
    leads = leads_df(spark, [("v", "l", -50, ts(1, 5), None, 143)])
    vk = ads_df(spark, [(ts(1), "vk", "cpc", "a", 7), (ts(1), "vk", "cpc", "z", 10), (ts(1), "vk", "cpc", "z", -10)])
    rows = [tuple(r) for r in campaign.build_campaign_funnel(sessions, leads, vk, vk.limit(0)).collect()]
    assert rows == [("vk", "cpc", "a", "01-03-2024", 1, 7, 1, 1, -50)]


@pytest.mark.parametrize("n, expected", [(89, None), (90, 90.0), (200, 180.0)])
def test_days_to_convert_bucket_ninety(spark, n, expected):
    sessions = sessions_df(spark, [(f"v{i}", ts(1), "g", "organic", None) for i in range(n)])
    leads = leads_df(spark, [
        (f"v{i}", f"l{i}", 0, dt.datetime(2024, 3, 1) + dt.timedelta(days=i + 1), None, 143) for i in range(n)
    ])
    assert conversion.build_days_to_convert(sessions, leads).collect()[0].days == expected


def test_unit_costs_without_leads_are_null(spark):
    funnel = spark.createDataFrame(
        [("vk", "cpc", "a", "01-03-2024", 4, 20, 0, 0, 0)],
        "utm_source string, utm_medium string, utm_campaign string, visit_day string, visitors bigint, "
        "spent bigint, leads bigint, pu_count bigint, revenue bigint",
    )
    assert [tuple(r) for r in campaign.build_unit_costs(funnel).collect()] == [("vk", 5.0, None, None)]


def test_empty_inputs(spark):
    sessions, leads = sessions_df(spark, []), leads_df(spark, [])
    ads = ads_df(spark, [])
    assert [tuple(r) for r in conversion.build_days_to_convert(sessions, leads).collect()] == [(None,)]
    series = organic.build_organic_vs_spend(sessions, ads, ads)
    assert [tuple(r) for r in organic.build_spend_correlation(series).collect()] == [(None,) * 6]
    assert campaign.build_campaign_daily(sessions, leads, ads, ads).count() == 0
    assert campaign.build_campaign_funnel(sessions, leads, ads, ads).count() == 0
    assert conversion.build_cumulative_leads(sessions, leads).count() == 0
