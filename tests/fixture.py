"""Small hand-made marketing tables for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from clickcredit.sources.schemas import ADS, LEADS, SESSIONS

WON_REASON = "Успешная продажа"  # "successful sale", as the CRM writes it
LEGACY_REASON = "Успешно реализовано"


def ts(day: int, hour: int = 0, minute: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute)


def sessions_df(spark, rows):
    """Rows of (visitor_id, visit_date, source, medium, campaign[, landing_page, content])."""
    full = [
        (r[0], r[1], r[5] if len(r) > 5 else "https://school.test/", r[2], r[3], r[4], r[6] if len(r) > 6 else None)
        for r in rows
    ]
    return spark.createDataFrame(full, SESSIONS)


def leads_df(spark, rows):
    """Rows of (visitor_id, lead_id, amount, created_at, closing_reason, status_id[, learning_format])."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6] if len(r) > 6 else None) for r in rows]
    return spark.createDataFrame(full, LEADS)


def ads_df(spark, rows):
    """Rows of (campaign_date, utm_source, utm_medium, utm_campaign, daily_spent[, ad_id, utm_content])."""
    full = [
        (r[5] if len(r) > 5 else 1, 10, "AD | campaign | place", r[1], r[2], r[3], r[6] if len(r) > 6 else None, r[0], r[4])
        for r in rows
    ]
    return spark.createDataFrame(full, ADS)


def worked_example(spark):
    """The four tables of a small worked example covering the reports' edge cases."""
    sessions = sessions_df(spark, [
        ("v1", ts(1, 10), "yandex", "cpc", "a"),
        ("v1", ts(2, 9), "google", "organic", None),      # later, but unpaid
        ("v2", ts(1, 11), "vk", "cpc", "b"),
        ("v2", ts(3, 12), "vk", "cpc", "b"),              # three hours after lead l3
        ("v3", ts(1, 23, 59), "google", "organic", None),
        ("v4", ts(2, 8), "telegram", "tg", None),         # paid, with a NULL campaign
        ("v5", ts(3, 7), "google", "organic", None),
        ("v5", ts(3, 8), "google", "organic", None),      # same visitor, same day
        ("v6", ts(1, 9), "yandex", "CPC", "a"),           # wrong case, so unpaid
    ])
    leads = leads_df(spark, [
        ("v1", "l1", 1000, ts(1, 10), WON_REASON, 142),    # same instant as the click
        ("v1", "l2", 500, ts(3, 10), LEGACY_REASON, 143),  # a purchase by reason alone
        ("v2", "l3", 300, ts(3, 9), None, 143),            # paying, but not a purchase
        ("v3", "l4", 0, ts(2, 0, 1), None, 143),           # two minutes, one calendar day
        ("v4", "l5", 700, ts(2, 9), WON_REASON, 142),
        ("v9", "l6", 900, ts(2, 10), WON_REASON, 142),     # visitor with no visit
    ])
    vk_ads = ads_df(spark, [
        (ts(1), "vk", "cpc", "b", 0),
        (ts(3), "vk", "cpc", "b", 40),
        (ts(4), "vk", "cpc", "b", 25),                     # spend with no traffic
    ])
    ya_ads = ads_df(spark, [
        (ts(1), "yandex", "cpc", "a", 50),
        (ts(1), "yandex", "cpc", "a", 50),                 # an exact duplicate, which counts
        (ts(3), "yandex", "cpc", None, 10),
    ])
    return sessions, leads, vk_ads, ya_ads
