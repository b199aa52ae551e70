"""Declared schemas of the raw marketing tables.

Every column is nullable: the raw exports carry nulls in places the business
rules say they should not, and the reports must keep those rows visible.
Timestamps are wall-clock school time with no zone (``TIMESTAMP_NTZ``), so the
session time zone can never move a visit or a lead to another day.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("landing_page", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("learning_format", T.StringType()),
    ]
)

# vk_ads and ya_ads share one shape: one row per ad and day.
ADS = T.StructType(
    [
        T.StructField("ad_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("campaign_date", T.TimestampNTZType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

# One row per budget line and planned day.
SPEND_PLAN = T.StructType(
    [
        T.StructField("budget_id", T.LongType()),
        T.StructField("plan_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("planned_spend", T.LongType()),
    ]
)

# One row each time the CRM closed a lead; a reopened lead has several.
LEAD_CLOSINGS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("closed_at", T.TimestampNTZType()),
    ]
)

TABLE_SCHEMAS = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "vk_ads": ADS,
    "ya_ads": ADS,
}

#: Tables that only some reports need; the load checks cover the four above.
EXTRA_SCHEMAS = {"spend_plan": SPEND_PLAN, "lead_closings": LEAD_CLOSINGS}
