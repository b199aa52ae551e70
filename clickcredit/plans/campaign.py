"""Campaign reports under last-paid-click attribution and the spending funnel.

Each report comes in two forms: ``build_*`` composes DataFrames already read,
and the plain name takes ``(spark, folder)``, reads the raw tables from
``folder`` with their declared schemas and returns the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions.rules import (
    PAID_MEDIUMS,
    day,
    is_open,
    is_paying,
    is_purchase,
    safe_ratio,
)
from clickcredit.operators.attribution import credit_leads, leads_after_click
from clickcredit.operators.spend import campaign_spend as spend_by_key
from clickcredit.operators.spend import union_ads
from clickcredit.operators.touches import last_paid_touch, last_touch_prefer_paid
from clickcredit.sources.tables import load_tables, read_leads, read_sessions

UTM = ["utm_source", "utm_medium", "utm_campaign"]
KEY = ["visit_date", *UTM]


# ---------------------------------------------------------------- touch points

def visitor_last_paid_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's last paid click, the basis of the campaign reports."""
    return last_paid_touch(read_sessions(spark, folder))


def visitor_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's funnel touch: last paid visit, else last visit, with ``is_paid``."""
    return last_touch_prefer_paid(read_sessions(spark, folder))


# ------------------------------------------------------ last-paid-click reports

def build_attributed_leads(sessions: DataFrame, leads: DataFrame, mediums=PAID_MEDIUMS) -> DataFrame:
    """Every visitor's last paid click beside each lead created at or after it."""
    return leads_after_click(last_paid_touch(sessions, mediums), leads)


def attributed_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The full last-paid-click attribution table, unordered."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_attributed_leads(t.sessions, t.leads)


def top_leads(attributed: DataFrame, limit: int | None = 10) -> DataFrame:
    """Largest deals first, then click time and tags; NULL amounts last."""
    ordered = attributed.orderBy(
        F.desc_nulls_last("amount"),
        *[F.asc_nulls_last(c) for c in
          ("visit_date", "utm_source", "utm_medium", "utm_campaign", "visitor_id", "lead_id",
           "created_at", "closing_reason", "status_id")],
    )
    return ordered.limit(limit) if limit is not None else ordered


def build_paid_click_leads(sessions: DataFrame, leads: DataFrame, limit: int | None = 10) -> DataFrame:
    return top_leads(build_attributed_leads(sessions, leads), limit)


def paid_click_leads(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest deals, each beside the last paid click that preceded it."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_paid_click_leads(t.sessions, t.leads)


def attributed_outcomes(attributed: DataFrame) -> DataFrame:
    """Visitors, leads, purchases and revenue per click day and tags.

    ``visitors_count`` counts attributed rows, so a visitor with two leads
    counts twice.  Revenue sums purchase amounts and is NULL without a
    purchase.  The lead measures are NULL where a grouping column is NULL:
    such a group keeps its visitors but matches no outcome or cost.
    """
    buy = is_purchase()
    grouped = attributed.groupBy(day("visit_date").alias("visit_date"), *UTM).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count(F.when(buy, F.lit(1))).alias("purchases_count"),
        F.sum(F.when(buy, F.col("amount"))).alias("revenue"),
    )
    complete = F.col("visit_date").isNotNull()
    for c in UTM:
        complete = complete & F.col(c).isNotNull()
    return grouped.select(
        *KEY,
        "visitors_count",
        *[F.when(complete, F.col(c)).alias(c) for c in ("leads_count", "purchases_count", "revenue")],
    )


def build_campaign_daily(sessions, leads, vk_ads, ya_ads) -> DataFrame:
    """One row per click day and tags with visitors, cost, leads, purchases, revenue.

    Spend joins on plain equality, so spend on tags without an attributed
    visitor is left out and a group with a NULL part gets NULL cost.
    """
    outcomes = attributed_outcomes(build_attributed_leads(sessions, leads))
    spend = spend_by_key(union_ads(vk_ads, ya_ads)).select(
        F.col("campaign_day").alias("_day"),
        *[F.col(c).alias(f"_{c}") for c in UTM],
        F.col("spent").alias("total_cost"),
    )
    cond = F.col("visit_date") == F.col("_day")
    for c in UTM:
        cond = cond & (F.col(c) == F.col(f"_{c}"))
    return outcomes.join(spend, cond, "left").select(
        "visit_date", "visitors_count", *UTM, "total_cost", "leads_count", "purchases_count", "revenue"
    )


def campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily campaign table under last-paid-click attribution, all groups."""
    t = load_tables(spark, folder)
    return build_campaign_daily(t.sessions, t.leads, t.vk_ads, t.ya_ads)


def top_campaign_days(daily: DataFrame, limit: int | None = 15) -> DataFrame:
    ordered = daily.orderBy(
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("visit_date"),
        F.desc_nulls_last("visitors_count"),
        *[F.asc_nulls_last(c) for c in UTM],
    )
    return ordered.limit(limit) if limit is not None else ordered


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen best day-and-campaign groups by attributed revenue."""
    return top_campaign_days(campaign_daily(spark, folder))


# ------------------------------------------------------------- spend and reach

def campaign_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Ad spend per day and campaign across both platforms."""
    t = load_tables(spark, folder, "vk_ads", "ya_ads")
    return spend_by_key(union_ads(t.vk_ads, t.ya_ads))


def build_unique_visitors_by_key(sessions: DataFrame) -> DataFrame:
    """Exact distinct visitors and visit rows per day and raw UTM."""
    return sessions.groupBy(
        day("visit_date").alias("visit_day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).agg(
        F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.lit(1)).alias("visits"),
    )


def unique_visitors_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return build_unique_visitors_by_key(read_sessions(spark, folder))


# ----------------------------------------------------------------- lead funnel

def build_leads_by_last_touch(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads, paying leads and revenue by lead day and the visitor's funnel touch.

    Every lead of a visitor is credited to the visitor's one funnel touch,
    whatever the times, and dated by its own creation day.
    """
    touches = last_touch_prefer_paid(sessions).drop("visit_date", "is_paid")
    credited = credit_leads(touches, leads, ("lead_id", "created_at", "amount"))
    return credited.groupBy(day("created_at").alias("lead_day"), *UTM).agg(
        F.count("lead_id").alias("leads"),
        F.count(F.when(is_paying(), F.lit(1))).alias("pu_count"),
        F.sum("amount").alias("revenue"),
    )


def leads_by_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, "sessions", "leads")
    return build_leads_by_last_touch(t.sessions, t.leads)


def build_campaign_funnel(sessions, leads, vk_ads, ya_ads) -> DataFrame:
    """Daily funnel of every fully tagged key with non-zero spend.

    Starts from the spend keys, since only keys with non-zero summed spend and
    no NULL part survive; visits are cut to those keys before the distinct
    count, and missing measures become 0.
    """
    spend = (
        spend_by_key(union_ads(vk_ads, ya_ads))
        .where(
            (F.col("spent") != 0)
            & F.col("campaign_day").isNotNull()
            & F.col("utm_source").isNotNull()
            & F.col("utm_medium").isNotNull()
            & F.col("utm_campaign").isNotNull()
        )
        .withColumnRenamed("campaign_day", "day")
    )
    keys = spend.select("day", *UTM)
    visits = sessions.select(
        "visitor_id",
        day("visit_date").alias("day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).join(keys, ["day", *UTM], "left_semi")
    visitors = visits.groupBy("day", *UTM).agg(F.count_distinct("visitor_id").alias("visitors"))
    outcomes = build_leads_by_last_touch(sessions, leads).withColumnRenamed("lead_day", "day")
    joined = spend.join(visitors, ["day", *UTM], "left").join(outcomes, ["day", *UTM], "left")
    return joined.select(
        *UTM,
        F.date_format("day", "dd-MM-yyyy").alias("visit_day"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.col("spent").cast("bigint").alias("spent"),
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("pu_count", F.lit(0)).cast("bigint").alias("pu_count"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
    )


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily funnel of every campaign that spent money."""
    t = load_tables(spark, folder)
    return build_campaign_funnel(t.sessions, t.leads, t.vk_ads, t.ya_ads)


def build_unit_costs(funnel: DataFrame, by=("utm_source",)) -> DataFrame:
    """Cost per visitor, per lead and per paying lead as ratios of sums.

    Summing ``visitors`` counts a person once per day and campaign.  A zero
    denominator gives NULL.
    """
    return funnel.groupBy(*by).agg(
        safe_ratio(F.sum("spent"), F.sum("visitors")).alias("cpu"),
        safe_ratio(F.sum("spent"), F.sum("leads")).alias("cpl"),
        safe_ratio(F.sum("spent"), F.sum("pu_count")).alias("cppu"),
    )


def unit_costs(spark: SparkSession, folder: str) -> DataFrame:
    return build_unit_costs(campaign_funnel(spark, folder))


# ----------------------------------------------------------------- lead flags

def build_lead_outcome_flags(leads: DataFrame) -> DataFrame:
    """Each lead row with its purchase, paying and open flags (never NULL)."""
    return leads.select(
        "lead_id", "visitor_id", "created_at", "amount", "status_id", "closing_reason",
        is_purchase().alias("is_purchase"),
        is_paying().alias("is_paying"),
        is_open().alias("is_open"),
    )


def lead_outcome_flags(spark: SparkSession, folder: str) -> DataFrame:
    return build_lead_outcome_flags(read_leads(spark, folder))

