"""CRM lead reports: how deals close, what formats sell, who comes back.

Repeated exports of a lead are collapsed first, so every lead_id counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions.rules import (
    LOST_STATUS,
    PURCHASE_REASON,
    WON_STATUS,
    day,
    is_open,
    is_paid,
    is_purchase,
    safe_ratio,
    week_start,
)
from clickcredit.operators.spend import union_ads
from clickcredit.sources.tables import load_tables, read_leads


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per non-NULL lead_id (copies of a lead are equal in every column)."""
    others = [c for c in leads.columns if c != "lead_id"]
    return (
        leads.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(*[F.max(c).alias(c) for c in others])
    )


def _purchase_amount() -> F.Column:
    return F.when(is_purchase(), F.coalesce(F.col("amount"), F.lit(0))).otherwise(0)


def build_lead_status_by_week(leads: DataFrame) -> DataFrame:
    """Won, lost and open leads per creation week (Monday), with won amounts."""
    status = F.col("status_id")
    return distinct_leads(leads).groupBy(week_start("created_at").alias("week")).agg(
        F.count(F.when(status == WON_STATUS, F.lit(1))).alias("won"),
        F.count(F.when(status == LOST_STATUS, F.lit(1))).alias("lost"),
        F.count(F.when(is_open(), F.lit(1))).alias("open"),
        F.count(F.when((status == LOST_STATUS) & (F.col("closing_reason") == PURCHASE_REASON), F.lit(1))).alias(
            "realized_lost"
        ),
        F.coalesce(F.sum(F.when(status == WON_STATUS, F.coalesce("amount", F.lit(0)))), F.lit(0)).alias("amount_won"),
    )


def lead_status_by_week(spark: SparkSession, folder: str) -> DataFrame:
    return build_lead_status_by_week(read_leads(spark, folder))


def build_lead_velocity(leads: DataFrame, window_days: int = 7) -> DataFrame:
    """Leads and purchases per day over the whole lead calendar, with a 7-day moving mean.

    The calendar runs from the first to the last lead day, gap days at 0; the
    mean divides by 7 even near the start, where earlier days count as 0.
    """
    daily = distinct_leads(leads).where(F.col("created_at").isNotNull()).groupBy(
        day("created_at").alias("lead_day")
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(is_purchase(), F.lit(1))).alias("purchases"),
    )
    calendar = daily.agg(F.min("lead_day").alias("_lo"), F.max("lead_day").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("lead_day")
    )
    filled = calendar.join(daily, "lead_day", "left").select(
        "lead_day",
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )
    last_week = Window.orderBy("lead_day").rowsBetween(-(window_days - 1), Window.currentRow)
    return filled.withColumn("leads_7d_avg", F.sum("leads").over(last_week) / window_days)


def lead_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return build_lead_velocity(read_leads(spark, folder))


def build_revenue_by_learning_format(leads: DataFrame) -> DataFrame:
    """Leads, purchases, revenue, average deal and open leads per product format."""
    return distinct_leads(leads).groupBy("learning_format").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(is_purchase(), F.lit(1))).alias("purchases"),
        F.sum(_purchase_amount()).alias("revenue"),
        F.count(F.when(is_open(), F.lit(1))).alias("open_leads"),
    ).select(
        "learning_format",
        "leads",
        "purchases",
        "revenue",
        safe_ratio("revenue", "purchases").alias("avg_check"),
        "open_leads",
    )


def revenue_by_learning_format(spark: SparkSession, folder: str) -> DataFrame:
    return build_revenue_by_learning_format(read_leads(spark, folder))


def build_repeat_lead_visitors(leads: DataFrame) -> DataFrame:
    """Visitors with at least two distinct leads, with their outcomes."""
    return (
        distinct_leads(leads)
        .where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count(F.when(is_purchase(), F.lit(1))).alias("purchases"),
            F.sum(_purchase_amount()).alias("revenue"),
            F.min("created_at").alias("first_lead_at"),
            F.max("created_at").alias("last_lead_at"),
        )
        .where(F.col("leads") >= 2)
    )


def repeat_lead_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return build_repeat_lead_visitors(read_leads(spark, folder))


def build_daily_kpi_summary(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Site-wide daily traffic, leads, purchases, revenue and spend on one calendar.

    Each source is aggregated by day on its own; the three results are stacked
    and summed instead of outer-joined.
    """
    zero = F.lit(0).cast("bigint")
    traffic = sessions.where(F.col("visit_date").isNotNull()).groupBy(day("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
    ).select("day", "visits", "visitors", "paid_visits",
             zero.alias("leads"), zero.alias("purchases"), zero.alias("revenue"), zero.alias("spend"))
    crm = distinct_leads(leads).where(F.col("created_at").isNotNull()).groupBy(day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(is_purchase(), F.lit(1))).alias("purchases"),
        F.sum(_purchase_amount()).alias("revenue"),
    ).select("day", zero.alias("visits"), zero.alias("visitors"), zero.alias("paid_visits"),
             "leads", "purchases", "revenue", zero.alias("spend"))
    spend = union_ads(vk_ads, ya_ads).groupBy(day("campaign_date").alias("day")).agg(
        F.sum("daily_spent").alias("spend")
    ).select("day", zero.alias("visits"), zero.alias("visitors"), zero.alias("paid_visits"),
             zero.alias("leads"), zero.alias("purchases"), zero.alias("revenue"), "spend")
    measures = ["visits", "visitors", "paid_visits", "leads", "purchases", "revenue", "spend"]
    return (
        traffic.unionByName(crm)
        .unionByName(spend)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(*[F.coalesce(F.sum(m), zero).cast("bigint").alias(m) for m in measures])
    )


def daily_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return build_daily_kpi_summary(t.sessions, t.leads, t.vk_ads, t.ya_ads)
