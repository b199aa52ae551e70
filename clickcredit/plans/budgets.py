"""Spend against plans, against its results by month and by visitor, and the part of it lost to bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions.rules import day, is_paid, month_start, safe_ratio
from clickcredit.operators.spend import UTM, campaign_spend, union_ads
from clickcredit.plans.campaign import campaign_funnel
from clickcredit.plans.conversions import purchased_leads
from clickcredit.plans.hygiene import BOT_MAX_DAILY_VISITS, build_bot_visitor_flags
from clickcredit.sources.tables import load_tables


def build_budget_control(vk_ads: DataFrame, ya_ads: DataFrame, spend_plan: DataFrame) -> DataFrame:
    """Planned and actual spend per month and campaign tags, whichever of the two exists.

    Plan and spend are stacked and added up in one aggregation, which matches NULL tags with each
    other and keeps campaigns that only one side knows.  ``planned_to_date`` ends with the latest
    day of any spend, so months ahead of it show their plan and no deviation.
    """
    ads = union_ads(vk_ads, ya_ads)
    planned = spend_plan.dropDuplicates(["budget_id", "plan_date"]).withColumn("last_day", ads.select(F.max(day("campaign_date"))).scalar())
    due = F.when(day("plan_date") <= F.col("last_day"), F.col("planned_spend"))
    stacked = planned.select(month_start("plan_date").alias("month"), *UTM, F.col("planned_spend").alias("planned"), due.alias("due")).unionByName(
        ads.select(month_start("campaign_date").alias("month"), *UTM, F.col("daily_spent").alias("spent")), allowMissingColumns=True
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return stacked.groupBy("month", *UTM).agg(
        total("planned").alias("planned"), total("due").alias("planned_to_date"), total("spent").alias("spent"), (total("spent") - total("due")).alias("deviation")
    )


def budget_control_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against actual ad spend per month and campaign, to catch overspending and unplanned campaigns."""
    t = load_tables(spark, folder, "vk_ads", "ya_ads", "spend_plan")
    return build_budget_control(t.vk_ads, t.ya_ads, t.spend_plan)


def build_unit_costs_by_month(funnel: DataFrame) -> DataFrame:
    """Cost per visitor, lead and paying lead of each campaign and month; NULL where there is none."""
    totals = funnel.groupBy(month_start(F.to_date("visit_day", "dd-MM-yyyy")).alias("month"), *UTM).agg(*(F.sum(c).alias(c) for c in ("spent", "visitors", "leads", "pu_count")))
    return totals.select(
        "month", *UTM, "spent", safe_ratio("spent", "visitors").alias("cpu"), safe_ratio("spent", "leads").alias("cpl"), safe_ratio("spent", "pu_count").alias("cppu")
    )


def unit_costs_by_campaign_month(spark: SparkSession, folder: str) -> DataFrame:
    """Unit costs of the spending funnel per campaign and month."""
    return build_unit_costs_by_month(campaign_funnel(spark, folder))


def clicks_by_visitor(sessions: DataFrame) -> DataFrame:
    """Paid clicks per day, campaign tags and visitor; a click fired twice counts once."""
    return sessions.where(is_paid("medium") & F.col("visit_date").isNotNull()).distinct().groupBy(
        day("visit_date").alias("day"), F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"), "visitor_id"
    ).count()


def build_click_fraud_cost(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, max_daily: int = BOT_MAX_DAILY_VISITS) -> DataFrame:
    """Days and campaigns with paid clicks of bot visitors, and the share of their spend that those clicks took.

    A click fired twice counts once.  Clicks are counted per visitor before bots are looked up, so
    the bots' own clicks are never joined one by one.
    """
    bots = build_bot_visitor_flags(sessions, max_daily).select("visitor_id", F.lit(True).alias("bot"))
    counted = clicks_by_visitor(sessions).join(bots, "visitor_id", "left").groupBy("day", *UTM).agg(
        F.sum("count").alias("clicks"), F.sum(F.when(F.col("bot"), F.col("count"))).alias("bot_clicks")
    )
    spend = campaign_spend(union_ads(vk_ads, ya_ads)).where("spent > 0").withColumnRenamed("campaign_day", "day")
    return spend.join(counted.where("bot_clicks > 0"), ["day", *UTM]).select(
        "day", *UTM, "spent", "clicks", "bot_clicks", (F.col("spent") * F.col("bot_clicks") / F.col("clicks")).alias("lost_spend")
    )


def click_fraud_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Ad spend lost to clicks of bot visitors, as evidence for refund claims."""
    t = load_tables(spark, folder, "sessions", "vk_ads", "ya_ads")
    return build_click_fraud_cost(t.sessions, t.vk_ads, t.ya_ads)


def build_visitor_profitability(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """What each visitor with an ad click cost and paid.

    A day's spend on a campaign is shared equally among that day's clicks with the same tags; spend
    without a click falls to nobody, and a click without spend is free.  Clicks are counted per visitor
    first, so a bot's clicks meet the price of a click as one row a day and campaign.
    """
    clicks = clicks_by_visitor(sessions)
    spend = campaign_spend(union_ads(vk_ads, ya_ads)).withColumnRenamed("campaign_day", "day")
    prices = clicks.groupBy("day", *UTM).agg(F.sum("count").alias("clicks")).join(spend, ["day", *UTM])
    priced = clicks.join(prices.select("day", *UTM, (F.col("spent") / F.col("clicks")).alias("price")), ["day", *UTM], "left")
    costs = priced.groupBy("visitor_id").agg(
        F.sum("count").alias("clicks"), F.coalesce(F.sum(F.col("count") * F.col("price")), F.lit(0.0)).alias("ad_cost")
    )
    bought = purchased_leads(leads).groupBy("visitor_id").agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))
    revenue = F.coalesce("revenue", F.lit(0))
    return costs.join(bought, "visitor_id", "left").select(
        "visitor_id", "clicks", "ad_cost", F.coalesce("purchases", F.lit(0)).alias("purchases"), revenue.alias("revenue"), (revenue - F.col("ad_cost")).alias("profit")
    )


def visitor_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Ad cost against revenue per visitor, to find customers and traffic that cost more than they bring."""
    t = load_tables(spark, folder)
    return build_visitor_profitability(t.sessions, t.leads, t.vk_ads, t.ya_ads)
