"""Advertising spend over time: platform shares, pacing, anomalies and response.

Series windows partition by campaign and order by day, so each window holds
at most one row per calendar day of one campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions.rules import day, is_paid, month_start, pearson, safe_ratio
from clickcredit.operators.spend import campaign_spend as spend_by_key
from clickcredit.operators.spend import pivot_spend, tag_platforms, union_ads
from clickcredit.plans.organic import build_daily_organic_visitors
from clickcredit.sources.tables import load_tables

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def _feeds(spark, folder, *extra):
    return load_tables(spark, folder, "vk_ads", "ya_ads", *extra)


def _day_number(c) -> F.Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def build_platform_spend_share(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend per day of each feed and the vk feed's share of their sum."""
    tagged = tag_platforms(vk_ads, ya_ads)
    daily = tagged.groupBy(F.col("campaign_day").alias("cam_date")).agg(
        F.sum(F.when(F.col("platform") == "vk", F.col("daily_spent")).otherwise(0)).alias("vk_spent"),
        F.sum(F.when(F.col("platform") == "ya", F.col("daily_spent")).otherwise(0)).alias("ya_spent"),
    )
    return daily.withColumn("vk_share", safe_ratio("vk_spent", F.col("vk_spent") + F.col("ya_spent")))


def platform_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _feeds(spark, folder)
    return build_platform_spend_share(t.vk_ads, t.ya_ads)


def daily_source_campaign_spend(ads: DataFrame) -> DataFrame:
    return ads.groupBy(day("campaign_date").alias("day"), "utm_source", "utm_campaign").agg(
        F.sum("daily_spent").alias("spent")
    )


def build_spend_pacing(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Month-to-date spend per source and campaign each day, and its share of the month."""
    daily = daily_source_campaign_spend(union_ads(vk_ads, ya_ads)).withColumn("_month", month_start("day"))
    month = Window.partitionBy("utm_source", "utm_campaign", "_month")
    to_date = month.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        "utm_source",
        "utm_campaign",
        "spent",
        F.sum("spent").over(to_date).alias("month_to_date"),
        F.sum("spent").over(month).alias("month_total"),
    ).withColumn("pace", safe_ratio("month_to_date", "month_total"))


def spend_pacing(spark: SparkSession, folder: str) -> DataFrame:
    t = _feeds(spark, folder)
    return build_spend_pacing(t.vk_ads, t.ya_ads)


def flag_anomalies(daily: DataFrame, days: int = 7, sigmas: int = 3) -> DataFrame:
    """Rows of ``daily`` (day, utm_source, utm_campaign, spent) beyond ``sigmas`` deviations.

    Mean and population deviation cover the ``days`` calendar days before,
    a day without rows counting 0.  The test is done on exact integer sums:
    |n*x - S| > k*sqrt(n*Q - S^2), squared on both sides.  Each window holds
    one key's days, one row per day, so even the largest campaign is small.
    """
    daily = daily.withColumn("_n", _day_number(F.col("day")))
    week = Window.partitionBy("utm_source", "utm_campaign").orderBy("_n").rangeBetween(-days, -1)
    exact = "decimal(38,0)"
    s = F.coalesce(F.sum("spent").over(week), F.lit(0)).cast(exact)
    q = F.coalesce(F.sum(F.col("spent").cast("decimal(19,0)") * F.col("spent").cast("decimal(19,0)")).over(week), F.lit(0)).cast(exact)
    stats = daily.select("day", "utm_source", "utm_campaign", "spent", s.alias("_s"), q.alias("_q"))
    spread = F.lit(days) * F.col("_q") - F.col("_s") * F.col("_s")
    gap = F.lit(days) * F.col("spent").cast(exact) - F.col("_s")
    return stats.where((spread > 0) & (gap * gap > F.lit(sigmas * sigmas) * spread)).select(
        "day",
        "utm_source",
        "utm_campaign",
        "spent",
        (F.col("_s").cast("double") / days).alias("mean_7d"),
        (F.sqrt(spread.cast("double")) / days).alias("std_7d"),
    )


def build_spend_anomalies(vk_ads: DataFrame, ya_ads: DataFrame, days: int = 7, sigmas: int = 3) -> DataFrame:
    """Campaign days whose spend departs from the previous week's by more than 3 sigma."""
    return flag_anomalies(daily_source_campaign_spend(union_ads(vk_ads, ya_ads)), days, sigmas)


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    t = _feeds(spark, folder)
    return build_spend_anomalies(t.vk_ads, t.ya_ads)


def _complete(cols) -> F.Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def build_spend_without_traffic(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Fully tagged spend keys with non-zero spend and no visit carrying the same tags that day."""
    spend = spend_by_key(union_ads(vk_ads, ya_ads)).where(
        _complete(["campaign_day", *UTM]) & (F.col("spent") != 0)
    )
    visited = sessions.select(
        day("visit_date").alias("campaign_day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).distinct()
    return spend.join(visited, ["campaign_day", *UTM], "left_anti")


def spend_without_traffic(spark: SparkSession, folder: str) -> DataFrame:
    t = _feeds(spark, folder, "sessions")
    return build_spend_without_traffic(t.sessions, t.vk_ads, t.ya_ads)


def build_creative_performance(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Paid visits, visitors and spend per fully tagged creative, with cost per visit."""
    tag = ["utm_source", "utm_medium", "utm_campaign", "utm_content"]
    visits = (
        sessions.where(is_paid("medium"))
        .select(
            "visitor_id",
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
            F.col("content").alias("utm_content"),
        )
        .where(_complete(tag))
        .groupBy(*tag)
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"))
    )
    spend = union_ads(vk_ads, ya_ads).where(_complete(tag)).groupBy(*tag).agg(
        F.sum("daily_spent").alias("spent")
    )
    joined = visits.join(spend, tag, "full")
    return joined.select(
        *tag,
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce("spent", F.lit(0)).cast("bigint").alias("spent"),
        safe_ratio(F.coalesce("spent", F.lit(0)), F.coalesce("visits", F.lit(0))).alias("cost_per_visit"),
    )


def creative_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = _feeds(spark, folder, "sessions")
    return build_creative_performance(t.sessions, t.vk_ads, t.ya_ads)


def build_spend_response_fit(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, min_days: int = 3) -> DataFrame:
    """Least-squares line of daily visits with the campaign's tags on daily spend.

    Days are the campaign's spend days; visits are counted only for those
    days and tags, after cutting the sessions to the spend keys.
    """
    spend = spend_by_key(union_ads(vk_ads, ya_ads)).where(_complete(["campaign_day", *UTM]))
    keys = spend.select("campaign_day", *UTM)
    visits = (
        sessions.select(
            day("visit_date").alias("campaign_day"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        )
        .join(keys, ["campaign_day", *UTM], "left_semi")
        .groupBy("campaign_day", *UTM)
        .agg(F.count(F.lit(1)).alias("y"))
    )
    points = spend.join(visits, ["campaign_day", *UTM], "left").select(
        *UTM, F.col("spent").cast("double").alias("x"), F.coalesce("y", F.lit(0)).cast("double").alias("y")
    )
    fit = points.groupBy(*UTM).agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_sxx("y", "x").alias("_sxx"),
        F.regr_syy("y", "x").alias("_syy"),
        F.regr_sxy("y", "x").alias("_sxy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    usable = (F.col("days") >= min_days) & (F.col("_sxx") > 0)
    slope = F.when(usable, F.col("_sxy") / F.col("_sxx"))
    return fit.select(
        *UTM,
        "days",
        slope.alias("slope"),
        F.when(usable, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(usable & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).alias("r2"),
    )


def spend_response_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign, a straight-line fit of daily paid visits on daily spend."""
    t = _feeds(spark, folder, "sessions")
    return build_spend_response_fit(t.sessions, t.vk_ads, t.ya_ads)


def build_organic_lag_correlation(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlation of daily organic visitors with total spend 0..max_lag calendar days before."""
    organic = build_daily_organic_visitors(sessions).where(F.col("cam_date").isNotNull())
    spend = pivot_spend(union_ads(vk_ads, ya_ads)).select(
        F.col("cam_date").alias("spend_date"), "total_spent"
    )
    shifted = organic.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    pairs = shifted.join(spend, F.date_sub("cam_date", F.col("lag")) == F.col("spend_date"), "inner")
    stats = pairs.groupBy("lag").agg(
        F.count(F.lit(1)).alias("pairs"), pearson("organic_sessions", "total_spent").alias("corr")
    )
    lags = sessions.sparkSession.range(0, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    return lags.join(stats, "lag", "left").select(
        "lag",
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(F.col("pairs") >= 2, F.col("corr")).alias("corr"),
    )


def organic_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily organic visitors with total spend zero to seven days earlier."""
    t = _feeds(spark, folder, "sessions")
    return build_organic_lag_correlation(t.sessions, t.vk_ads, t.ya_ads)
