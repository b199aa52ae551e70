"""Organic traffic against advertising spend.

The daily series have one row per calendar day, so the windows that order
them have no partition key: their size is bounded by the calendar, not by
the number of visits.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions.rules import ORGANIC_MEDIUM, day, pearson
from clickcredit.operators.spend import pivot_spend, source_spend, union_ads
from clickcredit.sources.tables import load_tables, read_sessions


def build_daily_organic_visitors(sessions: DataFrame) -> DataFrame:
    """Distinct organic visitors per day (medium exactly 'organic'); a NULL day is a row."""
    return (
        sessions.where(F.col("medium") == ORGANIC_MEDIUM)
        .groupBy(day("visit_date").alias("cam_date"))
        .agg(F.count_distinct("visitor_id").alias("organic_sessions"))
    )


def daily_organic_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return build_daily_organic_visitors(read_sessions(spark, folder))


def source_spend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Ad spend per day and source across both platforms."""
    t = load_tables(spark, folder, "vk_ads", "ya_ads")
    return source_spend(union_ads(t.vk_ads, t.ya_ads))


def daily_spend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day with vk, yandex and total spend."""
    t = load_tables(spark, folder, "vk_ads", "ya_ads")
    return pivot_spend(union_ads(t.vk_ads, t.ya_ads))


def build_organic_vs_spend(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                           lags=(1, 2)) -> DataFrame:
    """Daily organic visitors beside same-day and row-lagged vk and yandex spend.

    Lags count rows, not days, in the order of the spend day; organic days
    without any spend record sort last, so their lags may reach back to the end
    of the series.  Lags read the spend before zero-filling.
    """
    organic = build_daily_organic_visitors(sessions)
    spend = pivot_spend(union_ads(vk_ads, ya_ads)).select(
        F.col("cam_date").alias("spend_date"), F.col("vk_spent").alias("vk"), F.col("ya_spent").alias("ya")
    )
    joined = organic.join(spend, F.col("cam_date") == F.col("spend_date"), "left")
    w = Window.orderBy(F.asc_nulls_last("spend_date"), F.asc_nulls_last("cam_date"))
    lagged = joined.select(
        "cam_date",
        "organic_sessions",
        F.coalesce("vk", F.lit(0)).alias("vk_spent"),
        F.coalesce("ya", F.lit(0)).alias("ya_spent"),
        *[
            F.lag(c, k).over(w).alias(f"{c}_lag_{k}")
            for k in lags
            for c in ("vk", "ya")
        ],
    )
    return lagged.orderBy(F.asc_nulls_last("cam_date"))


def organic_vs_spend(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder, "sessions", "vk_ads", "ya_ads")
    return build_organic_vs_spend(t.sessions, t.vk_ads, t.ya_ads)


def build_spend_correlation(series: DataFrame) -> DataFrame:
    """Pearson correlation of organic visitors with each spend series; one row."""
    y = "organic_sessions"
    return series.agg(
        pearson(y, "vk_spent").alias("corr_vk"),
        pearson(y, "ya_spent").alias("corr_ya"),
        pearson(y, "vk_lag_1").alias("corr_vk_lag_1"),
        pearson(y, "ya_lag_1").alias("corr_ya_lag_1"),
        pearson(y, "vk_lag_2").alias("corr_vk_lag_2"),
        pearson(y, "ya_lag_2").alias("corr_ya_lag_2"),
    )


def spend_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily organic visitors with same-day and lagged spend."""
    return build_spend_correlation(organic_vs_spend(spark, folder))


def correlation_p_value(corr: float, n: int) -> float:
    """Chance that n pairs without any relation correlate at least as strongly, by Student's t with n - 2 degrees of freedom.

    This is the regularized incomplete beta function at 1 - corr^2 with parameters (n - 2) / 2 and
    1/2, summed as a continued fraction on the side where it converges fast.
    """

    def beta(x: float, a: float, b: float) -> float:
        if x in (0.0, 1.0):
            return x
        if x > (a + 1) / (a + b + 2):
            return 1 - beta(1 - x, b, a)
        front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
        rest = 1.0
        for m in range(400, 0, -1):
            even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
            odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
            rest = 1 + odd / (1 + even / rest)
        return front / rest

    return min(1.0, max(0.0, beta((1 - corr) * (1 + corr), (n - 2) / 2, 0.5)))


def build_spend_significance(series: DataFrame, ads: DataFrame) -> DataFrame:
    """Correlation of organic visitors with vk, yandex and total spend, and how likely chance alone gives it; three rows.

    ``series`` has a row per day (:func:`build_organic_vs_spend`).  The correlation is NULL with fewer
    than two days or a constant side; its p-value needs three days.
    """
    total = ads.groupBy(day("campaign_date").alias("cam_date")).agg(F.sum("daily_spent").alias("total_spent"))
    days = series.join(total, "cam_date", "left").withColumn("total_spent", F.coalesce("total_spent", F.lit(0)))
    spends = {"vk": "vk_spent", "yandex": "ya_spent", "total": "total_spent"}
    found = days.agg(F.count("*").alias("days"), *(pearson("organic_sessions", spent).alias(name) for name, spent in spends.items()))

    @F.pandas_udf("double")
    def p_value(corr: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(r) or k < 3 else correlation_p_value(r, k) for r, k in zip(corr, n)], dtype="float64")

    rows = found.select("days", F.inline(F.array(*(F.struct(F.lit(name).alias("series"), F.col(name).alias("corr")) for name in spends))))
    return rows.select("series", "days", "corr", p_value("corr", "days").alias("p_value"))


def organic_spend_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether daily organic traffic moves with ad spend, or the correlation is no more than noise."""
    t = load_tables(spark, folder, "sessions", "vk_ads", "ya_ads")
    return build_spend_significance(build_organic_vs_spend(t.sessions, t.vk_ads, t.ya_ads), union_ads(t.vk_ads, t.ya_ads))
