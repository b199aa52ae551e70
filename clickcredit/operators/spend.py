"""Advertising spend: the two platform feeds as one table and its rollups.

Exact repeated rows are kept and counted, as the reports always did.  Every
rollup is a single hash aggregation with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.rules import VK_SOURCE, YANDEX_SOURCE, day

UTM = ("utm_source", "utm_medium", "utm_campaign")


def union_ads(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of the platform feeds (same schema, matched by name)."""
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed)
    return out


def tag_platforms(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Both feeds with a ``platform`` column ('vk' or 'ya') and the spend day."""
    columns = vk_ads.columns
    return union_ads(
        vk_ads.select(F.lit("vk").alias("platform"), *columns),
        ya_ads.select(F.lit("ya").alias("platform"), *columns),
    ).withColumn("campaign_day", day("campaign_date"))


def campaign_spend(ads: DataFrame) -> DataFrame:
    """Spend per day and campaign tags; NULL tags group together."""
    return ads.groupBy(day("campaign_date").alias("campaign_day"), *UTM).agg(
        F.sum("daily_spent").alias("spent")
    )


def source_spend(ads: DataFrame) -> DataFrame:
    """Spend per day and utm_source."""
    return ads.groupBy(day("campaign_date").alias("cam_date"), "utm_source").agg(
        F.sum("daily_spent").alias("spent")
    )


def pivot_spend(ads: DataFrame, vk: str = VK_SOURCE, yandex: str = YANDEX_SOURCE) -> DataFrame:
    """One row per spend day: vk and yandex spend (0 when absent) and the total.

    The total covers every source, such as partner placements in the vk feed.
    A plain ``pivot`` would give NULL for an absent source, hence the sums of
    conditional values.
    """
    src = F.col("utm_source")
    return ads.groupBy(day("campaign_date").alias("cam_date")).agg(
        F.sum(F.when(src == vk, F.col("daily_spent")).otherwise(0)).alias("vk_spent"),
        F.sum(F.when(src == yandex, F.col("daily_spent")).otherwise(0)).alias("ya_spent"),
        F.sum("daily_spent").alias("total_spent"),
    )
