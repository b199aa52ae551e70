"""Site traffic: when visitors come, whether they return, where they land.

Per-visitor questions (first day, first week, channels used) are answered on
visitor-day or visitor-week pairs that are deduplicated first, so a visitor
with millions of visits contributes at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions.rules import day, is_paid, is_purchase, page_of, week_start
from clickcredit.operators.multitouch import leads_after_first_page_visit
from clickcredit.sources.tables import load_tables, read_sessions

#: Two to this power registers in a visitor sketch: a standard error of 0.8%.
SKETCH_BITS = 14


def _dated_visits(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())


# ------------------------------------------------------------- daily profile

def build_hourly_traffic_profile(sessions: DataFrame) -> DataFrame:
    """Visits, distinct visitors and paid visits by weekday (1 = Monday) and hour."""
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(
            (F.weekday("visit_date") + 1).cast("int").alias("weekday"),
            F.hour("visit_date").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("visitor_id").alias("visitors"),
            F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
        )
    )


def hourly_traffic_profile(spark: SparkSession, folder: str) -> DataFrame:
    return build_hourly_traffic_profile(read_sessions(spark, folder))


def build_new_vs_returning_daily(sessions: DataFrame) -> DataFrame:
    """Daily visitors split into first-time and returning ones."""
    pairs = _dated_visits(sessions).select("visitor_id", day("visit_date").alias("visit_day")).distinct()
    first = pairs.withColumn("_first", F.min("visit_day").over(Window.partitionBy("visitor_id")))
    return first.groupBy("visit_day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count(F.when(F.col("visit_day") == F.col("_first"), F.lit(1))).alias("new_visitors"),
    ).withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors"))


def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    return build_new_vs_returning_daily(read_sessions(spark, folder))


def build_weekly_visitor_cohorts(sessions: DataFrame) -> DataFrame:
    """Share of each first-visit week's visitors active in each later week (Monday weeks)."""
    pairs = _dated_visits(sessions).select("visitor_id", week_start("visit_date").alias("week")).distinct()
    tagged = pairs.withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor_id")))
    active = tagged.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_visitors"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_visitors"))).over(
        Window.partitionBy("cohort_week")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_visitors",
        (F.col("active_visitors") / F.col("cohort_size")).alias("retention"),
    )


def weekly_visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return build_weekly_visitor_cohorts(read_sessions(spark, folder))


# ------------------------------------------------------------------ channels

def build_multi_channel_visitors(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visitors by number of distinct (source, medium) channels, with lead and purchase counts."""
    channels = (
        sessions.where(F.col("visitor_id").isNotNull())
        .select("visitor_id", "source", "medium")
        .distinct()
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("channels"))
    )
    outcomes = (
        leads.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max(is_purchase().cast("int")).alias("_bought"))
    )
    return (
        channels.join(outcomes, "visitor_id", "left")
        .groupBy(F.col("channels").cast("bigint").alias("channels"))
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count("_bought").alias("lead_visitors"),
            F.count(F.when(F.col("_bought") == 1, F.lit(1))).alias("purchasers"),
        )
    )


def multi_channel_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """How many visitors used one, two or more channels and how often each group converted."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_multi_channel_visitors(t.sessions, t.leads)


# ------------------------------------------------------------ approximations

def _distinct(values: Column | str, sketch_bits: int) -> Column:
    """Approximate distinct values by a sketch that stays small for small groups; 0 if all are NULL."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, sketch_bits)), F.lit(0).cast("long"))


def build_approx_unique_visitors_by_key(sessions: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Per day and raw UTM: HyperLogLog distinct visitors and exact visit rows."""
    return sessions.groupBy(
        day("visit_date").alias("visit_day"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    ).agg(
        _distinct("visitor_id", sketch_bits).alias("visitors"),
        F.count(F.lit(1)).alias("visits"),
    )


def approx_unique_visitors_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors per day and UTM, cheap enough for full-history dashboards."""
    return build_approx_unique_visitors_by_key(read_sessions(spark, folder))


def build_approx_daily_visitors(sessions: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    return (
        sessions.where(F.col("visit_date").isNotNull())
        .groupBy(day("visit_date").alias("visit_day"))
        .agg(
            _distinct("visitor_id", sketch_bits).alias("visitors"),
            _distinct(F.when(is_paid("medium"), F.col("visitor_id")), sketch_bits).alias("paid_visitors"),
        )
    )


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct visitors and paid visitors per day."""
    return build_approx_daily_visitors(read_sessions(spark, folder))


def build_approx_top_landing_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most visited landing pages (query strings cut) with their visit counts.

    Counts are exact: a partial hash aggregation per page is cheaper than a
    sketch here and leaves no error to explain.
    """
    return (
        sessions.groupBy(page_of("landing_page").alias("page"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy(F.desc("visits"), F.asc_nulls_last("page"))
        .limit(k)
    )


def approx_top_landing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return build_approx_top_landing_pages(read_sessions(spark, folder))


# ------------------------------------------------------------------- sampling

def visitor_sample_filter(visitor_id, fraction: float, seed: int):
    """Deterministic per-visitor coin: depends only on the id and the seed."""
    h = F.xxhash64(F.lit(seed), visitor_id)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return visitor_id.isNotNull() & (unit < fraction)


def build_sampled_visitor_sessions(sessions: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All visits of a reproducible ``fraction`` of visitors.

    The same seed applied to ``leads.visitor_id`` selects the same visitors.
    """
    return sessions.where(visitor_sample_filter(F.col("visitor_id"), fraction, seed))


def sampled_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of visitors with all their visits."""
    return build_sampled_visitor_sessions(read_sessions(spark, folder))


# ------------------------------------------------------------- landing pages

def build_landing_page_performance(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits, visitors, and the leads and purchases that followed a visit, per landing page.

    A lead counts for every page its visitor saw at or before it.
    """
    page = page_of("landing_page")
    traffic = sessions.groupBy(page.alias("page")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors")
    )
    outcomes = leads_after_first_page_visit(sessions, leads, page)
    return traffic.join(outcomes, "page", "left").select(
        "page",
        "visits",
        "visitors",
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )


def landing_page_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, visitors and resulting leads per landing page, ignoring query strings."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_landing_page_performance(t.sessions, t.leads)


# ------------------------------------------------------------ shared audiences

#: Two to this power entries in an audience sketch: 0.6% standard error, and 256 kB at most for a campaign.
AUDIENCE_SKETCH_BITS = 15
#: Campaigns are paired in so many times so many blocks, each of which can be a task of its own.
PAIR_BLOCKS = 8


def build_campaign_audience_overlap(sessions: DataFrame, sketch_bits: int = AUDIENCE_SKETCH_BITS) -> DataFrame:
    """Approximate audiences of every two paid campaigns, and the visitors in both.

    Visits are read once, into a theta sketch for each campaign; unlike HyperLogLog's, these can be
    intersected, so no visitor is ever paired with another.  Errors are relative to the sizes of
    the audiences, and for ``visitors_both`` to the two audiences together.
    """
    tags = ("source", "medium", "campaign")
    audiences = sessions.where(is_paid("medium") & F.col("campaign").isNotNull()).groupBy(*tags).agg(
        F.theta_sketch_agg("visitor_id", sketch_bits).alias("audience")
    )
    block, all_blocks = F.pmod(F.xxhash64(*tags), F.lit(PAIR_BLOCKS)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PAIR_BLOCKS - 1).cast("long")))
    first = audiences.select(block.alias("row"), all_blocks.alias("column"), F.struct(*tags).alias("a"), F.col("audience").alias("audience_a"))
    second = audiences.select(all_blocks.alias("row"), block.alias("column"), F.struct(*tags).alias("b"), F.col("audience").alias("audience_b"))
    both = F.theta_intersection("audience_a", "audience_b")
    return first.join(second, ["row", "column"]).where("a < b").select(
        *(F.col(f"{side}.{tag}").alias(f"{tag}_{side}") for side in "ab" for tag in tags),
        F.theta_sketch_estimate("audience_a").alias("visitors_a"), F.theta_sketch_estimate("audience_b").alias("visitors_b"), F.theta_sketch_estimate(both).alias("visitors_both"),
    )


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many visitors each two paid campaigns share, to stop paying twice for one audience."""
    return build_campaign_audience_overlap(read_sessions(spark, folder))
