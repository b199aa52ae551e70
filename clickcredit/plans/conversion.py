"""How long visitors take to become leads.

All reports here start from each lead's first visit at or before it and the
whole calendar days between the two (23:59 to 00:01 is one day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators.conversion import (
    delay_buckets_from_histogram,
    delay_histogram as histogram_of,
    first_touch_per_lead as first_touches,
    running_total,
)
from clickcredit.sources.tables import load_tables


def _tables(spark, folder):
    return load_tables(spark, folder, "sessions", "leads")


def first_touch_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Each lead with its visitor's earliest visit at or before it and the days between."""
    t = _tables(spark, folder)
    return first_touches(t.sessions, t.leads).select(
        "lead_id", "visitor_id", "created_at", "visit_date", "lead_day", "visit_day", "day_dif"
    )


def build_delay_histogram(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    return histogram_of(first_touches(sessions, leads)).select("day_dif", "leads")


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of leads per whole-day delay from first visit to lead."""
    t = _tables(spark, folder)
    return build_delay_histogram(t.sessions, t.leads)


def build_delay_buckets(sessions: DataFrame, leads: DataFrame, n: int = 100) -> DataFrame:
    return delay_buckets_from_histogram(histogram_of(first_touches(sessions, leads)), n)


def delay_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Leads cut into 100 equal-count buckets by delay, with each bucket's range and mean."""
    t = _tables(spark, folder)
    return build_delay_buckets(t.sessions, t.leads)


def build_days_to_convert(sessions: DataFrame, leads: DataFrame, bucket: int = 90, n: int = 100) -> DataFrame:
    """Rounded mean delay of the 90th of 100 equal-count buckets; one row always.

    Leads without an id form one more lead here.  Not a true percentile: it is
    the bucket's mean, and it is NULL with fewer than ``bucket`` leads.
    Halves round away from zero.
    """
    hist = histogram_of(first_touches(sessions, leads, keep_null_lead=True))
    chosen = delay_buckets_from_histogram(hist, n, count_col="rows").where(F.col("bucket") == bucket)
    return chosen.agg(F.round(F.max("mean_day_dif")).cast("double").alias("days"))


def days_to_convert(spark: SparkSession, folder: str) -> DataFrame:
    """About how many days after a first visit 90% of leads have arrived."""
    t = _tables(spark, folder)
    return build_days_to_convert(t.sessions, t.leads)


def build_cumulative_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Running count of leads by delay; leads without an id add a delay row but no count."""
    hist = histogram_of(first_touches(sessions, leads, keep_null_lead=True))
    return running_total(hist, "day_dif", "leads", "leads_cumulative").select(
        "day_dif", F.col("leads_cumulative").cast("bigint").alias("leads_cumulative")
    )


def cumulative_leads(spark: SparkSession, folder: str) -> DataFrame:
    """Leads gained within each number of days since the first visit."""
    t = _tables(spark, folder)
    return build_cumulative_leads(t.sessions, t.leads)
