"""Choosing one visit per visitor: the attribution touch points.

Every choice here is an aggregate, not a window: ``min`` over a struct whose
leading fields are the sort keys.  Spark aggregates each map partition before
the shuffle, so a visitor with millions of visits (a click bot) reaches the
reducer as one row per map task instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.rules import (
    PAID_MEDIUMS,
    ascending_nulls_last,
    earliest_first,
    is_paid,
    latest_first,
)

UTM = ("utm_source", "utm_medium", "utm_campaign")
_SESSION_UTM = ("source", "medium", "campaign")


def pick_per_group(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys`` group: the payload of the row that sorts first.

    ``order`` must be a list of sort keys where smaller is preferred; rows that
    tie on every key must agree on the payload for the result to be unique.
    """
    best = F.struct(
        *[k.alias(f"_k{i}") for i, k in enumerate(order)],
        *[F.col(p).alias(p) for p in payload],
    )
    return (
        df.groupBy(*keys)
        .agg(F.min(best).alias("_best"))
        .select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
    )


def project_utm(sessions: DataFrame) -> DataFrame:
    """Visits with source, medium and campaign renamed to their UTM names."""
    return sessions.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def paid_touches(sessions: DataFrame, mediums=PAID_MEDIUMS) -> DataFrame:
    """Visits whose medium is paid (exact match; NULL is unpaid)."""
    return sessions.where(is_paid("medium", mediums))


def last_paid_touch(sessions: DataFrame, mediums=PAID_MEDIUMS) -> DataFrame:
    """Each visitor's last paid click.

    The latest paid visit wins, a NULL time counting as latest; equal times go
    to the smallest (source, medium, campaign) with NULLs last.  Visitors with
    no paid visit are absent; a NULL visitor_id is one visitor.  Filtering to
    paid visits before choosing is exact, since paid visits always outrank
    unpaid ones and unpaid winners would be dropped anyway.
    """
    picked = pick_per_group(
        paid_touches(sessions, mediums),
        ["visitor_id"],
        latest_first("visit_date") + ascending_nulls_last(*_SESSION_UTM),
        ["visit_date", *_SESSION_UTM],
    )
    return _rename_utm(picked)


def last_touch_prefer_paid(sessions: DataFrame, mediums=PAID_MEDIUMS) -> DataFrame:
    """Each visitor's credited visit for the funnel: last paid, else last of any kind.

    Same tie rules as :func:`last_paid_touch`; ``is_paid`` tells which case
    applied.  Every visitor in ``sessions`` gets a row.
    """
    flagged = sessions.withColumn("is_paid", is_paid("medium", mediums))
    picked = pick_per_group(
        flagged,
        ["visitor_id"],
        [~F.col("is_paid")] + latest_first("visit_date") + ascending_nulls_last(*_SESSION_UTM),
        ["visit_date", *_SESSION_UTM, "is_paid"],
    )
    return _rename_utm(picked)


def _rename_utm(picked: DataFrame) -> DataFrame:
    return picked.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *[c for c in picked.columns if c not in ("visitor_id", "visit_date", *_SESSION_UTM)],
    )


def first_visit(sessions: DataFrame) -> DataFrame:
    """Each visitor's earliest visit with a known time, with its UTM.

    Equal times go to the smallest (source, medium, campaign), NULLs last.
    Visitors whose visits all lack a time are absent.
    """
    picked = pick_per_group(
        sessions.where(F.col("visit_date").isNotNull()),
        ["visitor_id"],
        earliest_first("visit_date") + ascending_nulls_last(*_SESSION_UTM),
        ["visit_date", *_SESSION_UTM],
    )
    return _rename_utm(picked)
