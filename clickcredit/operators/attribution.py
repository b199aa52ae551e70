"""Crediting leads to chosen visits.

The lead side is the one a click bot skews: it can leave a large share of all
leads under one visitor id.  Both joins here are therefore inner equi-joins in
which the lead side may be split by adaptive skew handling; the visit side has
one row per visitor.  Clicks that earn no lead are found from a per-visitor
aggregate of lead times instead of an outer join, because Spark can split the
skewed side of an inner join but not the null-supplying side of an outer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLICK_COLUMNS = ("visitor_id", "visit_date", "utm_source", "utm_medium", "utm_campaign")
LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
_LEAD_TYPES = {
    "lead_id": T.StringType(),
    "created_at": T.TimestampNTZType(),
    "amount": T.LongType(),
    "closing_reason": T.StringType(),
    "status_id": T.LongType(),
}


def leads_after_click(clicks: DataFrame, leads: DataFrame) -> DataFrame:
    """Pair each click with every lead of its visitor created at or after it.

    ``clicks`` holds one row per visitor (see ``last_paid_touch``).  A click
    with no such lead gives one row with NULL lead columns; repeated lead rows
    give repeated rows.  NULL visitor ids and NULL times pair with nothing.
    This is not an as-of join: a lead that falls between two paid clicks of a
    visitor is credited to neither, because the click was chosen over the
    visitor's whole history first.
    """
    # Both branches below read the same known-visitor clicks, so Spark computes
    # the click choice once and reuses its shuffle for the second branch.
    known = clicks.where(F.col("visitor_id").isNotNull())
    lead_side = leads.select(F.col("visitor_id").alias("_lead_visitor"), *LEAD_COLUMNS)
    paired = known.join(
        lead_side,
        (F.col("visitor_id") == F.col("_lead_visitor"))
        & (F.col("visit_date") <= F.col("created_at")),
        "inner",
    ).select(*CLICK_COLUMNS, *LEAD_COLUMNS)

    last_lead = (
        leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max("created_at").alias("_last_lead_at"))
    )
    no_lead = [F.lit(None).cast(_LEAD_TYPES[c]).alias(c) for c in LEAD_COLUMNS]
    unpaired = (
        known.join(last_lead, "visitor_id", "left")
        .where(
            F.col("_last_lead_at").isNull()
            | F.col("visit_date").isNull()
            | (F.col("_last_lead_at") < F.col("visit_date"))
        )
        .select(*CLICK_COLUMNS, *no_lead)
    )
    anonymous = clicks.where(F.col("visitor_id").isNull()).select(*CLICK_COLUMNS, *no_lead)
    return paired.unionByName(unpaired).unionByName(anonymous)


def credit_leads(touches: DataFrame, leads: DataFrame, lead_columns=LEAD_COLUMNS) -> DataFrame:
    """Every lead joined to its visitor's single chosen touch, whatever the times."""
    lead_side = leads.select("visitor_id", *lead_columns)
    return lead_side.join(touches, "visitor_id", "inner")
