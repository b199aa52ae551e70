"""Time from a visitor's first visit to a lead, and equal-count delay buckets.

The first visit at or before a lead is the visitor's earliest visit overall
whenever any visit precedes the lead, so it is taken from a per-visitor
minimum and joined once to the leads.  This avoids pairing every lead with
every visit of its visitor, which a click bot turns into a quadratic blow-up.

Equal-count buckets are derived from the histogram of delays.  A global
``ntile`` would pull every lead into one task; the histogram has one row per
distinct delay in days, which the calendar bounds however many leads there
are, so the windows over it stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.rules import ascending_nulls_last, day, earliest_first
from clickcredit.operators.touches import first_visit, pick_per_group


def first_touch_per_lead(sessions: DataFrame, leads: DataFrame, *, keep_null_lead: bool = False,
                         lead_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each lead with its visitor's earliest visit at or before it.

    Repeated lead rows collapse to one row per lead_id.  Leads with no earlier
    visit are absent.  With ``keep_null_lead`` all leads without an id form one
    more row, holding the earliest qualifying visit among them (ties to the
    earliest creation, then the smallest visitor id).  Columns: lead_id,
    visitor_id, created_at, visit_date, the first visit's UTM, lead_day,
    visit_day, day_dif and any requested ``lead_columns``.
    """
    lead_side = leads.select(
        F.col("visitor_id").alias("_lead_visitor"), "lead_id", "created_at", *lead_columns
    )
    if not keep_null_lead:
        lead_side = lead_side.where(F.col("lead_id").isNotNull())
    first = first_visit(sessions)
    paired = lead_side.join(
        first,
        (F.col("_lead_visitor") == F.col("visitor_id"))
        & (F.col("visit_date") <= F.col("created_at")),
        "inner",
    ).drop("_lead_visitor")
    payload = ["visitor_id", "created_at", "visit_date", "utm_source", "utm_medium", "utm_campaign",
               *lead_columns]
    one_per_lead = pick_per_group(
        paired,
        ["lead_id"],
        earliest_first("visit_date") + ascending_nulls_last("created_at", "visitor_id"),
        payload,
    )
    return one_per_lead.select(
        "lead_id",
        *payload,
        day("created_at").alias("lead_day"),
        day("visit_date").alias("visit_day"),
        F.datediff(day("created_at"), day("visit_date")).cast("bigint").alias("day_dif"),
    )


def delay_histogram(first_touches: DataFrame) -> DataFrame:
    """Rows per delay: ``rows`` counts every row, ``leads`` only non-NULL lead ids."""
    return first_touches.groupBy("day_dif").agg(
        F.count(F.lit(1)).alias("rows"), F.count("lead_id").alias("leads")
    )


def running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order`` over a small, already aggregated frame.

    The window has no partition key on purpose: callers pass one row per
    day or per delay, never raw events.
    """
    w = Window.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def delay_buckets_from_histogram(histogram: DataFrame, n: int = 100, count_col: str = "rows") -> DataFrame:
    """Cut the sorted delays into ``n`` consecutive equal-count buckets.

    With N rows, q = N div n and r = N mod n: buckets 1..r hold q+1 rows, the
    rest q, exactly as ``ntile(n)`` over the sorted delays.  Each histogram row
    covers a range of ranks; it is spread over the buckets that range meets
    and weighted by the overlap.  Empty buckets have no row.  Output: bucket,
    leads, min_day_dif, max_day_dif, mean_day_dif.
    """
    whole = Window.partitionBy()
    ordered = Window.orderBy("day_dif").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = F.col(count_col)
    ranks = (
        histogram.where(c > 0)
        .select("day_dif", c.alias("_n"))
        .withColumn("_total", F.sum("_n").over(whole))
        .withColumn("_last_rank", F.sum("_n").over(ordered))
        .withColumn("_first_rank", F.col("_last_rank") - F.col("_n") + 1)
        .withColumn("_q", F.floor(F.col("_total") / n))
        .withColumn("_r", F.col("_total") - F.col("_q") * n)
    )
    q, r = F.col("_q"), F.col("_r")
    big = r * (q + 1)  # ranks held by the larger buckets

    def bucket_of(rank):
        return F.when(rank <= big, F.ceil(rank / (q + 1))).otherwise(
            r + F.ceil((rank - big) / F.when(q > 0, q))
        )

    def first_rank_of(b):
        return (b - 1) * q + F.least(b - 1, r) + 1

    def last_rank_of(b):
        return b * q + F.least(b, r)

    spread = ranks.withColumn(
        "bucket", F.explode(F.sequence(bucket_of(F.col("_first_rank")), bucket_of(F.col("_last_rank"))))
    ).withColumn(
        "_overlap",
        F.least(F.col("_last_rank"), last_rank_of(F.col("bucket")))
        - F.greatest(F.col("_first_rank"), first_rank_of(F.col("bucket")))
        + 1,
    )
    return spread.groupBy(F.col("bucket").cast("int").alias("bucket")).agg(
        F.sum("_overlap").cast("bigint").alias("leads"),
        F.min("day_dif").alias("min_day_dif"),
        F.max("day_dif").alias("max_day_dif"),
        (F.sum(F.col("day_dif") * F.col("_overlap")) / F.sum("_overlap")).alias("mean_day_dif"),
    )
