"""Multi-touch credit: share each lead among its visitor's earlier paid visits.

Pairing every lead with every earlier visit of its visitor is quadratic for
a visitor with many of both (a click bot leaving spam leads).  Instead, the
paid visits ("touches") and the leads of each visitor are put into one event
stream ordered by time, touches before leads at the same instant:

* a forward running count gives each lead its number of touches k, and
* a backward running sum over leads gives each touch the sum of the per-lead
  shares that reach it.

Both run within slices of a visitor's time, so a hot visitor is split across tasks.
Only visitors with a lead take part: no other visit can earn credit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.rules import ascending_nulls_last, is_paid, is_purchase, wall_clock_micros
from clickcredit.operators.scan import in_slices, sums_in_slices
from clickcredit.session import stored

UTM = ["utm_source", "utm_medium", "utm_campaign"]
MEASURES = ("leads", "purchases", "revenue")
_MICROS_PER_DAY = 86_400_000_000
#: Half-lives that share one reference time: 2 to this power, times any number of touches, stays a finite double.
DECAY_BLOCK = 500


def paid_touches_before_leads(sessions: DataFrame) -> DataFrame:
    """Distinct paid visits with a visitor and a time: the candidate touches."""
    return (
        sessions.where(is_paid("medium") & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .distinct()
    )


def touch_lead_events(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One stored stream of touches (kind 0) and distinct leads (kind 1) of each visitor with a lead.

    Columns: visitor_id, kind, at, the touch's UTM, the three lead measures (1,
    purchase flag, purchase amount with NULL as 0), and the visitor's time slice.
    """
    lead_rows = (
        leads.where(F.col("lead_id").isNotNull() & F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.max("visitor_id").alias("visitor_id"),
            F.max("created_at").alias("created_at"),
            F.max(is_purchase().cast("double")).alias("_bought"),
            F.max("amount").alias("amount"),
        )
    )
    # An inner join, as Spark would move a semi join below the distinct, where a hot visitor can't be split.
    touches = paid_touches_before_leads(sessions).join(lead_rows.select("visitor_id").distinct(), "visitor_id").select(
        "visitor_id",
        F.lit(0).alias("kind"),
        F.col("visit_date").alias("at"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.lit(0.0).alias("m_leads"),
        F.lit(0.0).alias("m_purchases"),
        F.lit(0.0).alias("m_revenue"),
    )
    null_text = F.lit(None).cast("string")
    lead_events = lead_rows.select(
        "visitor_id",
        F.lit(1).alias("kind"),
        F.col("created_at").alias("at"),
        null_text.alias("utm_source"),
        null_text.alias("utm_medium"),
        null_text.alias("utm_campaign"),
        F.lit(1.0).alias("m_leads"),
        F.col("_bought").alias("m_purchases"),
        (F.col("_bought") * F.coalesce(F.col("amount"), F.lit(0)).cast("double")).alias("m_revenue"),
    )
    return in_slices(stored(touches.unionByName(lead_events)), "visitor_id", F.col("at"))


def _forward(events: DataFrame, extra: dict[str, Column] | None = None, key: str = "visitor_id") -> DataFrame:
    """Add ``k``: touches of the key at or before each event, and any extra running sums.

    Touches at one instant count in ascending order of their UTM, NULLs last.
    """
    values = {"k": (F.col("kind") == 0).cast("long"), **(extra or {})}
    return sums_in_slices(events, key, [F.col("at"), F.col("kind"), *ascending_nulls_last(*UTM)], values)


def _backward(events: DataFrame, values: dict[str, Column], key: str = "visitor_id") -> DataFrame:
    """Running sums from the latest event backwards (leads before touches at one instant).

    Also adds ``_leads_after``: the key's leads at or after each event.
    """
    values = {"_leads_after": (F.col("kind") == 1).cast("long"), **values}
    return sums_in_slices(events, key, [F.desc("at"), F.desc("kind")], values, backwards=True)


def _credit_by_utm(touches: DataFrame, credit: dict[str, Column]) -> DataFrame:
    """Sum credit per touch UTM over touches that some later lead reaches."""
    return touches.where(F.col("_leads_after") > 0).groupBy(*UTM).agg(
        *[F.sum(c).alias(f"credited_{m}") for m, c in credit.items()]
    )


def linear_credit(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead split equally over its k touches; credit summed per touch UTM."""
    counted = _forward(touch_lead_events(sessions, leads))
    share = F.when((F.col("kind") == 1) & (F.col("k") > 0), 1.0 / F.col("k")).otherwise(0.0)
    summed = _backward(counted, {f"s_{m}": share * F.col(f"m_{m}") for m in MEASURES})
    touches = summed.where(F.col("kind") == 0)
    return _credit_by_utm(touches, {m: F.col(f"s_{m}") for m in MEASURES})


def time_decay_credit(sessions: DataFrame, leads: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Each lead split over its touches with weight halving every ``half_life_days``.

    A touch at t weighs 2^((t - r)/h) against a reference r; a lead's total
    weight A is a forward running sum, and a touch receives its weight times
    the sum of 1/A over the leads after it.  r cancels out.  So that no date
    overflows the powers, time is cut into blocks of 500 half-lives, each with
    its start as r.  A lead is weighed in the block of its latest touch; a
    touch counts there and in the visitor's later blocks, where its weight
    fades to 0.  Most visitors have one block.
    """
    events = touch_lead_events(sessions, leads)
    block_days = DECAY_BLOCK * half_life_days
    days = wall_clock_micros("at").cast("double") / _MICROS_PER_DAY
    block = F.floor(days / block_days)
    starts = (
        events.where(F.col("kind") == 0)
        .groupBy("visitor_id", block.alias("block"))
        .agg(F.min("at").alias("first_touch"))
        .groupBy("visitor_id")
        .agg(F.collect_list(F.struct("block", "first_touch")).alias("_blocks"))
    )
    later = F.filter("_blocks", lambda b: b.block >= block)
    latest = F.array_max(F.filter("_blocks", lambda b: b.first_touch <= F.col("at")))
    placed = events.join(starts, "visitor_id", "inner").withColumn(
        "_block", F.explode(F.transform(F.when(F.col("kind") == 0, later).otherwise(F.array(latest)), lambda b: b.block))
    ).where(F.col("_block").isNotNull())
    weight = F.pow(F.lit(2.0), (days - F.col("_block") * block_days) / half_life_days)
    weighted = placed.select(
        *events.columns,
        F.struct("visitor_id", "_block").alias("_span"),
        F.when(F.col("kind") == 0, weight).otherwise(0.0).alias("_w"),
    )
    counted = _forward(weighted, {"_weight_sum": F.col("_w")}, "_span")
    inverse = F.when((F.col("kind") == 1) & (F.col("k") > 0), 1.0 / F.col("_weight_sum")).otherwise(0.0)
    summed = _backward(counted, {f"s_{m}": inverse * F.col(f"m_{m}") for m in MEASURES}, "_span")
    touches = summed.where(F.col("kind") == 0)
    return _credit_by_utm(touches, {m: F.col("_w") * F.col(f"s_{m}") for m in MEASURES})


def position_credit(sessions: DataFrame, leads: DataFrame, ends: float = 0.4) -> DataFrame:
    """40% to a lead's first touch, 40% to its last, 20% over the touches between.

    One touch takes all; two take half each.  Touch j of a visitor (its
    forward count) receives: from every later lead, the first-touch share if
    j = 1; from leads whose last touch is j, the last-touch share; and from
    leads with more than j touches, the middle share 0.2/(k-2).
    """
    counted = _forward(touch_lead_events(sessions, leads))
    k = F.col("k")
    is_lead = (F.col("kind") == 1) & (k > 0)
    first_share = F.when(is_lead, F.when(k == 1, 1.0).when(k == 2, 0.5).otherwise(ends)).otherwise(0.0)
    middle_share = F.when(is_lead & (k >= 3), (1.0 - 2 * ends) / (k - 2)).otherwise(0.0)
    summed = _backward(
        counted,
        {
            **{f"f_{m}": first_share * F.col(f"m_{m}") for m in MEASURES},
            **{f"g_{m}": middle_share * F.col(f"m_{m}") for m in MEASURES},
        },
    )
    by_count = (
        counted.where(is_lead)
        .groupBy("visitor_id", "k")
        .agg(*[F.sum(f"m_{m}").alias(f"n_{m}") for m in MEASURES])
    )
    touches = summed.where(F.col("kind") == 0).join(by_count, ["visitor_id", "k"], "left")
    j = F.col("k")

    def credit(m: str) -> Column:
        ending_here = F.coalesce(F.col(f"n_{m}"), F.lit(0.0))
        last_share = F.when(j == 2, 0.5).otherwise(ends)
        middle_here = F.when(j >= 3, (1.0 - 2 * ends) / (j - 2)).otherwise(0.0)
        first_part = F.when(j == 1, F.col(f"f_{m}")).otherwise(0.0)
        later_part = F.when(
            j >= 2, ending_here * last_share + (F.col(f"g_{m}") - ending_here * middle_here)
        ).otherwise(0.0)
        return first_part + later_part

    return _credit_by_utm(touches, {m: credit(m) for m in MEASURES})


def leads_after_first_page_visit(sessions: DataFrame, leads: DataFrame, page: Column) -> DataFrame:
    """Per page: distinct leads (and purchases) of visitors who saw the page at or before the lead.

    Each (visitor, page) is reduced to its first dated visit; a backward
    running count of the visitor's leads then tells how many leads came at or
    after it.
    """
    firsts = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", page.alias("page"))
        .agg(F.min("visit_date").alias("at"))
    )
    null_text = F.lit(None).cast("string")
    page_events = firsts.select(
        "visitor_id", F.lit(0).alias("kind"), "at", "page", F.lit(0).alias("m_leads"), F.lit(0).alias("m_purchases")
    )
    lead_events = (
        leads.where(F.col("lead_id").isNotNull() & F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.max("visitor_id").alias("visitor_id"),
            F.max("created_at").alias("at"),
            F.max(is_purchase().cast("int")).alias("m_purchases"),
        )
        .select(
            "visitor_id", F.lit(1).alias("kind"), "at", null_text.alias("page"), F.lit(1).alias("m_leads"),
            "m_purchases",
        )
    )
    summed = _backward(
        in_slices(stored(page_events.unionByName(lead_events)), "visitor_id", F.col("at")),
        {"leads": F.col("m_leads").cast("long"), "purchases": F.col("m_purchases").cast("long")},
    )
    return summed.where(F.col("kind") == 0).groupBy("page").agg(
        F.sum("leads").alias("leads"), F.sum("purchases").alias("purchases")
    )
