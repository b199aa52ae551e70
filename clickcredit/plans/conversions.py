"""What ad clicks became: purchases for the ad platform, payback of spend, credit that moves later, and visitors won over time."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.functions.rules import ascending_nulls_last, day, days_between, is_paid, is_purchase, latest_first, month_start, safe_ratio
from clickcredit.operators.attribution import leads_after_click
from clickcredit.operators.conversion import delay_buckets_from_histogram
from clickcredit.operators.scan import keyed_last_values
from clickcredit.operators.spend import union_ads
from clickcredit.operators.touches import first_visit, last_paid_touch, pick_per_group
from clickcredit.session import checkpoint_dir
from clickcredit.sources.export import UPLOAD_OPTIONS, write_table
from clickcredit.sources.tables import load_tables

#: Days after the click at which the payback of a month's spend is read.
PAYBACK_DAYS = (0, 7, 14, 30, 60, 90)


def purchased_leads(leads: DataFrame) -> DataFrame:
    """Purchases, one row per lead_id; exports repeat a lead with all its values."""
    return leads.where(is_purchase()).dropDuplicates(["lead_id"])


# ------------------------------------------------------- conversions for upload

def query_parameter(url: Column, name: str) -> Column:
    """The first non-empty value of a query parameter as written in the URL; NULL without one."""
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    return F.nullif(F.regexp_extract(query, f"(?:^|&){name}=([^&]+)", 1), F.lit(""))


def build_offline_conversions(sessions: DataFrame, leads: DataFrame, parameter: str = "yclid") -> DataFrame:
    """Each purchase with the id of its visitor's latest identified ad click at or before it.

    An as-of join without pairs: clicks and purchases form one series per visitor, in which every
    purchase takes the last click id before it.  The series is cut into slices, so a visitor with
    very many clicks is spread over tasks.  Of clicks at one time the smallest id counts.
    Purchases without such a click, and those without a visitor, are left out.
    """
    bought = purchased_leads(leads).where("visitor_id is not null and created_at is not null")
    click_id = query_parameter(F.col("landing_page"), parameter)
    clicks = (
        sessions.where(F.col("landing_page").contains(f"{parameter}=") & F.col("visit_date").isNotNull())
        .select("visitor_id", F.col("visit_date").alias("at"), click_id.alias("click_id"))
        .where("click_id is not null")
        .join(bought.select("visitor_id").distinct(), "visitor_id", "left_semi")
        .groupBy("visitor_id", "at").agg(F.min("click_id").alias("click_id"))
    )
    purchases = bought.select("visitor_id", F.col("created_at").alias("at"), "lead_id", F.coalesce("amount", F.lit(0)).alias("revenue"))
    series = clicks.unionByName(purchases, allowMissingColumns=True)
    order = [F.col("at"), F.col("lead_id").isNotNull()]
    latest = keyed_last_values(series, "visitor_id", order, {"last_click": F.col("click_id")})
    return latest.where("lead_id is not null and last_click is not null").select(
        "lead_id", F.col("last_click").alias(parameter), F.col("at").alias("conversion_time"), "revenue"
    )


def write_offline_conversions(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write the conversions as UTF-8 CSV with a header for the ad platform, and as a table; returns the table."""
    t = load_tables(spark, folder, "sessions", "leads")
    write_table(build_offline_conversions(t.sessions, t.leads), f"{out_folder}/table", mode="errorifexists")
    rows = spark.read.parquet(f"{out_folder}/table")
    rows.write.options(**UPLOAD_OPTIONS).csv(f"{out_folder}/upload")
    return rows


def offline_conversion_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with the ad platform's click ids, to teach its bidding which clicks became sales.

    The files go to a new run folder, ``conversions-<id>``, in the shared checkpoint folder.
    """
    return write_offline_conversions(spark, folder, f"{checkpoint_dir(spark).rstrip('/')}/conversions-{uuid.uuid4()}")


# ------------------------------------------------------------- payback of spend

def build_spend_payback(sessions, leads, vk_ads, ya_ads, horizons: tuple[int, ...] = PAYBACK_DAYS) -> DataFrame:
    """Revenue that each month's spend per source and medium has brought within so many days of the click.

    Purchases are counted once per delay in days, and every horizon adds up the delays it covers, so
    no purchase is copied per horizon.  A month, source and medium with spend and no purchase has zeros.
    """
    tags = ["utm_source", "utm_medium"]
    spent = union_ads(vk_ads, ya_ads).groupBy(month_start("campaign_date").alias("month"), *tags).agg(F.sum("daily_spent").alias("spent"))
    credited = leads_after_click(last_paid_touch(sessions), purchased_leads(leads)).where("lead_id is not null")
    delays = credited.groupBy(month_start("visit_date").alias("month"), *tags, days_between("created_at", "visit_date").alias("delay")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount")
    )
    within = delays.groupBy("month", *tags).agg(*(
        F.sum(F.when(F.col("delay") <= days, F.col(value))).alias(f"{value}_{days}") for days in horizons for value in ("n", "amount")
    ))
    rows = F.inline(F.array(*(
        F.struct(
            F.lit(days).alias("days_since_click"), F.coalesce(f"n_{days}", F.lit(0)).alias("purchases"), F.coalesce(f"amount_{days}", F.lit(0)).alias("revenue")
        ) for days in horizons
    )))
    return spent.join(within, ["month", *tags], "left").select("month", *tags, "spent", rows).select(
        "month", *tags, "days_since_click", "spent", "purchases", "revenue", safe_ratio("revenue", "spent").alias("payback")
    )


def spend_payback_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each month's ad spend has come back within 0 to 90 days of the click."""
    t = load_tables(spark, folder)
    return build_spend_payback(t.sessions, t.leads, t.vk_ads, t.ya_ads)


# ------------------------------------------------------ credit restated later

def build_attribution_restatements(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads and revenue per click month and source, as each month's closing report would have credited them.

    A lead can only belong to its visitor's last paid click by the end of the lead's own month: clicks
    of later months come after the lead and end its credit.  So every lead has at most one click and one
    span of months, and history isn't attributed anew for each month; only the totals of equal spans
    are spread over their months.
    """
    clicks = pick_per_group(
        sessions.where(is_paid("medium") & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).withColumn("click_month", month_start("visit_date")),
        ["visitor_id", "click_month"], latest_first("visit_date") + ascending_nulls_last("source", "medium", "campaign"), ["visit_date", "source"],
    )
    following = F.lead("click_month").over(Window.partitionBy("visitor_id").orderBy("click_month"))
    created = leads.where("created_at is not null").dropDuplicates(["lead_id"]).select(
        "visitor_id", "created_at", month_start("created_at").alias("lead_month"), is_purchase().alias("purchase"), "amount"
    )
    in_force = (F.col("click_month") <= F.col("lead_month")) & F.coalesce(F.col("lead_month") < F.col("next_month"), F.lit(True))
    credited = created.join(clicks.withColumn("next_month", following), "visitor_id").where(in_force & (F.col("visit_date") <= F.col("created_at")))
    spans = credited.groupBy("lead_month", "next_month", "click_month", F.col("source").alias("utm_source")).agg(
        F.count("*").alias("leads"), F.count_if("purchase").alias("purchases"), F.sum(F.when(F.col("purchase"), F.col("amount"))).alias("revenue")
    ).withColumn("last_month", leads.select(F.max(month_start("created_at"))).scalar())
    until = F.least(F.add_months("next_month", -1), "last_month")
    months = spans.withColumn("as_of_month", F.explode(F.sequence("lead_month", until, F.expr("interval 1 month"))))
    reported = leads.select(month_start("created_at").alias("as_of_month")).distinct()
    return months.join(reported, "as_of_month", "left_semi").groupBy("as_of_month", "click_month", "utm_source").agg(
        F.sum("leads").alias("leads"), F.sum("purchases").alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )


def attribution_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How the leads and revenue credited to a click month change in the reports of later months."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_attribution_restatements(t.sessions, t.leads)


# ------------------------------------------------- visitors who may still convert

def build_lead_conversion_curve(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Share of each source's visitors who become leads within so many days of their first visit.

    The Kaplan-Meier estimate: a visitor without a lead counts as long as it was watched, up to the
    latest day with a lead, and then leaves the number at risk instead of lowering the share.
    Visitors are counted per source and duration first, so the running sums see one row a day.
    """
    last_day = leads.select(F.max(day("created_at")))
    starts = first_visit(sessions.where("visitor_id is not null")).select("visitor_id", "visit_date", "utm_source")
    own = leads.where("visitor_id is not null and created_at is not null").select("visitor_id", "created_at")
    first_lead = (
        own.join(starts.select("visitor_id", "visit_date"), "visitor_id").where("created_at >= visit_date")
        .groupBy("visitor_id").agg(F.min("created_at").alias("lead_at"))
    )
    watched = starts.join(first_lead, "visitor_id", "left").withColumn("last_day", last_day.scalar())
    durations = watched.where(day("visit_date") <= F.col("last_day")).groupBy(
        "utm_source", F.datediff(F.coalesce(day("lead_at"), "last_day"), day("visit_date")).cast("long").alias("day_dif")
    ).agg(F.count("*").alias("visitors"), F.count("lead_at").alias("converted"))
    still = Window.partitionBy("utm_source").orderBy("day_dif")
    at_risk = durations.withColumn("at_risk", F.sum("visitors").over(still.rowsBetween(0, Window.unboundedFollowing))).where("converted > 0")
    remain = 1 - F.col("converted") / F.col("at_risk")
    so_far = still.rowsBetween(Window.unboundedPreceding, 0)
    lost_all = F.min(remain).over(so_far) == 0
    share = F.when(lost_all, 1.0).otherwise(1 - F.exp(F.sum(F.when(remain > 0, F.log(remain))).over(so_far)))
    return at_risk.select("utm_source", "day_dif", "at_risk", "converted", share.alias("share_converted"))


def lead_conversion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion over time per source, fair to visitors who may still become leads."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_lead_conversion_curve(t.sessions, t.leads)


# ---------------------------------------------------------- from click to closing

def build_days_from_click_to_close(sessions: DataFrame, leads: DataFrame, closings: DataFrame, bucket: int = 90) -> DataFrame:
    """Number of won deals, and about how many days after the visitor's first ad click 90% of them have closed.

    The mean of the 90th of 100 equal buckets, as in the report on days to convert; NULL with fewer deals than that.
    """
    clicks = sessions.where(is_paid("medium") & F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.min("visit_date").alias("clicked_at"))
    closed = closings.groupBy("lead_id").agg(F.max("closed_at").alias("closed_at"))
    deals = purchased_leads(leads).join(clicks, "visitor_id").where("clicked_at <= created_at").join(closed, "lead_id").where("closed_at >= clicked_at")
    delays = deals.groupBy(days_between("closed_at", "clicked_at").alias("day_dif")).agg(F.count("*").alias("rows"))
    buckets = delay_buckets_from_histogram(delays)
    return buckets.agg(
        F.coalesce(F.sum("leads"), F.lit(0)).alias("deals"), F.round(F.max(F.when(F.col("bucket") == bucket, F.col("mean_day_dif")))).cast("double").alias("days")
    )


def days_from_click_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Days from a visitor's first ad click until nine in ten won deals have closed."""
    t = load_tables(spark, folder, "sessions", "leads", "lead_closings")
    return build_days_from_click_to_close(t.sessions, t.leads, t.lead_closings)
