"""Streaming versions of the reports, kept current as rows arrive.

Each job has a ``start_*`` function that starts the query on a run folder
with any trigger, and a ``(spark, folder)`` function that runs it once with
``availableNow`` over the tables in ``folder`` and returns the resulting
table.  No job uses a watermark: rows may arrive arbitrarily late and must
still count, so exact state is kept in the state store (per key of the
aggregation) and in the tables the sinks write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcredit.functions.rules import (
    ORGANIC_MEDIUM,
    ascending_nulls_last,
    day,
    is_paid,
    is_purchase,
    latest_first,
)
from clickcredit.operators.attribution import leads_after_click
from clickcredit.operators.spend import union_ads
from clickcredit.operators.touches import pick_per_group
from clickcredit.plans.spending import flag_anomalies
from clickcredit.streaming.io import (
    new_run_folder,
    newest_rows,
    null_safe_semi,
    path_exists,
    read_stream,
    run_to_end,
    write_batch_partition,
)

UTM = ["utm_source", "utm_medium", "utm_campaign"]
AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, run: str, on_batch, mode: str = "update", trigger=None) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(on_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _keeping(path: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    return on_batch


# --------------------------------------------------------- last paid touch

def _session_pick(paid: DataFrame) -> DataFrame:
    picked = pick_per_group(
        paid,
        ["visitor_id"],
        latest_first("visit_date") + ascending_nulls_last("source", "medium", "campaign"),
        ["visit_date", "source", "medium", "campaign"],
    )
    return picked.select(
        "visitor_id", "visit_date",
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )


def start_last_paid_touch(spark: SparkSession, folder: str, run: str, trigger=None) -> StreamingQuery:
    """Keep each visitor's last paid click; a late visit wins only if it ranks higher."""
    sessions = read_stream(spark, folder, "sessions")
    best = _session_pick(sessions.where(is_paid("medium")))
    return _start(best, run, _keeping(f"{run}/table"), trigger=trigger)


def stream_last_paid_touch(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "last_paid_touch")
    run_to_end(start_last_paid_touch(spark, folder, run))
    return newest_rows(spark, f"{run}/table", ["visitor_id"])


# ---------------------------------------------------------- campaign spend

def start_campaign_spend(spark: SparkSession, folder: str, run: str, trigger=None) -> StreamingQuery:
    """Running spend per day and campaign from both feeds, upserted by key."""
    ads = union_ads(read_stream(spark, folder, "vk_ads"), read_stream(spark, folder, "ya_ads"))
    spend = ads.groupBy(day("campaign_date").alias("campaign_day"), *UTM).agg(F.sum("daily_spent").alias("spent"))
    return _start(spend, run, _keeping(f"{run}/table"), trigger=trigger)


def stream_campaign_spend(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "campaign_spend")
    run_to_end(start_campaign_spend(spark, folder, run))
    return newest_rows(spark, f"{run}/table", ["campaign_day", *UTM])


# ------------------------------------------------- exact distinct visitors

def start_visitor_pairs(spark: SparkSession, folder: str, run: str, keys: list, where=None,
                        trigger=None) -> StreamingQuery:
    """Maintain one row per (keys, visitor) with its visit and paid-visit counts.

    Exact distinct counts over a stream are sums over this pair table: every
    pair is one visitor, and repeats only raise the pair's counts.
    """
    sessions = read_stream(spark, folder, "sessions")
    if where is not None:
        sessions = sessions.where(where)
    pairs = sessions.groupBy(*keys, "visitor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
    )
    key_names = pairs.columns[: len(keys)]
    return _start(pairs, run, _keeping(f"{run}/pairs"), trigger=trigger)


def stream_unique_visitors_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct visitors and visits per day and raw UTM, from the visit stream."""
    run = new_run_folder(spark, "unique_visitors_by_key")
    keys = [
        day("visit_date").alias("visit_day"), F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"),
    ]
    run_to_end(start_visitor_pairs(spark, folder, run, keys))
    return newest_rows(spark, f"{run}/pairs", ["visit_day", *UTM, "visitor_id"]).groupBy("visit_day", *UTM).agg(
        F.count("visitor_id").alias("visitors"), F.sum("visits").alias("visits")
    )


def stream_daily_organic_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct organic visitors per day from the visit stream."""
    run = new_run_folder(spark, "daily_organic_visitors")
    keys = [day("visit_date").alias("cam_date")]
    run_to_end(start_visitor_pairs(spark, folder, run, keys, where=F.col("medium") == ORGANIC_MEDIUM))
    return newest_rows(spark, f"{run}/pairs", ["cam_date", "visitor_id"]).groupBy("cam_date").agg(F.count("visitor_id").alias("organic_sessions"))


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, distinct visitors and paid visits per clock hour, late visits included."""
    run = new_run_folder(spark, "hourly_traffic")
    hour = F.expr(
        "make_timestamp_ntz(year(visit_date), month(visit_date), day(visit_date), hour(visit_date), 0, 0)"
    )
    keys = [hour.alias("window_start")]
    run_to_end(start_visitor_pairs(spark, folder, run, keys, where=F.col("visit_date").isNotNull()))
    return newest_rows(spark, f"{run}/pairs", ["window_start", "visitor_id"]).groupBy("window_start").agg(
        F.sum("visits").alias("visits"),
        F.count("visitor_id").alias("visitors"),
        F.sum("paid_visits").alias("paid_visits"),
    ).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "visits", "visitors", "paid_visits",
    )


# ------------------------------------------------------------ lead outcomes

def start_lead_outcomes(spark: SparkSession, folder: str, run: str, trigger=None) -> StreamingQuery:
    """One row per (creation day, lead_id): repeats of a lead change nothing."""
    leads = read_stream(spark, folder, "leads").where(
        F.col("lead_id").isNotNull() & F.col("created_at").isNotNull()
    )
    per_lead = leads.groupBy(day("created_at").alias("lead_day"), "lead_id").agg(
        F.max(is_purchase().cast("int")).alias("bought"), F.max("amount").alias("amount")
    )
    return _start(per_lead, run, _keeping(f"{run}/leads"), trigger=trigger)


def stream_lead_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Leads, purchases and revenue per creation day from the CRM lead stream."""
    run = new_run_folder(spark, "lead_outcomes_daily")
    run_to_end(start_lead_outcomes(spark, folder, run))
    bought = F.col("bought") == 1
    return newest_rows(spark, f"{run}/leads", ["lead_day", "lead_id"]).groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count(F.when(bought, F.lit(1))).alias("purchases"),
        F.sum(F.when(bought, F.coalesce("amount", F.lit(0))).otherwise(0)).cast("bigint").alias("revenue"),
    )


# ------------------------------------------------------------- deduplication

def start_dedupe_sessions(spark: SparkSession, folder: str, run: str, trigger=None) -> StreamingQuery:
    """Pass each distinct visit on once into an append-only Parquet table."""
    sessions = read_stream(spark, folder, "sessions")
    return (
        sessions.dropDuplicates()
        .writeStream.format("parquet")
        .option("path", f"{run}/table")
        .option("checkpointLocation", f"{run}/checkpoint")
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def stream_dedupe_sessions(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "dedupe_sessions")
    run_to_end(start_dedupe_sessions(spark, folder, run))
    return spark.read.parquet(f"{run}/table")


# -------------------------------------------------------------------- alerts

BOT_ALERT_VISITS = 50


def start_bot_alerts(spark: SparkSession, folder: str, run: str, threshold: int = BOT_ALERT_VISITS,
                     trigger=None) -> StreamingQuery:
    """Alert once when a visitor id passes ``threshold`` visits on one day.

    Counts per (visitor, day) live in the state store; each batch appends the
    pairs that crossed the threshold and were not alerted by earlier batches,
    and upserts the running count of alerted pairs.
    """
    sessions = read_stream(spark, folder, "sessions").where(
        F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    )
    counts = sessions.groupBy("visitor_id", day("visit_date").alias("visit_day")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    alerts_path, counts_path = f"{run}/alerts", f"{run}/counts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        over = batch.where(F.col("visits") > threshold)
        write_batch_partition(over, counts_path, batch_id)
        fresh = over.select("visitor_id", "visit_day")
        if path_exists(spark, alerts_path):
            earlier = spark.read.parquet(alerts_path).where(F.col("batch") < batch_id)
            fresh = fresh.join(earlier.select("visitor_id", "visit_day"), ["visitor_id", "visit_day"], "left_anti")
        write_batch_partition(fresh, alerts_path, batch_id)

    return _start(counts, run, on_batch, trigger=trigger)


def stream_bot_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts raised for visitor-days past fifty visits, with the final visit count."""
    run = new_run_folder(spark, "bot_alerts")
    run_to_end(start_bot_alerts(spark, folder, run))
    alerts = spark.read.parquet(f"{run}/alerts")
    counts = newest_rows(spark, f"{run}/counts", ["visitor_id", "visit_day"])
    return alerts.join(counts, ["visitor_id", "visit_day"], "inner").select(
        "visitor_id", "visit_day", F.col("visits").alias("visits_at_end")
    )


SPEND_KEY = ["utm_source", "utm_campaign"]


def start_spend_anomaly_alerts(spark: SparkSession, folder: str, run: str, days: int = 7, sigmas: int = 3,
                               trigger=None) -> StreamingQuery:
    """Alert once when a campaign day's spend departs from its previous week's.

    Spend per (day, source, campaign) lives in the state store.  Each batch
    upserts the totals it changed into the daily table, then re-tests only
    the days a change can move: the changed day and the ``days`` after it,
    whose baseline week now includes it.  The test reads the touched
    campaigns' daily series, one row per day, so a batch costs what it
    touches.  (day, campaign) pairs that fail the test and were not alerted
    by an earlier batch are appended with the figures seen at that moment.
    """
    ads = union_ads(read_stream(spark, folder, "vk_ads"), read_stream(spark, folder, "ya_ads"))
    spend = ads.groupBy(day("campaign_date").alias("day"), *SPEND_KEY).agg(F.sum("daily_spent").alias("spent"))
    keys = ["day", *SPEND_KEY]
    daily_path, alerts_path = f"{run}/daily", f"{run}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_partition(batch, daily_path, batch_id)
        reach = batch.select(
            F.explode(F.sequence(F.col("day"), F.date_add("day", days))).alias("day"), *SPEND_KEY
        ).distinct()
        series = null_safe_semi(newest_rows(spark, daily_path, keys), batch.select(*SPEND_KEY).distinct(), SPEND_KEY)
        fresh = null_safe_semi(flag_anomalies(series, days, sigmas), reach, keys)
        if path_exists(spark, alerts_path):
            earlier = spark.read.parquet(alerts_path).where(F.col("batch") < batch_id)
            fresh = null_safe_semi(fresh, earlier, keys, "left_anti")
        write_batch_partition(fresh, alerts_path, batch_id)
        batch.unpersist()

    return _start(spend, run, on_batch, trigger=trigger)


def read_spend_anomaly_alerts(spark: SparkSession, run: str) -> DataFrame:
    """The alerts raised so far, with the batch that raised each."""
    path = f"{run}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "day date, utm_source string, utm_campaign string, spent bigint, mean_7d double, "
                "std_7d double, alert_batch bigint"
        )
    return spark.read.parquet(path).withColumnRenamed("batch", "alert_batch").select(
        "day", *SPEND_KEY, "spent", "mean_7d", "std_7d", "alert_batch"
    )


def stream_spend_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on campaign days whose spend departs from the previous week, from both ad streams."""
    run = new_run_folder(spark, "spend_anomaly_alerts")
    run_to_end(start_spend_anomaly_alerts(spark, folder, run))
    return read_spend_anomaly_alerts(spark, run)


# ------------------------------------------------------------ attribution

def start_attributed_leads(spark: SparkSession, folder: str, run: str, trigger=None) -> StreamingQuery:
    """Maintain the last-paid-click attribution table as visits and leads stream in.

    One stream carries both inputs.  Each batch merges its paid visits into
    the click table, stores its leads, and rebuilds the attribution rows of
    every visitor the batch touched, replacing that visitor's earlier rows.
    """
    lead_cols = ["lead_id", "created_at", "amount", "closing_reason", "status_id"]
    visit_cols = ["visit_date", "source", "medium", "campaign"]
    sessions = read_stream(spark, folder, "sessions").where(is_paid("medium")).select(
        F.lit("visit").alias("kind"), "visitor_id", *visit_cols,
        *[F.lit(None).cast(t).alias(c) for c, t in
          zip(lead_cols, ["string", "timestamp_ntz", "bigint", "string", "bigint"])],
    )
    leads = read_stream(spark, folder, "leads").select(
        F.lit("lead").alias("kind"), "visitor_id",
        *[F.lit(None).cast(t).alias(c) for c, t in
          zip(visit_cols, ["timestamp_ntz", "string", "string", "string"])],
        *lead_cols,
    )
    clicks_path, leads_path, out_path = f"{run}/clicks", f"{run}/leads", f"{run}/table"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        visits = batch.where(F.col("kind") == "visit")
        new_leads = batch.where(F.col("kind") == "lead").select("visitor_id", *lead_cols)
        touched = batch.select("visitor_id").distinct()
        candidates = visits.select("visitor_id", *visit_cols)
        if path_exists(spark, clicks_path):
            known = null_safe_semi(newest_rows(spark, clicks_path, ["visitor_id"], batch_id), touched, ["visitor_id"])
            candidates = candidates.unionByName(known.select(
                "visitor_id", "visit_date",
                F.col("utm_source").alias("source"), F.col("utm_medium").alias("medium"),
                F.col("utm_campaign").alias("campaign"),
            ))
        clicks = _session_pick(candidates).checkpoint()
        write_batch_partition(clicks, clicks_path, batch_id)
        write_batch_partition(new_leads, leads_path, batch_id)
        all_leads = null_safe_semi(spark.read.parquet(leads_path).drop("batch"), touched, ["visitor_id"])
        write_batch_partition(leads_after_click(clicks, all_leads), out_path, batch_id)
        batch.unpersist()

    return _start(sessions.unionByName(leads), run, on_batch, mode="append", trigger=trigger)


def stream_attributed_leads(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "attributed_leads")
    run_to_end(start_attributed_leads(spark, folder, run))
    return newest_rows(spark, f"{run}/table", ["visitor_id"], large_groups=True).select(
        "visitor_id", "visit_date", *UTM, "lead_id", "created_at", "amount", "closing_reason", "status_id"
    )
