"""The daily campaign table kept current as visits, leads and spend arrive.

Visits, leads and ad rows arrive as one file stream; each micro-batch is
committed with the stream's offsets, so a stop at any point resumes with no
lost or doubled input.  A new paid click can move a visitor, with all its
leads, out of an earlier day's group, so each batch rebuilds every click day
its rows can touch:

1. each touched visitor's best paid click is picked from the batch and from the
   clicks that earlier batches stored, and written with the batch's leads and
   spend rows to folders of the batch's own;
2. the table is rebuilt for the days of the old clicks, the new clicks and the
   batch's spend, and those day partitions are overwritten.

A replayed batch reads only what earlier batches stored, so it finds the same
days and writes the same rows.  Each rebuilt day also gets one marker row, which
readers drop, so a day left with no group is overwritten like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickcredit.functions.rules import day, is_paid
from clickcredit.operators.attribution import leads_after_click
from clickcredit.operators.spend import campaign_spend
from clickcredit.plans.campaign import attributed_outcomes
from clickcredit.sources.schemas import ADS, LEADS, SESSIONS
from clickcredit.streaming.io import (
    new_run_folder,
    newest_rows,
    null_safe_semi,
    path_exists,
    read_stream,
    run_to_end,
    write_batch_partition,
)
from clickcredit.streaming.jobs import AVAILABLE_NOW, _session_pick

UTM = ["utm_source", "utm_medium", "utm_campaign"]
OUTPUT_COLUMNS = ["visit_date", "visitors_count", *UTM, "total_cost", "leads_count", "purchases_count", "revenue"]


_PARTS = (("s_", "sessions", SESSIONS), ("l_", "leads", LEADS), ("a_", "vk_ads", ADS), ("a_", "ya_ads", ADS))
_KINDS = {"sessions": "visit", "leads": "lead", "vk_ads": "spend", "ya_ads": "spend"}


def _tagged_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions, leads and both ad feeds as one stream of rows tagged by kind.

    Each table's columns carry a prefix (s_, l_, a_); the other tables'
    columns are NULL on its rows.
    """
    layout = [("s_", SESSIONS), ("l_", LEADS), ("a_", ADS)]
    streams = []
    for prefix, name, schema in _PARTS:
        df = read_stream(spark, folder, name, max_files_per_trigger)
        cols = [
            (F.col(f.name) if p == prefix else F.lit(None).cast(f.dataType)).alias(f"{p}{f.name}")
            for p, sch in layout
            for f in sch.fields
        ]
        streams.append(df.select(F.lit(_KINDS[name]).alias("kind"), *cols))
    out = streams[0]
    for other in streams[1:]:
        out = out.unionByName(other)
    return out


def _unprefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(c[len(prefix):]) for c in df.columns if c.startswith(prefix)])


def _as_session_rows(clicks: DataFrame) -> DataFrame:
    return clicks.select(
        "visitor_id", "visit_date", F.col("utm_source").alias("source"),
        F.col("utm_medium").alias("medium"), F.col("utm_campaign").alias("campaign"),
    )


def start_incremental_campaign_daily(spark: SparkSession, folder: str, run: str, trigger=None,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start maintaining the daily campaign table under ``run`` from the tables in ``folder``."""
    clicks_path, leads_path, spend_path = f"{run}/clicks", f"{run}/leads", f"{run}/spend"
    out_path = f"{run}/table"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Only paid visits count, without page and content: the batch is held in memory and read again by whole partitions.
        wanted = (F.col("kind") != "visit") | is_paid("s_medium")
        batch = batch.where(wanted).drop("s_landing_page", "s_content").persist()
        visits = _unprefix(batch.where(F.col("kind") == "visit"), "s_")
        new_leads = _unprefix(batch.where(F.col("kind") == "lead"), "l_")
        new_spend = _unprefix(batch.where(F.col("kind") == "spend"), "a_")
        touched = visits.select("visitor_id").unionByName(new_leads.select("visitor_id")).distinct()
        earlier = _session_pick(visits.limit(0))
        if path_exists(spark, clicks_path):
            earlier = newest_rows(spark, clicks_path, ["visitor_id"], batch_id)
        known = null_safe_semi(earlier, touched, ["visitor_id"])
        best = _session_pick(
            visits.select("visitor_id", "visit_date", "source", "medium", "campaign").unionByName(_as_session_rows(known))
        )
        write_batch_partition(best, clicks_path, batch_id)
        best = spark.read.schema(best.schema).parquet(f"{clicks_path}/batch={batch_id}")
        days = (
            known.select(day("visit_date").alias("day"))
            .unionByName(best.select(day("visit_date").alias("day")))
            .unionByName(new_spend.select(day("campaign_date").alias("day")))
            .distinct()
            .checkpoint(eager=True)
        )
        write_batch_partition(new_leads, leads_path, batch_id)
        write_batch_partition(new_spend, spend_path, batch_id)
        batch.unpersist()

        untouched = null_safe_semi(earlier, best, ["visitor_id"], "left_anti")
        clicks = best.unionByName(untouched).join(days, day("visit_date").eqNullSafe(days["day"]), "left_semi")
        leads = null_safe_semi(spark.read.parquet(leads_path).drop("batch"), clicks, ["visitor_id"])
        outcomes = attributed_outcomes(leads_after_click(clicks, leads))
        spend = campaign_spend(spark.read.parquet(spend_path).drop("batch")).select(
            F.col("campaign_day").alias("_day"), *[F.col(c).alias(f"_{c}") for c in UTM], F.col("spent").alias("total_cost")
        )
        cond = F.col("visit_date") == F.col("_day")
        for c in UTM:
            cond = cond & (F.col(c) == F.col(f"_{c}"))
        rows = outcomes.join(spend, cond, "left").select(*OUTPUT_COLUMNS).withColumn("_marker", F.lit(False))
        markers = days.select(
            F.col("day").alias("visit_date"),
            *[F.lit(None).cast("string" if c in UTM else "bigint").alias(c) for c in OUTPUT_COLUMNS[1:]],
            F.lit(True).alias("_marker"),
        )
        rebuilt = rows.unionByName(markers).withColumn("day", F.col("visit_date"))
        (
            rebuilt.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(out_path)
        )

    return (
        _tagged_stream(spark, folder, max_files_per_trigger)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{run}/checkpoint")
        .foreachBatch(on_batch)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_campaign_daily(spark: SparkSession, run: str) -> DataFrame:
    """The maintained table, without the markers of emptied days."""
    return spark.read.parquet(f"{run}/table").where(~F.col("_marker")).select(*OUTPUT_COLUMNS)


def incremental_campaign_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily campaign table over the input in ``folder`` and return it."""
    run = new_run_folder(spark, "incremental_campaign_daily")
    run_to_end(start_incremental_campaign_daily(spark, folder, run))
    return read_campaign_daily(spark, run)
