"""Streaming jobs: input arriving in pieces, restarts, and replayed batches.

Input tables are written as folders of part files that grow between runs;
each run drains what has arrived (availableNow) and must leave the same
table as the batch report over everything seen so far.
"""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from clickcredit.plans import campaign, spending
from clickcredit.streaming import incremental, jobs
from clickcredit.streaming.io import run_to_end

TABLES = ("sessions", "leads", "vk_ads", "ya_ads")


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def source(spark, data_root):
    return {t: spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in TABLES}


def arrive(source, folder, part: int, parts: int):
    """Append the ``part``-th of ``parts`` slices of every table as new files."""
    for name, df in source.items():
        piece = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part)
        piece.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def seen(spark, folder):
    return campaign.load_tables(spark, folder)


def test_incremental_campaign_daily_over_three_arrivals_with_a_replay(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    for part in range(3):
        arrive(source, folder, part, 3)
        run_to_end(incremental.start_incremental_campaign_daily(spark, folder, run))
        t = seen(spark, folder)
        expected = campaign.build_campaign_daily(t.sessions, t.leads, t.vk_ads, t.ya_ads)
        assert same_rows(incremental.read_campaign_daily(spark, run), expected)
    # Forget the last commit: the restart replays that batch over the same input.
    commits = os.path.join(run, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.rename(os.path.join(commits, name), os.path.join(scratch_dir, f"commit-{uuid.uuid4().hex}"))
    run_to_end(incremental.start_incremental_campaign_daily(spark, folder, run))
    assert same_rows(incremental.read_campaign_daily(spark, run), expected)
    # Running again with nothing new changes nothing.
    run_to_end(incremental.start_incremental_campaign_daily(spark, folder, run))
    assert same_rows(incremental.read_campaign_daily(spark, run), expected)


def test_stream_attributed_leads_with_leads_before_visits(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    leads_first = {"leads": source["leads"], "sessions": source["sessions"]}
    leads_first["leads"].coalesce(1).write.parquet(os.path.join(folder, "leads.parquet"))
    source["sessions"].limit(0).write.parquet(os.path.join(folder, "sessions.parquet"))
    run_to_end(jobs.start_attributed_leads(spark, folder, run))
    source["sessions"].coalesce(1).write.mode("append").parquet(os.path.join(folder, "sessions.parquet"))
    run_to_end(jobs.start_attributed_leads(spark, folder, run))
    got = spark.read.parquet(f"{run}/table").drop("bucket")
    t = campaign.load_tables(spark, folder, "sessions", "leads")
    assert same_rows(got, campaign.build_attributed_leads(t.sessions, t.leads))


def test_stream_campaign_spend_counts_late_rows_once(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    for part in range(2):
        arrive({k: source[k] for k in ("vk_ads", "ya_ads")}, folder, part, 2)
        run_to_end(jobs.start_campaign_spend(spark, folder, run))
    got = spark.read.parquet(f"{run}/table").drop("bucket")
    assert same_rows(got, campaign.campaign_spend(spark, folder))


def test_stream_bot_alerts_fire_once_per_visitor_day(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    for part in range(3):
        arrive({"sessions": source["sessions"]}, folder, part, 3)
        run_to_end(jobs.start_bot_alerts(spark, folder, run, threshold=5))
    alerts = spark.read.parquet(f"{run}/alerts")
    assert alerts.groupBy("visitor_id", "visit_day").count().where("count > 1").count() == 0
    sessions = spark.read.parquet(os.path.join(folder, "sessions.parquet"))
    expected = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", F.to_date("visit_date").alias("visit_day")).count().where("count > 5")
        .select("visitor_id", "visit_day")
    )
    assert same_rows(alerts.select("visitor_id", "visit_day"), expected)


def test_stream_dedupe_emits_each_visit_once_across_runs(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    for part in range(2):
        arrive({"sessions": source["sessions"]}, folder, part, 2)
        run_to_end(jobs.start_dedupe_sessions(spark, folder, run))
    # Rows already emitted arrive again later as a repeat file.
    source["sessions"].coalesce(1).write.mode("append").parquet(os.path.join(folder, "sessions.parquet"))
    run_to_end(jobs.start_dedupe_sessions(spark, folder, run))
    got = spark.read.parquet(f"{run}/table")
    assert same_rows(got, source["sessions"].distinct())


def test_stream_spend_anomaly_alerts_match_the_batch_report_at_every_arrival(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    keys = ["day", "utm_source", "utm_campaign"]
    flagged = set()
    for part in range(3):
        arrive({k: source[k] for k in ("vk_ads", "ya_ads")}, folder, part, 3)
        run_to_end(jobs.start_spend_anomaly_alerts(spark, folder, run, sigmas=2))
        t = campaign.load_tables(spark, folder, "vk_ads", "ya_ads")
        now = spending.build_spend_anomalies(t.vk_ads, t.ya_ads, sigmas=2).select(*keys).collect()
        flagged |= {tuple(r) for r in now}
    alerts = [tuple(r) for r in jobs.read_spend_anomaly_alerts(spark, run).select(*keys).collect()]
    assert alerts
    assert len(alerts) == len(set(alerts))
    # A pair is alerted exactly when it failed the test after some arrival.
    assert set(alerts) == flagged


def test_stream_spend_anomaly_alerts_in_one_batch_equal_the_report(spark, source, scratch_dir):
    folder, run = os.path.join(scratch_dir, "input"), os.path.join(scratch_dir, "run")
    arrive({k: source[k] for k in ("vk_ads", "ya_ads")}, folder, 0, 1)
    run_to_end(jobs.start_spend_anomaly_alerts(spark, folder, run, sigmas=2))
    t = campaign.load_tables(spark, folder, "vk_ads", "ya_ads")
    expected = spending.build_spend_anomalies(t.vk_ads, t.ya_ads, sigmas=2)
    assert same_rows(jobs.read_spend_anomaly_alerts(spark, run).drop("alert_batch"), expected)
