"""One scheduled refresh that rebuilds every dashboard output.

The dashboard shows the daily funnel of the campaigns that spent money and
the unit costs per source drawn from it; how long leads take to arrive (the
delay histogram, its 100 equal-count buckets, days to convert and the
cumulative lead curve); and organic traffic beside ad spend with the
correlations between them.

Three pieces feed everything: the delay histogram, the funnel and the daily
organic-against-spend series.  Each is computed once from the raw tables and
written; the outputs built on it read the written table, so a refresh scans
each raw table only for the pieces that need it, and a lost executor re-runs
a task of one write instead of the whole lineage.  The histogram has one row
per distinct delay and the series one row per day, so what is derived from
them stays small however large the tables grow.

Every output goes to ``<out>/<name>``, and ``out`` must be a new folder per
refresh (a dated folder, say): a refresh never writes over an earlier one.
The manifest (output, path, rows) is written last, so a refresh cut off half
way is recognised by its missing manifest and readers keep using the previous
complete one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.operators.conversion import delay_buckets_from_histogram, first_touch_per_lead, running_total
from clickcredit.operators.conversion import delay_histogram as histogram_of
from clickcredit.plans.campaign import build_campaign_funnel, build_unit_costs
from clickcredit.plans.organic import build_organic_vs_spend, build_spend_correlation
from clickcredit.session import checkpoint_dir
from clickcredit.sources.tables import load_tables
from clickcredit.streaming.io import path_exists

MANIFEST = "_manifest"


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _days_to_convert(histogram: DataFrame, bucket: int = 90, n: int = 100) -> DataFrame:
    chosen = delay_buckets_from_histogram(histogram, n, count_col="rows").where(F.col("bucket") == bucket)
    return chosen.agg(F.round(F.max("mean_day_dif")).cast("double").alias("days"))


def _cumulative_leads(histogram: DataFrame) -> DataFrame:
    return running_total(histogram, "day_dif", "leads", "leads_cumulative").select(
        "day_dif", F.col("leads_cumulative").cast("bigint").alias("leads_cumulative")
    )


def refresh_dashboard(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Rebuild every dashboard output from the raw tables in ``folder`` under ``out``.

    Returns the manifest: one row per output with its path and row count.
    The delay histogram keeps the row of leads without an id, which days to
    convert and the cumulative curve count; the plain histogram and buckets
    drop it, exactly as their standalone reports do.
    """
    out = out.rstrip("/")
    if path_exists(spark, out):
        raise FileExistsError(f"{out} already exists; give each refresh a new folder")
    t = load_tables(spark, folder)
    written: dict[str, DataFrame] = {}

    histogram = _write(
        spark, histogram_of(first_touch_per_lead(t.sessions, t.leads, keep_null_lead=True)), f"{out}/_delays"
    )
    funnel = _write(spark, build_campaign_funnel(t.sessions, t.leads, t.vk_ads, t.ya_ads), f"{out}/campaign_funnel")
    series = _write(spark, build_organic_vs_spend(t.sessions, t.vk_ads, t.ya_ads), f"{out}/organic_vs_spend")
    written["campaign_funnel"] = funnel
    written["organic_vs_spend"] = series

    derived = {
        "unit_costs": build_unit_costs(funnel),
        "delay_histogram": histogram.where(F.col("leads") > 0).select("day_dif", "leads"),
        "delay_buckets": delay_buckets_from_histogram(histogram.where(F.col("leads") > 0), count_col="leads"),
        "days_to_convert": _days_to_convert(histogram),
        "cumulative_leads": _cumulative_leads(histogram),
        "spend_correlation": build_spend_correlation(series),
    }
    for name, df in derived.items():
        written[name] = _write(spark, df, f"{out}/{name}")

    manifest = spark.createDataFrame(
        [(name, f"{out}/{name}", df.count()) for name, df in written.items()],
        "output string, path string, rows bigint",
    )
    return _write(spark, manifest.coalesce(1), f"{out}/{MANIFEST}")


def read_dashboard_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One output of a complete refresh under ``out``; refuses a refresh without manifest."""
    manifest = spark.read.parquet(f"{out.rstrip('/')}/{MANIFEST}")
    paths = [r.path for r in manifest.where(F.col("output") == name).select("path").collect()]
    if not paths:
        raise KeyError(f"no dashboard output {name!r} in {out}")
    return spark.read.parquet(paths[0])


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run one dashboard refresh into a new folder of the shared checkpoint folder."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/dashboard/{uuid.uuid4().hex}"
    return refresh_dashboard(spark, folder, out)
