"""Cleaning and checking the raw inputs before analysis.

Jobs here deduplicate double-fired visits and re-exported leads, tag the two
spend feeds into one table, list raw UTM spellings that would split a
campaign, flag bot visitor ids, and count rows failing each load check.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions.rules import ORGANIC_MEDIUM, day, is_paid, normalized_text, page_of
from clickcredit.operators.hygiene import count_copies, differs_from_normalized, replicate
from clickcredit.operators.spend import tag_platforms
from clickcredit.session import checkpoint_dir
from clickcredit.sources.export import write_table
from clickcredit.sources.schemas import TABLE_SCHEMAS
from clickcredit.sources.tables import load_tables, read_leads, read_sessions, read_table

BOT_MAX_DAILY_VISITS = 50


# ------------------------------------------------------------------- repeats

def build_dedupe_sessions(sessions: DataFrame) -> DataFrame:
    """One row per distinct visit (all columns, NULL equal to NULL) with its repeat count."""
    return count_copies(sessions, "repeats")


def dedupe_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions without exact repeats, for analyses that must not count a double fire twice."""
    return build_dedupe_sessions(read_sessions(spark, folder))


def build_dedupe_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id; copies of a lead are equal in every column."""
    others = [c for c in leads.columns if c != "lead_id"]
    return leads.groupBy("lead_id").agg(
        *[F.max(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select("lead_id", "visitor_id", "amount", "created_at", "closing_reason", "status_id",
             "learning_format", "copies")


def dedupe_leads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CRM lead, removing repeated exports of the same lead."""
    return build_dedupe_leads(read_leads(spark, folder))


def write_deduplicated(spark: SparkSession, folder: str, out_folder: str) -> None:
    """Write deduplicated sessions and leads as Parquet tables under ``out_folder``."""
    write_table(dedupe_sessions(spark, folder), f"{out_folder}/sessions_deduplicated")
    write_table(dedupe_leads(spark, folder), f"{out_folder}/leads_deduplicated")


def unified_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Both ad feeds as one table tagged by platform, every input row kept."""
    t = load_tables(spark, folder, "vk_ads", "ya_ads")
    return tag_platforms(t.vk_ads, t.ya_ads).select(
        "platform", "ad_id", "campaign_id", "campaign_name", "utm_source", "utm_medium",
        "utm_campaign", "utm_content", "campaign_date", "campaign_day", "daily_spent",
    )


# ---------------------------------------------------------------- UTM variants

def build_utm_variant_audit(sessions: DataFrame) -> DataFrame:
    """Raw (source, medium, campaign) values that change when trimmed and lower-cased."""
    parts = ("source", "medium", "campaign")
    variant = reduce(lambda a, b: a | b, [differs_from_normalized(c) for c in parts])
    return (
        sessions.where(variant)
        .groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors"))
        .select(*parts, *[normalized_text(c).alias(f"norm_{c}") for c in parts], "visits", "visitors")
    )


def utm_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    return build_utm_variant_audit(read_sessions(spark, folder))


# ----------------------------------------------------------------------- bots

def visitor_day_counts(sessions: DataFrame) -> DataFrame:
    """Visits and paid visits per visitor and day (NULL day kept), pre-aggregated."""
    return sessions.where(F.col("visitor_id").isNotNull()).groupBy(
        "visitor_id", day("visit_date").alias("visit_day")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_visits"),
    )


def build_bot_visitor_flags(sessions: DataFrame, max_daily: int = BOT_MAX_DAILY_VISITS) -> DataFrame:
    """Visitor ids with more than ``max_daily`` visits on some day."""
    per_day = visitor_day_counts(sessions)
    dated = F.col("visit_day").isNotNull()
    return (
        per_day.groupBy("visitor_id")
        .agg(
            F.max(F.when(dated, F.col("visits"))).alias("max_daily_visits"),
            F.count(F.when(dated, F.lit(1))).alias("active_days"),
            F.sum("visits").alias("total_visits"),
            F.sum("paid_visits").alias("paid_visits"),
        )
        .where(F.col("max_daily_visits") > max_daily)
    )


def bot_visitor_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor ids whose visits on a single day go beyond human behaviour."""
    return build_bot_visitor_flags(read_sessions(spark, folder))


def build_bot_traffic_share_daily(sessions: DataFrame, max_daily: int = BOT_MAX_DAILY_VISITS) -> DataFrame:
    """Daily visits and paid clicks, and the part of them from flagged bot ids.

    Works on per-visitor-day counts, so the bot's raw visits are never joined.
    """
    dated = sessions.where(F.col("visit_date").isNotNull())
    totals = dated.groupBy(day("visit_date").alias("visit_day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid_clicks"),
    )
    bots = build_bot_visitor_flags(sessions, max_daily).select("visitor_id")
    bot_days = (
        visitor_day_counts(dated)
        .join(bots, "visitor_id", "left_semi")
        .groupBy("visit_day")
        .agg(F.sum("visits").alias("bot_visits"), F.sum("paid_visits").alias("bot_paid_clicks"))
    )
    return totals.join(bot_days, "visit_day", "left").select(
        "visit_day",
        "visits",
        F.coalesce("bot_visits", F.lit(0)).cast("bigint").alias("bot_visits"),
        "paid_clicks",
        F.coalesce("bot_paid_clicks", F.lit(0)).cast("bigint").alias("bot_paid_clicks"),
        (F.coalesce("bot_visits", F.lit(0)) / F.col("visits")).alias("bot_share"),
    )


def bot_traffic_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    return build_bot_traffic_share_daily(read_sessions(spark, folder))


# --------------------------------------------------------------- curated visits

def build_curated_visits(sessions: DataFrame, max_daily: int = BOT_MAX_DAILY_VISITS) -> DataFrame:
    """One row per dated visit: page without its query, tags trimmed and in lower case, channel, and a bot flag.

    Visits that agree after cleaning are one.  Bots are judged by the raw visits, repeats included.
    """
    tags = {"utm_source": "source", "utm_medium": "medium", "utm_campaign": "campaign", "utm_content": "content"}
    visits = sessions.where("visit_date is not null").select(
        "visitor_id", "visit_date", page_of().alias("page"), *(F.nullif(normalized_text(c), F.lit("")).alias(tag) for tag, c in tags.items())
    ).distinct()
    bots = build_bot_visitor_flags(sessions, max_daily).select("visitor_id", F.lit(True).alias("bot"))
    channel = F.when(is_paid("utm_medium"), "paid").when(F.col("utm_medium") == ORGANIC_MEDIUM, "organic").otherwise("other")
    return visits.join(bots, "visitor_id", "left").select(
        "visitor_id", "visit_date", "page", *tags, channel.alias("channel"), F.coalesce("bot", F.lit(False)).alias("is_bot")
    )


def write_curated_visits(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write clean visits, and visits without a time as they came, to two tables; returns the clean ones."""
    sessions = read_sessions(spark, folder)
    write_table(sessions.where("visit_date is null"), f"{out_folder}/quarantine", mode="errorifexists")
    write_table(build_curated_visits(sessions), f"{out_folder}/visits", mode="errorifexists")
    return spark.read.parquet(f"{out_folder}/visits")


def curated_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One clean visit table for later analyses, in a new run folder, ``curated-<id>``, of the shared checkpoint folder."""
    return write_curated_visits(spark, folder, f"{checkpoint_dir(spark).rstrip('/')}/curated-{uuid.uuid4()}")


# ---------------------------------------------------------------- load checks

def _checks(table: str) -> dict:
    """Row-level checks of one raw table, as name -> failing-row predicate."""
    if table == "sessions":
        return {
            "null_visitor_id": F.col("visitor_id").isNull(),
            "null_visit_date": F.col("visit_date").isNull(),
            "medium_variant": differs_from_normalized("medium"),
        }
    if table == "leads":
        return {
            "null_visitor_id": F.col("visitor_id").isNull(),
            "null_lead_id": F.col("lead_id").isNull(),
            "negative_amount": F.coalesce(F.col("amount") < 0, F.lit(False)),
        }
    return {
        "null_utm_campaign": F.col("utm_campaign").isNull(),
        "negative_spend": F.coalesce(F.col("daily_spent") < 0, F.lit(False)),
    }


_CHECK_ORDER = {
    "sessions": ("null_visitor_id", "null_visit_date", "repeated_row", "medium_variant"),
    "leads": ("null_visitor_id", "null_lead_id", "repeated_row", "negative_amount"),
    "vk_ads": ("repeated_row", "null_utm_campaign", "negative_spend"),
    "ya_ads": ("repeated_row", "null_utm_campaign", "negative_spend"),
}


def check_counts(df: DataFrame, table: str) -> DataFrame:
    """Failing rows per check of one table, in one pass over its distinct rows.

    Grouping by every column gives each distinct row with its copy count;
    row checks are weighted by that count and repeats are count - 1.
    """
    checks = _checks(table)
    copies = count_copies(df)
    sums = copies.agg(
        *[F.sum(F.when(pred, F.col("copies")).otherwise(0)).alias(name) for name, pred in checks.items()],
        F.sum(F.col("copies") - 1).alias("repeated_row"),
        F.sum("copies").alias("total_rows"),
    )
    order = _CHECK_ORDER[table]
    stacked = F.expr(
        "stack({}, {})".format(len(order), ", ".join(f"'{c}', `{c}`" for c in order))
    ).alias("check", "failing_rows")
    return sums.select(
        F.lit(table).alias("table_name"),
        stacked,
        "total_rows",
    ).select(
        "table_name",
        "check",
        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def input_check_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each raw table with its declared schema and count rows failing each check.

    Reading raises :class:`clickcredit.sources.tables.SchemaMismatch` when a
    table does not carry the declared columns and types.
    """
    frames = [check_counts(read_table(spark, folder, name), name) for name in TABLE_SCHEMAS]
    return reduce(DataFrame.unionByName, frames)


def quarantined_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows failing any check, each with the names of the checks it fails.

    Of a group of identical rows the first copy passes the repeat check and
    the others fail it; copies are regenerated from counts in chunks.
    """
    checks = _checks(table)
    copies = count_copies(df)
    failed = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in checks.items()]), lambda x: x.isNotNull()
    )
    flagged = copies.withColumn("_failed", failed)
    with_checks = flagged.where(F.size("_failed") > 0).select(
        *df.columns, F.col("copies").alias("_times"), F.col("_failed").alias("failed_checks")
    )
    first_copies = with_checks.withColumn("_times", F.lit(1))
    extra = flagged.where(F.col("copies") > 1).select(
        *df.columns,
        (F.col("copies") - 1).alias("_times"),
        F.array_union(F.col("_failed"), F.array(F.lit("repeated_row"))).alias("failed_checks"),
    )
    return replicate(first_copies.unionByName(extra), "_times")


def write_quarantine(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Write failing rows per table under ``out_folder`` and the counts beside them."""
    for name in TABLE_SCHEMAS:
        write_table(quarantined_rows(read_table(spark, folder, name), name), f"{out_folder}/quarantine/{name}", mode="errorifexists")
    write_table(input_check_counts(spark, folder), f"{out_folder}/check_counts", mode="errorifexists")
    return spark.read.parquet(f"{out_folder}/check_counts")


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Set failing rows of each raw table aside and return how many rows fail each check.

    The quarantine tables and the counts go to a new run folder,
    ``validated-<id>``, in the shared checkpoint folder.
    """
    return write_quarantine(spark, folder, f"{checkpoint_dir(spark).rstrip('/')}/validated-{uuid.uuid4()}")
