"""Learned models: purchase propensity of leads and an organic traffic forecast.

Both train with Spark MLlib, whose optimisers aggregate gradients across
partitions, so training grows with the cluster like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.functions.rules import LOST_STATUS, WON_STATUS, is_paid, is_purchase, wall_clock_micros
from clickcredit.operators.scan import keyed_running_sums
from clickcredit.operators.spend import pivot_spend, union_ads
from clickcredit.plans.organic import build_daily_organic_visitors
from clickcredit.session import checkpoint_dir
from clickcredit.sources.tables import load_tables

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 7


def holdout_flag(lead_id, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED):
    """Deterministic coin per lead id: the same lead is always in or out."""
    unit = F.pmod(F.xxhash64(F.lit(seed), lead_id), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < fraction


def lead_features(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per distinct lead with features known when the lead was created.

    Visit counts use only the visitor's visits at or before the lead: visits
    and leads of a visitor form one time-ordered stream (visits first at an
    equal instant) and skew-safe running sums give the counts at each lead.
    Outcome columns (amount, status, reason) are kept only for the label.
    """
    distinct = (
        leads.where(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(*[F.max(c).alias(c) for c in leads.columns if c != "lead_id"])
    )
    visits = (
        sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", "visit_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(is_paid("medium"), F.lit(1))).alias("paid"),
            F.count(F.when(F.col("medium") == "organic", F.lit(1))).alias("organic"),
        )
    )
    null_text = F.lit(None).cast("string")
    events = visits.select(
        "visitor_id", F.col("visit_date").alias("at"), F.lit(0).alias("kind"), null_text.alias("lead_id"),
        "n", "paid", "organic",
    ).unionByName(
        distinct.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
            "visitor_id", F.col("created_at").alias("at"), F.lit(1).alias("kind"), "lead_id",
            F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("paid"), F.lit(0).cast("long").alias("organic"),
        )
    )
    counted = keyed_running_sums(
        events, "visitor_id", [F.col("at"), F.col("kind"), F.col("lead_id")],
        {"visits_before": F.col("n"), "paid_before": F.col("paid"), "organic_before": F.col("organic")},
    ).where(F.col("kind") == 1)
    first = visits.groupBy("visitor_id").agg(F.min("visit_date").alias("_first_visit"))
    features = distinct.join(counted.select("lead_id", "visits_before", "paid_before", "organic_before"), "lead_id", "left")
    features = features.join(first, "visitor_id", "left")
    gap = (wall_clock_micros("created_at") - wall_clock_micros("_first_visit")).cast("double") / 86_400_000_000
    return features.select(
        "lead_id",
        F.coalesce("learning_format", F.lit("(none)")).alias("format"),
        F.coalesce("visits_before", F.lit(0)).cast("double").alias("visits_before"),
        F.coalesce("paid_before", F.lit(0)).cast("double").alias("paid_before"),
        F.coalesce("organic_before", F.lit(0)).cast("double").alias("organic_before"),
        F.when((F.col("visits_before") > 0) & (gap >= 0), F.log1p(gap)).otherwise(-1.0).alias("log_days_since_first"),
        (F.coalesce("visits_before", F.lit(0)) > 0).cast("double").alias("has_visit"),
        F.log1p(F.coalesce("visits_before", F.lit(0)).cast("double")).alias("log_visits"),
        F.coalesce(F.hour("created_at"), F.lit(0)).cast("double").alias("hour"),
        F.coalesce(F.weekday("created_at"), F.lit(0)).cast("double").alias("weekday"),
        F.col("status_id").isin(WON_STATUS, LOST_STATUS).alias("closed"),
        is_purchase().cast("double").alias("label"),
    )


def build_purchase_propensity_model(sessions: DataFrame, leads: DataFrame, rounds: int = 60,
                                    step: float = 0.1) -> DataFrame:
    """Score every distinct lead's chance of becoming a purchase.

    Trains gradient-boosted trees on closed leads outside a deterministic
    holdout fifth (chosen by lead id before training) and scores all leads.
    Without a closed lead to learn from, every lead scores one half.
    """
    checkpoint_dir(sessions.sparkSession)
    # Index fitting, every boosting round and the scoring read the features;
    # writing them once to the shared checkpoint folder keeps the visit
    # history from being re-joined for each pass.
    features = (
        lead_features(sessions, leads)
        .withColumn("holdout", F.col("closed") & holdout_flag(F.col("lead_id")))
        .checkpoint(eager=True)
    )
    numeric = ["visits_before", "paid_before", "organic_before", "log_days_since_first", "has_visit",
               "log_visits", "hour"]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["format", "weekday"], outputCols=["format_ix", "weekday_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["format_ix", "weekday_ix"], outputCols=["format_vec", "weekday_vec"],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=["format_vec", "weekday_vec", *numeric], outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds, maxDepth=4, stepSize=step, seed=11),
        ]
    )
    training = features.where(F.col("closed") & ~F.col("holdout"))
    if training.isEmpty():
        return features.select("lead_id", F.lit(0.5).alias("probability"), F.coalesce("holdout", F.lit(False)).alias("holdout"))
    model = pipeline.fit(training)
    scored = model.transform(features)
    return scored.select(
        "lead_id",
        vector_to_array("probability")[1].alias("probability"),
        F.coalesce(F.col("holdout"), F.lit(False)).alias("holdout"),
    )


def purchase_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every lead's chance of becoming a purchase from its format and earlier visits."""
    t = load_tables(spark, folder, "sessions", "leads")
    return build_purchase_propensity_model(t.sessions, t.leads)


def build_organic_traffic_forecast(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                                   horizon: int = 14, planning_days: int = 14) -> DataFrame:
    """Forecast daily organic visitors for the next ``horizon`` days.

    A linear model of weekday, trend and same-day total spend is fitted to the
    daily history (one row per day).  Planned spend for each future day is
    the mean daily spend of the last ``planning_days`` days of history.
    Forecasts below zero are cut to zero.  The history ends on the last day that
    the ad feeds cover (without ads, of the visits): they are dated by the platforms, so a visit stamped
    ahead by a wrong client clock cannot move its end.  Every day up to then
    counts, however quiet.
    """
    daily = build_daily_organic_visitors(sessions).where(F.col("cam_date").isNotNull())
    spend = pivot_spend(union_ads(vk_ads, ya_ads)).select(F.col("cam_date").alias("spend_date"), "total_spent")
    last = F.coalesce(spend.agg(F.max("spend_date")).scalar(), daily.agg(F.max("cam_date")).scalar())
    organic = daily.where(F.col("cam_date") <= last)
    history = organic.join(spend, F.col("cam_date") == F.col("spend_date"), "left").select(
        "cam_date", F.col("organic_sessions").cast("double").alias("label"),
        F.coalesce("total_spent", F.lit(0)).cast("double").alias("spend"),
    )
    recent = history.withColumn("_last", last)
    plan = recent.where(F.datediff("_last", "cam_date") < planning_days).agg(
        F.avg("spend").alias("planned"), F.max("_last").alias("_last")
    )
    future = plan.select(
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("cam_date"),
        F.col("planned").alias("spend"),
    ).withColumn("label", F.lit(None).cast("double"))

    def prepare(df: DataFrame) -> DataFrame:
        return df.withColumn("trend", F.datediff("cam_date", F.lit("2000-01-01").cast("date")).cast("double")).withColumn(
            "weekday", F.weekday("cam_date").cast("double")
        )

    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True),
            VectorAssembler(inputCols=["weekday_vec", "trend", "spend"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1),
        ]
    )
    model = pipeline.fit(prepare(history))
    return model.transform(prepare(future)).select(
        "cam_date",
        F.col("spend").alias("planned_spend"),
        F.greatest(F.lit(0.0), F.col("prediction")).alias("organic_forecast"),
    )


def organic_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily organic visitors for the next two weeks from history and planned spend."""
    t = load_tables(spark, folder, "sessions", "vk_ads", "ya_ads")
    return build_organic_traffic_forecast(t.sessions, t.vk_ads, t.ya_ads)

