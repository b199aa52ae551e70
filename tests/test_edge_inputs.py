"""Quiet days, wrong clocks, very large sums and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from clickcredit.operators.multitouch import DECAY_BLOCK, time_decay_credit
from clickcredit.plans.hygiene import write_quarantine
from clickcredit.plans.models import build_organic_traffic_forecast, build_purchase_propensity_model
from clickcredit.plans.spending import flag_anomalies
from clickcredit.sources.schemas import ADS, LEADS, SESSIONS
from clickcredit.streaming.io import newest_rows, write_batch_partition


def _organic(day: dt.datetime, visitors: int) -> list[tuple]:
    return [(f"{day:%m%d}-{i}", day, "https://school.example/", "google", "organic", None, None) for i in range(visitors)]


def test_forecast_starts_after_the_last_covered_day_however_quiet(spark):
    days = [dt.datetime(2024, 4, 1) + dt.timedelta(days=n) for n in range(28)]
    visits = [row for d in days for row in _organic(d, 5 if d == days[-1] else 100)]
    stray = _organic(dt.datetime(2025, 4, 28), 1)
    ads = spark.createDataFrame([(1, 1, "a", "vk", "cpc", "a", None, d, 10) for d in days], ADS)
    plain, moved = (
        build_organic_traffic_forecast(spark.createDataFrame(rows, SESSIONS), ads, ads.limit(0)).orderBy("cam_date").collect()
        for rows in (visits, visits + stray)
    )
    assert plain == moved
    assert [r.cam_date for r in plain] == [days[-1].date() + dt.timedelta(days=n) for n in range(1, 15)]


def test_propensity_without_closed_leads_scores_every_lead(spark):
    leads = spark.createDataFrame([("v", "1", 0, dt.datetime(2024, 5, 1), None, 12345678, None)], LEADS)
    scored = build_purchase_propensity_model(spark.createDataFrame([], SESSIONS), leads).collect()
    assert [(r.lead_id, r.probability) for r in scored] == [("1", 0.5)]


def test_spend_test_holds_for_billions(spark):
    days = [(dt.date(2024, 5, n), "vk", "a", 4_000_000_000 + n % 2) for n in range(1, 8)] + [(dt.date(2024, 5, 8), "vk", "a", 9_000_000_000)]
    daily = spark.createDataFrame(days, "day date, utm_source string, utm_campaign string, spent long")
    assert [r.spent for r in flag_anomalies(daily).where("day = date'2024-05-08'").collect()] == [9_000_000_000]


def test_a_replayed_batch_replaces_only_its_own_rows(spark, scratch_dir):
    rows = lambda *values: spark.createDataFrame(values, "k string, v int")
    write_batch_partition(rows(("a", 1), (None, 1)), f"{scratch_dir}/t", 0)
    write_batch_partition(rows(("a", 2)), f"{scratch_dir}/t", 1)
    write_batch_partition(rows(("a", 3), ("b", 3)), f"{scratch_dir}/t", 1)
    assert {tuple(r) for r in newest_rows(spark, f"{scratch_dir}/t", ["k"]).collect()} == {(None, 1), ("a", 3), ("b", 3)}
    assert {tuple(r) for r in newest_rows(spark, f"{scratch_dir}/t", ["k"], before=1).collect()} == {(None, 1), ("a", 1)}


@pytest.mark.parametrize("large_groups, scans", [(False, 1), (True, 2)])
def test_newest_rows_keep_every_row_of_the_last_batch(spark, scratch_dir, large_groups, scans):
    rows = lambda *values: spark.createDataFrame(values, "k string, d date, v int")
    day = dt.date(2024, 5, 1)
    write_batch_partition(rows(("a", day, 1), ("a", None, 1), (None, day, 1), (None, None, 1), ("", day, 1)), f"{scratch_dir}/t", 0)
    write_batch_partition(rows(), f"{scratch_dir}/t", 1)
    write_batch_partition(rows(("a", day, 2), ("a", day, 2), ("a", day, None), (None, None, 2)), f"{scratch_dir}/t", 2)
    newest = newest_rows(spark, f"{scratch_dir}/t", ["k", "d"], large_groups=large_groups)
    expected = rows(("a", day, 2), ("a", day, 2), ("a", day, None), ("a", None, 1), (None, day, 1), (None, None, 2), ("", day, 1))
    assert newest.exceptAll(expected).count() == 0 and expected.exceptAll(newest).count() == 0
    assert newest._jdf.queryExecution().executedPlan().toString().count("FileScan") == scans


def test_time_decay_credit_is_whole_for_any_clock(spark):
    """A visit stamped 1970 neither overflows the weights nor loses a lead that has no other touch."""
    old, new = dt.datetime(1970, 1, 1), dt.datetime(2024, 5, 1)
    sessions = spark.createDataFrame(
        [("a", old, "p", "vk", "cpc", "old", None), ("a", new, "p", "vk", "cpc", "new", None), ("b", old, "p", "vk", "cpc", "old", None)], SESSIONS
    )
    leads = spark.createDataFrame([(v, v, 10, dt.datetime(2024, 5, 8), None, 142, None) for v in "ab"], LEADS)
    credit = {r.utm_campaign: r.credited_leads for r in time_decay_credit(sessions, leads).collect()}
    assert credit == pytest.approx({"old": 1.0, "new": 1.0})


def test_time_decay_credit_is_shared_across_a_block_boundary(spark):
    edge = dt.datetime(1970, 1, 1) + dt.timedelta(days=5 * DECAY_BLOCK * 7)
    sessions = spark.createDataFrame(
        [("a", edge - dt.timedelta(days=7), "p", "vk", "cpc", "before", None), ("a", edge, "p", "vk", "cpc", "after", None)], SESSIONS
    )
    leads = spark.createDataFrame([("a", "x", 10, edge + dt.timedelta(days=1), None, 142, None)], LEADS)
    credit = {r.utm_campaign: r.credited_leads for r in time_decay_credit(sessions, leads).collect()}
    assert credit == pytest.approx({"before": 1 / 3, "after": 2 / 3})


def test_rows_failing_a_check_are_set_aside(spark, data_root, scratch_dir):
    """Quarantined rows carry the input's columns and the failed checks, as many as an independent count finds."""
    folder = f"{data_root}/odd"
    counts = write_quarantine(spark, folder, scratch_dir + "/run")
    repeats = {r.table_name: r.failing_rows for r in counts.where("check = 'repeated_row'").collect()}
    for name, expected in repeats.items():
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        aside = spark.read.parquet(f"{scratch_dir}/run/quarantine/{name}")
        assert aside.columns == [*table.columns, "failed_checks"]
        assert aside.where("array_contains(failed_checks, 'repeated_row')").count() == expected
        assert table.count() - table.distinct().count() == expected
