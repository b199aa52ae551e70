"""Batches of the daily campaign table: what is held in memory, and what is read again."""

from __future__ import annotations

from clickcredit.plans.campaign import campaign_daily
from clickcredit.streaming import incremental
from clickcredit.streaming.incremental import incremental_campaign_daily
from clickcredit.streaming.io import run_to_end
from tests.fixture import ads_df, leads_df, sessions_df, ts


def test_a_batch_holds_only_paid_visits_without_their_pages(spark, data_root, monkeypatch):
    held = []
    frame = type(spark.range(1))
    persist = frame.persist

    def recorded(self, *args):
        held.append((set(self.columns), self.where("kind = 'visit' and s_medium = 'organic'").count()))
        return persist(self, *args)

    monkeypatch.setattr(frame, "persist", recorded)
    assert incremental_campaign_daily(spark, f"{data_root}/sf0.001").count() > 0
    assert held and all(not {"s_landing_page", "s_content"} & columns and not organic for columns, organic in held)


def test_only_clicks_of_earlier_batches_are_searched_for_the_newest(spark, scratch_dir, monkeypatch):
    """Two arrivals of rows made up for the test; the second moves a visitor, so that a day is left empty."""
    searched = []
    newest = incremental.newest_rows
    monkeypatch.setattr(incremental, "newest_rows", lambda *args: searched.append(args[3:]) or newest(*args))
    folder, run = f"{scratch_dir}/input", f"{scratch_dir}/run"
    ads = ads_df(spark, [(ts(1), "vk", "cpc", "a", 3), (ts(1), "vk", "cpc", "a", 3), (ts(4), "vk", "cpc", None, 5)])
    arrivals = [
        ([("v1", ts(1), "vk", "cpc", "a"), ("v1", ts(1), "vk", "cpc", "a"), (None, ts(1, 5), "vk", "cpm", None), ("v2", ts(2), "vk", "cpc", "b"), ("v3", None, "vk", "cpc", "a")],
         [("v1", "l1", 10, ts(3), None, 142), ("v1", "l1", 10, ts(3), None, 142), (None, "l2", 7, ts(3), None, 142)]),
        ([("v2", ts(4), "vk", "cpc", None), ("", ts(1), "vk", "tg", "a"), ("v4", ts(1), "vk", "organic", None)], [("v2", "l3", None, ts(5), None, 142), ("v3", "l4", 1, ts(5), None, 142)]),
    ]
    for visits, leads in arrivals:
        for name, rows in (("sessions", sessions_df(spark, visits)), ("leads", leads_df(spark, leads)), ("vk_ads", ads), ("ya_ads", ads.limit(0))):
            rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        run_to_end(incremental.start_incremental_campaign_daily(spark, folder, run))
        found, expected = (sorted(map(str, df.collect())) for df in (incremental.read_campaign_daily(spark, run), campaign_daily(spark, folder)))
        assert found == expected
    assert searched == [(1,)]
    markers = spark.read.parquet(f"{run}/table").where("_marker")
    assert sorted(str(r.visit_date) for r in markers.collect()) == ["2024-03-01", "2024-03-02", "2024-03-04", "None"]
