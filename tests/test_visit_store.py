"""The visit store shows every row of every finished batch once, whatever merges ran, ran twice or broke off."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clickcredit.sources.schemas import SESSIONS
from clickcredit.streaming import visit_store as vs
from clickcredit.streaming.io import run_to_end
from tests.fixture import sessions_df, ts


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def batch_of(spark, i, n=3):
    """Visits made up for the test: one is repeated, one lacks a time."""
    return sessions_df(spark, [("bot", ts(1), "vk", "cpc", " A "), ("bot", ts(1), "vk", "cpc", " A "), (f"v{i}", None, "", None, None)] + [(f"w{i}-{k}", ts(2), "ya", "cpc", "b") for k in range(n)])


def test_readers_see_each_batch_once_through_merges(spark, scratch_dir):
    store, expected = f"{scratch_dir}/store", Counter()
    assert vs.read_visits(spark, store).isEmpty() and not vs.merge_runs(spark, store)
    for i in range(5):
        batch = batch_of(spark, i)
        vs.add_batch(batch, store, i)
        vs.add_batch(batch, store, i)  # replayed after a stop
        expected += rows_of(batch)
        if i == 2:
            before = vs.read_visits(spark, store)
            files = len(before.inputFiles())
            assert vs.merge_runs(spark, store)
            vs.add_batch(batch, store, i)  # replayed after the merge
            assert len(vs.read_visits(spark, store).inputFiles()) < files
            assert rows_of(before) == expected  # a reader that started before the merge
            assert len(vs.covered_runs(spark, store)) == 3
        assert rows_of(vs.read_visits(spark, store)) == expected
    assert vs.merge_runs(spark, store) and not vs.merge_runs(spark, store)
    assert [(r.first, r.last) for r in vs.current_runs(spark, store)] == [(0, 4)]
    assert rows_of(vs.read_visits(spark, store)) == expected


def test_a_merge_that_broke_off_is_not_seen(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    for i in range(2):
        vs.add_batch(batch_of(spark, i), store, i)
    expected = rows_of(vs.read_visits(spark, store))
    unfinished = batch_of(spark, 0).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.parquet(f"{store}/0-1-unfinished")
    unfinished.parquet(f"{store}/2-2-unfinished")
    assert rows_of(vs.read_visits(spark, store)) == expected
    assert vs.merge_runs(spark, store) and rows_of(vs.read_visits(spark, store)) == expected
    vs.add_batch(batch_of(spark, 2), store, 2)
    assert rows_of(vs.read_visits(spark, store)) == expected + rows_of(batch_of(spark, 2))


def test_large_merged_runs_are_left_alone(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    for i in range(2):
        vs.add_batch(batch_of(spark, i, 20_000), store, i)
    assert vs.merge_runs(spark, store)
    vs.add_batch(batch_of(spark, 2), store, 2)
    assert not vs.merge_runs(spark, store)
    vs.add_batch(batch_of(spark, 3), store, 3)
    assert vs.merge_runs(spark, store)
    assert [(r.first, r.last) for r in vs.current_runs(spark, store)] == [(0, 1), (2, 3)]


def test_stream_of_many_files_is_stored_and_merged(spark, data_root, scratch_dir):
    sessions = spark.read.schema(SESSIONS).parquet(f"{data_root}/odd/sessions.parquet")
    folder, run = f"{scratch_dir}/input", f"{scratch_dir}/run"
    for part in range(2):
        sessions.where(F.pmod(F.xxhash64("visitor_id"), F.lit(2)) == part).repartition(3).write.mode("append").parquet(f"{folder}/sessions.parquet")
        run_to_end(vs.start_visit_store(spark, folder, run, merge_every=2, files_per_batch=1))
    assert max(r.last for r in vs.current_runs(spark, f"{run}/store")) == 5
    assert len(vs.current_runs(spark, f"{run}/store")) < 6
    assert rows_of(vs.read_visits(spark, f"{run}/store")) == rows_of(sessions)
