"""Repeated rows are counted in tasks of bounded size, whatever the table's size."""

from __future__ import annotations

from collections import Counter

from clickcredit.operators import hygiene
from clickcredit.plans.hygiene import check_counts
from clickcredit.sources.schemas import SESSIONS


def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(hygiene, "TASK_ROWS", 40)
    rows = [(f"v{i % 900}", None if i % 3 else i % 900) for i in range(2000)] + [("often", 1)] * 500 + [(None, None)] * 3
    found = hygiene.count_copies(spark.createDataFrame(rows, "visitor string, n int"))
    assert {(r.visitor, r.n): r.copies for r in found.collect()} == Counter(rows)
    sizes = found.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(sizes) > 2503 // 40 and max(sizes) <= 80


def test_load_checks_count_rows_with_very_many_copies(spark, monkeypatch):
    monkeypatch.setattr(hygiene, "TASK_ROWS", 40)
    visits = [(f"v{i}", None, "/", None, " CPC", None, None) for i in range(200)] + [(None,) * 7] * 300
    counts = check_counts(spark.createDataFrame(visits, SESSIONS), "sessions").collect()
    assert {r.check: r.failing_rows for r in counts} == {
        "null_visitor_id": 300, "null_visit_date": 500, "repeated_row": 299, "medium_variant": 200,
    }
