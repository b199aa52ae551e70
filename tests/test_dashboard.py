"""A dashboard refresh writes every output equal to its standalone report."""

from __future__ import annotations

import os

import pytest

from clickcredit.jobs import JOBS
from clickcredit.plans.dashboard import read_dashboard_output, refresh_dashboard

OUTPUTS = [
    "campaign_funnel", "unit_costs", "delay_histogram", "delay_buckets", "days_to_convert",
    "cumulative_leads", "organic_vs_spend", "spend_correlation",
]


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_writes_every_output_like_its_report(spark, data_root, scratch_dir, scale):
    folder, out = f"{data_root}/{scale}", os.path.join(scratch_dir, "dashboard")
    manifest = {r.output: r for r in refresh_dashboard(spark, folder, out).collect()}
    assert sorted(manifest) == sorted(OUTPUTS)
    for name in OUTPUTS:
        got = read_dashboard_output(spark, out, name)
        assert got.count() == manifest[name].rows
        assert same_rows(got, JOBS[name](spark, folder)), name


def test_reading_a_refresh_without_manifest_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        read_dashboard_output(spark, os.path.join(scratch_dir, "never-written"), "unit_costs")


def test_a_refresh_never_writes_over_an_earlier_one(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "taken")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        refresh_dashboard(spark, f"{data_root}/sf0.001", out)
