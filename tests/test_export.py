"""CSV exports of the ranked reports read back to the same rows in the same order."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from clickcredit.plans import campaign
from clickcredit.sources.export import export_csv, read_csv_export
from tests.fixture import WON_REASON, leads_df, sessions_df


def test_ranked_report_round_trips_through_csv(spark, scratch_dir):
    stamp = dt.datetime(2024, 3, 1, 9, 30, 15, 123000)
    # Made-up rows with awkward text: commas, quotes, Cyrillic, empty and NULL fields.
    sessions = sessions_df(spark, [
        ("v1", stamp, "vk", "cpc", 'spring, "sale"'),
        ("v2", stamp, "yandex", "cpc", ""),
        ("v3", stamp, "vk", "cpc", None),
    ])
    leads = leads_df(spark, [
        ("v1", "l1", 1000, stamp + dt.timedelta(days=1), WON_REASON, 142),
        ("v2", "l2", None, stamp + dt.timedelta(days=2), None, 143),
    ])
    report = campaign.build_paid_click_leads(sessions, leads)
    path = os.path.join(scratch_dir, "top")
    export_csv(report, path)
    back = read_csv_export(spark, path, report.schema)
    assert back.collect() == report.collect()
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read().splitlines()
    assert text[0] == ",".join(report.columns)
    assert "2024-03-01 09:30:15.123" in text[1]


def test_full_report_round_trips_on_the_odd_tables(spark, data_root, scratch_dir):
    report = campaign.paid_click_leads(spark, f"{data_root}/odd")
    path = os.path.join(scratch_dir, "odd")
    export_csv(report, path)
    # The export keeps timestamps to the millisecond.
    expected = report.select(*[
        F.date_trunc("millisecond", F.col(f.name)).cast(f.dataType).alias(f.name)
        if f.dataType.typeName().startswith("timestamp") else F.col(f.name)
        for f in report.schema.fields
    ])
    assert read_csv_export(spark, path, report.schema).collect() == expected.collect()
