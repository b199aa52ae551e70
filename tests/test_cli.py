"""The command line writes a job's result as Parquet or as one CSV file."""

from __future__ import annotations

import glob
import os

from clickcredit.__main__ import main
from clickcredit.jobs import JOBS
from clickcredit.sources.export import read_csv_export


def test_run_writes_parquet_equal_to_the_job(spark, data_root, scratch_dir):
    folder, out = f"{data_root}/sf0.001", os.path.join(scratch_dir, "spend")
    main(["run", "campaign_spend", "--tables", folder, "--out", out])
    got, expected = spark.read.parquet(out), JOBS["campaign_spend"](spark, folder)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_run_csv_keeps_the_ranked_order(spark, data_root, scratch_dir):
    folder, out = f"{data_root}/sf0.001", os.path.join(scratch_dir, "top")
    main(["run", "campaign_performance", "--tables", folder, "--out", out, "--csv"])
    assert len(glob.glob(os.path.join(out, "*.csv"))) == 1
    expected = JOBS["campaign_performance"](spark, folder)
    back = read_csv_export(spark, out, expected.schema).collect()
    assert back == expected.collect()


def test_list_prints_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == list(JOBS)


def test_recommended_settings_never_override_the_cluster(spark):
    from clickcredit.session import RECOMMENDED_CONF, fill_recommended

    configured = spark.sparkContext.getConf()
    before = {k: spark.conf.get(k) for k in RECOMMENDED_CONF if configured.contains(k)}
    fill_recommended(spark)
    assert {k: spark.conf.get(k) for k in before} == before
    for key, value in RECOMMENDED_CONF.items():
        if not configured.contains(key):
            assert spark.conf.get(key) == value
