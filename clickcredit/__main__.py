"""Command line: list the jobs, run one into a table or CSV, or refresh the dashboard.

    python -m clickcredit list
    python -m clickcredit run campaign_daily --tables /data/marketing --out /data/reports/campaign_daily
    python -m clickcredit run paid_click_leads --tables /data/marketing --out /data/exports/top --csv
    python -m clickcredit dashboard --tables /data/marketing --out /data/dashboard/2024-03-01

Under ``spark-submit`` the session keeps the cluster's settings; the
recommended adaptive-execution settings fill in only what the cluster left unset.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from clickcredit.jobs import JOBS
from clickcredit.session import fill_recommended
from clickcredit.sources.export import export_csv, write_table


def _session() -> SparkSession:
    return fill_recommended(SparkSession.builder.appName("clickcredit").getOrCreate())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickcredit")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="print the job names")
    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding sessions, leads, vk_ads and ya_ads")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--csv", action="store_true", help="write one ordered CSV file instead of Parquet")
    dash = commands.add_parser("dashboard", help="rebuild every dashboard output")
    dash.add_argument("--tables", required=True)
    dash.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(JOBS))
        return
    spark = _session()
    if args.command == "run":
        result = JOBS[args.job](spark, args.tables)
        if args.csv:
            export_csv(result, args.out)
        else:
            write_table(result, args.out)
    else:
        from clickcredit.plans.dashboard import refresh_dashboard

        refresh_dashboard(spark, args.tables, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
