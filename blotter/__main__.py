"""Run the cleaning and every report: ``python -m blotter [--csv] ROOT [OUT]``.

ROOT holds the input tables as ``<name>.parquet``, or with ``--csv`` the downloaded
files as ``<name>.csv``, from which the published reports are made; OUT (default: a new folder
under the session's ``spark.checkpoint.dir``) receives one folder per output.
Spark settings come from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse

from blotter.plans.pipeline import reports_from_csv, run_analysis_reports
from blotter.session import get_session, run_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__)
    parser.add_argument("root", help="folder holding complaints.parquet and the side tables")
    parser.add_argument("out", nargs="?", default=None, help="output folder")
    parser.add_argument("--csv", action="store_true", help="root holds downloaded CSV files")
    args = parser.parse_args(argv)
    spark = get_session("blotter-analysis")
    if args.csv:
        summary = reports_from_csv(spark, args.root, args.out or run_dir(spark, "reports")).groupBy("report").count()
    else:
        summary = run_analysis_reports(spark, args.root, args.out)
    summary.show(200, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
