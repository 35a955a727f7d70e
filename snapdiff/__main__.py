"""Run a root reconciliation from the command line.

    python -m snapdiff --firstPath=/data/2026-07-01 --secondPath=/data/2026-07-02 \\
        --localResultPath=/out/report --hdfsResultPath=/out/samples \\
        --primaryKeys=account_id,entry_no --excluded=load_ts,migrated_by

With ``spark-submit``, pass this file as the application. The summary is
printed and the discrepancy report and samples are written where the
settings say; the exit status is 1 when any dataset is invalid.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from snapdiff.plans.roots import compare_roots, parse_settings


def main(argv: list[str]) -> int:
    """Run the reconciliation the arguments describe; 0 if every dataset is valid, else 1."""
    settings = parse_settings(argv)
    spark = SparkSession.builder.appName("snapdiff").getOrCreate()
    summary = compare_roots(spark, settings)
    rows = summary.orderBy("dataset").collect()
    for r in rows:
        print(f"{r['dataset']}\t{r['status']}\tleft={r['left_count']}\tright={r['right_count']}\tdiff={r['diff_count']}")
    return 0 if all(r["is_valid"] for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
