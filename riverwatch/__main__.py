"""Command line: run one job over a table folder and write or show its result.

    python -m riverwatch condition_report /data/gauges [--out /data/out/condition_report] [--master local[*]]
    spark-submit riverwatch/__main__.py condition_report hdfs:///data/gauges --out hdfs:///data/out/report
"""

from __future__ import annotations

import argparse

from riverwatch import jobs
from riverwatch.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="riverwatch")
    parser.add_argument("job", choices=jobs.ALL_JOBS)
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", help="Spark master; left to spark-submit when not given")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(50, truncate=80)


if __name__ == "__main__":
    main()
