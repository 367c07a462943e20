"""Command line: run one job or report over an export folder.

    python -m partsflow nightly_refresh --source hdfs:///exports/2024-05-01 --root hdfs:///lake
    python -m partsflow stage_exports --source /data/raw --root /data/stage --format delimited
    python -m partsflow merge_order_changes --source /data/changes/2024-05-01 --target /data/lake/ordenes_vigentes
    python -m partsflow daily_sales --source /data/exports --out /data/reports/daily_sales

``nightly_refresh`` writes its layers under ``--root``, and ``stage_exports`` its stage
tables when exports are delimited text. Loads and merges add to the table ``--target``, day
after day. Any other job writes its result
as Parquet to ``--out`` (or prints a preview without it). Jobs that maintain tables of
their own write them under ``spark.partsflow.warehouse`` (or beside the checkpoints).
"""

from __future__ import annotations

import argparse

from partsflow.jobs import JOBS, LOADS
from partsflow.plans import curation, refresh
from partsflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="partsflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(["nightly_refresh", *JOBS]))
    parser.add_argument("--source", required=True, help="folder holding <export>.parquet files")
    parser.add_argument("--root", help="lake root for nightly_refresh; stage folder for stage_exports of delimited text")
    parser.add_argument("--target", help="table that a load or merge adds to (default: one per source folder)")
    parser.add_argument("--out", help="where to write the job's result as Parquet")
    parser.add_argument("--format", default="parquet", choices=["parquet", "delimited"],
                        help="nightly_refresh, stage_exports: exports as <name>.parquet or delimited <name>.csv")
    parser.add_argument("--sep", default="|", help="field separator of delimited exports")
    parser.add_argument("--single-line", action="store_true",
                        help="delimited exports hold no line feeds within values, so many tasks can read one file")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    delimited = args.format == "delimited"
    if delimited and args.job not in ("nightly_refresh", "stage_exports"):
        parser.error(f"{args.job} reads Parquet exports only")
    if args.target and args.job not in LOADS:
        parser.error(f"{args.job} takes no --target")
    if not args.root and (args.job == "nightly_refresh" or delimited):
        parser.error(f"{args.job} needs --root")

    spark = build_session(master=args.master)
    if args.job == "nightly_refresh":
        refresh.nightly_refresh(spark, args.source, args.root, source_format=args.format, sep=args.sep, multi_line=not args.single_line).show(
            truncate=False
        )
        return
    if delimited:
        result = curation.stage_delimited_exports(spark, args.source, args.root, sep=args.sep, multi_line=not args.single_line)
    elif args.target:
        result = LOADS[args.job](spark, args.source, args.target)
    else:
        result = JOBS[args.job](spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
