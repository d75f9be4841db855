"""Command line: validate delivered files and write the report and error file.

    python -m fundcheck --source payment.tsv --target p_payment.tsv --out /runs/2026-06-30 \
        [--rules declared|as_run] [--catalog funding_rules.parquet]

Reads both tab-separated files (header row, ``"`` as quote and escape),
runs the rule set on one pairing, writes ``<out>/report`` (fixed-width, header
first) and ``<out>/errors`` (pipe-delimited), and prints the report.  Another run
to the same ``--out`` publishes new versions of both in place of the old ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fundcheck.operators.rules import as_run_rules, declared_rules, require_consistent, rules_from_table
from fundcheck.plans.files import validate_delivered_files
from fundcheck.sources.sinks import read_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fundcheck", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="delivered source file(s) or folder")
    parser.add_argument("--target", required=True, help="delivered target file(s) or folder")
    parser.add_argument("--out", required=True, help="folder for report and error file")
    parser.add_argument("--rules", choices=["declared", "as_run"], default="declared")
    parser.add_argument("--catalog", help="Parquet rule catalog to use instead of --rules")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("fundcheck").config("spark.ui.enabled", "false").getOrCreate()
    if args.catalog:
        rules = rules_from_table(spark.read.parquet(args.catalog))
        require_consistent(rules)
    else:
        rules = declared_rules() if args.rules == "declared" else as_run_rules()
    validate_delivered_files(spark, args.source, args.target, args.out, rules)
    for row in read_report(spark, f"{args.out.rstrip('/')}/report").collect():
        print(row.value)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
