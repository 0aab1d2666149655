"""Run a named report as a Spark job.

    python -m ledgerlens sales_top_markets --data /path/to/tables \
        --param year=2021 --param n=5 --output /path/to/result

Parameter values are read as JSON where possible (numbers, lists, null) and as text
otherwise. Without ``--output`` the first rows are printed; ``--list`` prints the report names.
"""

from __future__ import annotations

import argparse
import json
import sys

from ledgerlens.plans.procedures import REPORTS, call_report
from ledgerlens.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["--list"]:
        for name in sorted(REPORTS):
            print(name)
        return 0
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a named ledgerlens report (--list names them).")
    parser.add_argument("report", choices=sorted(REPORTS))
    parser.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], help="report parameter as key=value")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when there is no --output")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _value(value)
    spark = build_session(args.master)
    result = call_report(spark, args.data, args.report, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result = result.limit(args.rows + 1).toPandas()
        print(result.head(args.rows).to_string(index=False))
        if len(result) > args.rows:
            print("... and more rows; print them with --rows or write all with --output")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
