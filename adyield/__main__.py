"""Command-line entry point.

    spark-submit -m adyield etl    --input DIR --output DIR [--input-format csv|json|parquet]
    python -m adyield budget       --input DIR [--output DIR]
    python -m adyield model        --input DIR [--output DIR]
    python -m adyield query NAME   --input DIR [--output DIR]

``etl`` writes the three fact tables and prints their row counts.  ``budget``
and ``model`` print (or, with ``--output``, write) every table of the
budget-planning and revenue-model runs.  ``query`` runs one named query or whole job.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys


def named_query(name: str):
    """The query or whole job of that name, which takes a session and a folder; None for anything else."""
    from adyield.plans import incremental, jobs, queries

    for module in (queries, jobs, incremental):
        found = getattr(module, name, None)
        if inspect.isfunction(found) and found.__module__ == module.__name__ and list(inspect.signature(found).parameters)[:2] == ["spark", "base"]:
            return found
    return None


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="adyield", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["etl", "budget", "model", "query"])
    parser.add_argument("name", nargs="?", help="query name for the 'query' command")
    parser.add_argument("--input", required=True, help="folder with one dataset per input table")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--input-format", choices=["parquet", "csv", "json"],
                        help="format that 'etl' takes for all tables; by default each table's is found")
    parser.add_argument("--output-format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master (leave unset under spark-submit)")
    args = parser.parse_args(argv)

    from adyield.plans import jobs
    from adyield.session import build_session
    from adyield.sources import write_table

    spark = build_session(args.master)

    def emit(name, df):
        if args.output:
            write_table(df, os.path.join(args.output, name), args.output_format)
        else:
            print(f"== {name}")
            print(*df.columns, sep="\t")
            for row in df.toLocalIterator():
                print(*row, sep="\t")

    if args.command == "etl":
        if not args.output:
            parser.error("etl needs --output")
        jobs.run_marketing_etl(spark, args.input, args.output, args.input_format,
                               args.output_format).show(truncate=False)
    elif args.command == "budget":
        for name, df in jobs.run_budget_planning(spark, args.input).items():
            if args.output or not name.startswith("fact_"):  # facts are for files, not for the screen
                emit(name, df)
    elif args.command == "model":
        for name, df in jobs.run_revenue_model(spark, args.input).items():
            emit(name, df)
    else:
        query = named_query(args.name or "")
        if query is None:
            parser.error("unknown query name")
        emit(args.name, query(spark, args.input))
    return 0


if __name__ == "__main__":
    sys.exit(main())
