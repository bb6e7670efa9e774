"""Command-line interface: `python -m poolpulse run | load | export | query | list`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from poolpulse.ml.tuning import FULL_GRID, QUICK_GRID
from poolpulse.plans import (
    activity,
    audits,
    estimates,
    evaluation,
    features,
    insights,
    jobs,
    labels,
    maintenance,
    models,
    network,
    streams,
)
from poolpulse.session import start_session
from poolpulse.sources.csv_exports import export_tables
from poolpulse.sources.tables import EXPORTED_TABLES

TOPICS = (
    activity,
    features,
    labels,
    models,
    evaluation,
    insights,
    network,
    estimates,
    audits,
    maintenance,
    streams,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="poolpulse")
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", help="label, tune, score and evaluate from four CSV exports"
    )
    run_parser.add_argument("input_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--cohort-bound", type=int, help="use only user ids below this one"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="stop on a gap or span violation"
    )
    run_parser.add_argument(
        "--full-grid", action="store_true", help="search 576 forests instead of four"
    )
    run_parser.add_argument(
        "--keep-shared-sign-ins",
        action="store_true",
        help="label users who share a last sign-in",
    )

    load_parser = subparsers.add_parser(
        "load", help="merge exports in any date order into a typed table"
    )
    load_parser.add_argument("table", choices=EXPORTED_TABLES)
    load_parser.add_argument("output_dir")
    load_parser.add_argument("exports", nargs="+")
    for subparser in (run_parser, load_parser):
        subparser.add_argument(
            "--strict-times", action="store_true", help="stop on unclear dates"
        )

    export_parser = subparsers.add_parser(
        "export", help="write the four Parquet tables as CSV exports"
    )
    export_parser.add_argument("data_dir")
    export_parser.add_argument("export_dir")

    query_parser = subparsers.add_parser(
        "query", help="run one named query on the Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=sorted(get_queries_by_name()), metavar="name"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write Parquet to this new folder instead of showing rows"
    )
    query_options = query_parser.add_argument_group(
        "for the queries that take them", argument_default=argparse.SUPPRESS
    )
    query_options.add_argument(
        "--cohort-bound", type=int, help="use only user ids below this one"
    )
    query_options.add_argument(
        "--strict", action="store_true", help="stop on a violation or a bad line"
    )
    query_options.add_argument(
        "--full-grid", action="store_const", const=FULL_GRID, dest="candidates"
    )
    query_options.add_argument("--output-dir", help="keep side tables and models here")
    query_options.add_argument(
        "--store-dir", help="keep the stored tables of a maintenance query here"
    )
    query_options.add_argument(
        "--state-dir", help="keep a stream's state here, or resume from it"
    )

    subparsers.add_parser("list", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in get_queries_by_name().items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return

    spark = SparkSession.getActiveSession() or start_session()
    if args.command == "run":
        jobs.run_engagement(
            spark,
            args.input_dir,
            args.output_dir,
            args.cohort_bound,
            strict=args.strict,
            strict_times=args.strict_times,
            one_per_sign_in=not args.keep_shared_sign_ins,
            candidates=FULL_GRID if args.full_grid else QUICK_GRID,
        )
        spark.read.parquet(f"{args.output_dir}/metrics").show(vertical=True)
    elif args.command == "load":
        loaded = jobs.load_regional_exports(
            spark, args.exports, args.table, args.output_dir, strict=args.strict_times
        )
        date_orders = loaded.select("export_no", loaded.colRegex("`.*_order`"))
        date_orders.distinct().orderBy("export_no").show(len(args.exports))
    elif args.command == "export":
        export_tables(spark, args.data_dir, EXPORTED_TABLES, args.export_dir)
    else:
        query = get_queries_by_name()[args.name]
        common_args = ("command", "name", "data_dir", "output")
        query_kwargs = {
            name: value for name, value in vars(args).items() if name not in common_args
        }
        if (
            unsupported := query_kwargs.keys()
            - inspect.signature(query).parameters.keys()
        ):
            parser.error(f"{args.name} takes no {', '.join(sorted(unsupported))}")
        result = query(spark, args.data_dir, **query_kwargs)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main()
