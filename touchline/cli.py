"""The command line: list the named queries, run one, publish or refresh tables, or look up documents."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline import plans
from touchline.jobs.catalog import find_documents
from touchline.jobs.publish import publish
from touchline.jobs.refresh import refresh_from_delivery
from touchline.session import build_session
from touchline.sinks.published import RESPONSES_PER_RUN
from touchline.sources.tables import FORMATS, read_files


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    result_df = {
        "run": _run,
        "publish": _publish,
        "refresh": _refresh,
        "lookup": _lookup,
    }[options.command](options)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.orderBy(*result_df.columns[:3]).show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, else local",
    )
    common_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    common_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a named query over a data folder"
    )
    run_parser.add_argument(
        "query",
        choices=plans.get_query_catalogue(),
        metavar="QUERY",
        help="a name from the list command",
    )
    run_parser.add_argument(
        "data", metavar="DATA", help="folder with the stored tables"
    )
    run_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the query keeps its tables, reports and progress",
    )

    publish_parser = subparsers.add_parser(
        "publish", parents=[common_parser], help="turn stored responses into all tables"
    )
    publish_parser.add_argument(
        "responses", metavar="RESPONSES", help="file or folder of stored responses"
    )
    publish_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of the responses"
    )
    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[common_parser],
        help="apply a delivery and report what it changed",
    )
    refresh_parser.add_argument(
        "delivery", metavar="DELIVERY", help="folder with the table payloads"
    )
    for subparser in (publish_parser, refresh_parser):
        subparser.add_argument(
            "output", metavar="OUTPUT", help="folder for the tables and their manifest"
        )
        subparser.add_argument(
            "--responses-per-run",
            type=int,
            default=RESPONSES_PER_RUN,
            metavar="N",
            help="commit after about this many responses (default: %(default)s)",
        )

    lookup_parser = subparsers.add_parser(
        "lookup",
        parents=[common_parser],
        help="show one player's or manager's whole documents",
    )
    lookup_parser.add_argument(
        "catalog", metavar="CATALOG", help="output folder of the query document_catalog"
    )
    lookup_parser.add_argument(
        "snapshot", metavar="SNAPSHOT", type=int, help="id of the snapshot"
    )
    entity_group = lookup_parser.add_mutually_exclusive_group(required=True)
    entity_group.add_argument(
        "--player", type=int, metavar="ID", help="the player's summary"
    )
    entity_group.add_argument(
        "--manager",
        type=int,
        metavar="ID",
        help="the manager's profile, history and squads",
    )
    lookup_parser.add_argument(
        "--gameweek",
        type=int,
        metavar="ID",
        help="only the manager's squad for this gameweek",
    )
    return parser


def _list_queries() -> None:
    for module in plans.QUERY_MODULES:
        print(f"\n{module.__doc__}")
        for name, query in plans.get_query_catalogue().items():
            if query.__module__ == module.__name__:
                print(f"  {name:26}{query.__doc__}")


def _run(options: argparse.Namespace) -> DataFrame:
    query = plans.get_query_catalogue()[options.query]
    if options.output is None:
        return query(build_session(options.master), options.data)
    if "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.query} keeps no tables; use --save to write its result"
        )
    return query(build_session(options.master), options.data, options.output)


def _publish(options: argparse.Namespace) -> DataFrame:
    payloads_df = read_files(
        build_session(options.master), options.responses, "payloads", options.format
    )
    return publish(payloads_df, options.output, options.responses_per_run)


def _refresh(options: argparse.Namespace) -> DataFrame:
    return refresh_from_delivery(
        build_session(options.master),
        options.delivery,
        options.output,
        options.responses_per_run,
    )


def _lookup(options: argparse.Namespace) -> DataFrame:
    if options.gameweek is not None and options.manager is None:
        raise SystemExit("--gameweek goes with --manager")
    lookup_ids = (options.player, options.manager, options.gameweek)
    return find_documents(
        build_session(options.master), options.catalog, options.snapshot, *lookup_ids
    )
