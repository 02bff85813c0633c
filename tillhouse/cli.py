"""The command line: build, update, publish and query a warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import get_all_queries
from tillhouse.feeds import ORDER_ITEMS, ORDERS, Feed
from tillhouse.incremental import upkeep
from tillhouse.incremental.merge import LIVE_TABLES, merge_delivery
from tillhouse.plans import publishing
from tillhouse.plans.rebuild import rebuild
from tillhouse.plans.views import publish_live_views
from tillhouse.rules import Rules
from tillhouse.session import create_session
from tillhouse.sources.csv_exports import write_export
from tillhouse.sources.csv_feeds import read_feed, watch_feed
from tillhouse.sources.store import Store
from tillhouse.streaming import runner
from tillhouse.warehouse.model import SalesModel, open_model

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(create_session(args.master), args)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild every layer from the two CSV feeds."""
    settings = json.loads(args.rules.read_text(encoding="utf-8")) if args.rules else {}
    rules = Rules.from_dict(settings)
    rebuild(
        spark, args.orders, args.items, args.folder, rules=rules, resume=args.resume
    ).show()
    _print_exports(Store(spark, args.folder))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery of CSV files into a warehouse."""
    merge_delivery(
        _open_existing_store(spark, args), args.name, _read_batch(spark, args)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a delivery, check all keys and replace the CSV exports, all or nothing."""
    upkeep.refresh(
        _open_existing_store(spark, args), args.name, _read_batch(spark, args)
    ).show()


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the loads of a period back out of a warehouse."""
    upkeep.withdraw(_open_existing_store(spark, args), args.start, args.end).show()


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish both marts as catalog views that follow the warehouse."""
    publish_live_views(_open_existing_store(spark, args), args.database)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge CSV files into a warehouse as they arrive."""
    streams = {
        feed: watch_feed(spark, path, feed)
        for feed, path in _get_feed_paths(args).items()
    }
    wanted = [table for table in LIVE_TABLES if table.name in args.add]
    runner.start(
        spark, args.folder, streams, wanted, every=args.every
    ).awaitTermination()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a warehouse's KPI tables, CSV exports and dashboard datasets."""
    store = _open_existing_store(spark, args)
    model = SalesModel.from_store(store)
    publishing.write_kpis(model, store)
    publishing.export_marts(model, store)
    publishing.commit(store)
    datasets = publishing.refresh_dashboard(store)
    store.commit()
    datasets.show(truncate=False)
    _print_exports(store)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a warehouse or a data folder."""
    _output_result(get_all_queries()[args.name](spark, args.folder), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL on the tables and views of a warehouse or a data folder."""
    model = open_model(spark, args.folder)
    publishing.publish_tables(model, Store(spark, args.folder))
    publishing.publish_views(model)
    _output_result(spark.sql(args.statement), args)


def _obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a warehouse no longer uses; run it while nothing writes."""
    for folder in _open_existing_store(spark, args).obsolete_folders():
        print(folder)


def _get_feed_paths(args: argparse.Namespace) -> dict[Feed, str]:
    paths = {ORDERS: args.orders, ORDER_ITEMS: args.items}
    return {feed: path for feed, path in paths.items() if path}


def _read_batch(spark: SparkSession, args: argparse.Namespace) -> dict[Feed, DataFrame]:
    paths = _get_feed_paths(args)
    if not paths:
        raise SystemExit("Give --orders, --items or both.")
    return {
        feed: read_feed(spark, path, feed, with_source=True)
        for feed, path in paths.items()
    }


def _open_existing_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    store = Store(spark, args.folder)
    if not store.table_names():
        raise SystemExit(f"There is no warehouse in {args.folder}; run rebuild first.")
    return store


def _print_exports(store: Store) -> None:
    for mart in publishing.MARTS:
        print(f"{mart.view}: {publishing.export_folder(store, mart)}")


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_export(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    program = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    program.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = program.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add(run: Command) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.add_argument("folder", help="the warehouse")
        command.set_defaults(run=run)
        return command

    def with_feeds(
        command: argparse.ArgumentParser, required: bool
    ) -> argparse.ArgumentParser:
        command.add_argument(
            "--orders", required=required, help="the CSV files of orders"
        )
        command.add_argument(
            "--items", required=required, help="the CSV files of order lines"
        )
        return command

    def with_output(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        output = command.add_mutually_exclusive_group()
        output.add_argument(
            "--csv", metavar="FOLDER", help="write the result to a new folder"
        )
        output.add_argument(
            "--parquet", metavar="FOLDER", help="write the result to a new folder"
        )
        output.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="print the result"
        )
        return command

    rebuilding = with_feeds(add(_rebuild), required=True)
    rebuilding.add_argument(
        "--resume", action="store_true", help="keep the finished layers"
    )
    rebuilding.add_argument("--rules", type=Path, help="a JSON file of business rules")
    for run in (_merge, _refresh):
        merging = with_feeds(add(run), required=False)
        merging.add_argument(
            "name", help="the delivery's name; each name is merged once"
        )
    withdrawing = add(_withdraw)
    withdrawing.add_argument(
        "start", type=datetime.fromisoformat, help="the first load time to go"
    )
    withdrawing.add_argument(
        "end", type=datetime.fromisoformat, help="the first load time to stay"
    )
    add(_views).add_argument(
        "database", help="the catalog database that gets the views"
    )
    watching = with_feeds(add(_watch), required=True)
    watching.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    names = [table.name for table in LIVE_TABLES]
    watching.add_argument(
        "--add", nargs="+", default=[], choices=names, help="more tables to keep"
    )
    add(_publish)
    with_output(add(_query)).add_argument(
        "name", choices=get_all_queries(), metavar="name"
    )
    with_output(add(_sql)).add_argument("statement")
    add(_obsolete)
    return program
