"""The command line: run a load, an ingest, an update, a stream or a named query."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelwright.jobs import ingest, load, updates
from reelwright.queries import all_queries
from reelwright.queries.inputs import read_records
from reelwright.session import build_session
from reelwright.sinks.warehouse import FolderWarehouse, Warehouse, open_warehouse
from reelwright.sources import schemas
from reelwright.sources.locations import INFOBOX_FORMATS, TABLE_FORMATS, SourceLocations
from reelwright.sources.tables import read_table
from reelwright.sources.text_files import read_numbered_lines
from reelwright.streaming import films, ratings
from reelwright.streaming.runner import Schedule, read_file_stream

PASSWORD_ENV_VAR = "REELWRIGHT_DB_PASSWORD"

# Raw file type -> ingest job.
_INGEST_JOBS = {
    "infoboxes": ingest.ingest_infobox_files,
    "catalog": ingest.ingest_catalog_files,
    "catalog-export": ingest.ingest_catalog_export,
    "typed-catalog": ingest.ingest_catalog_strict,
    "ratings": ingest.ingest_rating_lines,
}

# Incremental feed -> (raw table, update job).
_FEED_JOBS = {
    "scrapes": ("infobox_files", updates.apply_scrape_feed),
    "movies": ("catalog_updates", updates.apply_catalog_feed),
    "rating-files": ("rating_lines", updates.apply_rating_feed),
}

# Stream type -> (raw table that defines the input schema, streaming job).
_STREAMING_JOBS = {
    "append": ("ratings", ratings.incremental_append),
    "logged-append": ("ratings", ratings.append_with_progress),
    "counts": ("ratings", ratings.count_half_stars),
    "days": ("ratings", ratings.aggregate_by_day),
    "distinct": ("ratings", ratings.append_distinct),
    "languages": ("ratings", ratings.aggregate_by_language),
    "sessions": ("ratings", ratings.track_sessions),
    "infoboxes": ("infoboxes", films.keep_first_infoboxes),
    "catalog": ("catalog_updates", films.merge_catalog_update_stream),
}


def _build_target_options(args: argparse.Namespace) -> dict[str, str]:
    options = dict(args.option)
    if args.target.startswith("jdbc:") and PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return options


def _open_warehouse(
    spark: SparkSession, args: argparse.Namespace, needs_folder: bool
) -> Warehouse:
    warehouse = open_warehouse(spark, args.target, _build_target_options(args))
    if needs_folder and not isinstance(warehouse, FolderWarehouse):
        raise SystemExit("This job needs a folder as its target.")
    return warehouse


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    formats = args.infobox_format, args.catalog_format, args.ratings_format
    sources = SourceLocations(args.infoboxes, args.catalog, args.ratings, *formats)
    options = _build_target_options(args)
    try:
        load.load_warehouse(
            spark, sources, args.target, options, args.strict, args.label, args.progress
        )
    except load.InvalidCatalogError as error:
        raise SystemExit(str(error)) from error


def _run_load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, args, needs_folder=True)
    load.files_to_warehouse(
        args.infoboxes, args.catalog, args.ratings, warehouse, args.label
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    files = (
        read_numbered_lines(spark, args.files) if args.kind == "ratings" else args.files
    )
    _INGEST_JOBS[args.kind](
        files, _open_warehouse(spark, args, args.kind == "infoboxes"), args.label
    )


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, args, needs_folder=True)
    if args.kind == "ratings":
        ratings_df = read_table(spark, args.data, "ratings")
        updates.upsert_ratings(ratings_df, warehouse)
        updates.update_rater_sketches(ratings_df, warehouse)
    elif args.kind == "history":
        catalog_df, updates_df = (
            read_table(spark, args.data, name)
            for name in ("film_catalog", "catalog_updates")
        )
        updates.record_catalog_history(catalog_df, updates_df, warehouse)
    else:
        if args.kind != "rating-files" and not updates.is_incremental_initialized(
            warehouse
        ):
            catalog_df = read_table(spark, args.data, "film_catalog")
            updates.initialize_incremental_state(
                read_records(spark, args.data), catalog_df, warehouse
            )
        table, job = _FEED_JOBS[args.kind]
        job(read_table(spark, args.data, table), warehouse)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    table, job = _STREAMING_JOBS[args.kind]
    stream_df = read_file_stream(
        spark, args.inbox, schemas.TABLES[table], args.format, args.files_per_batch
    )
    schedule = Schedule(args.checkpoint, args.interval, args.max_batches)
    job(stream_df, _open_warehouse(spark, args, args.kind != "append"), schedule)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows)


def _list_queries() -> None:
    for name, query in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--target", required=True, help="a folder or a jdbc: address"
    )
    target_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help=f"a JDBC option (the password is taken from ${PASSWORD_ENV_VAR}), or a folder's catalog database",
    )
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="a folder of raw Parquet tables"
    )
    source_parser = argparse.ArgumentParser(add_help=False)
    for flag in ("--infoboxes", "--catalog", "--ratings"):
        source_parser.add_argument(
            flag, required=True, help="a file or a folder of files"
        )

    parser = argparse.ArgumentParser(prog="reelwright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the named queries")

    command = commands.add_parser(
        "load",
        parents=[source_parser, target_parser],
        help="replace movies, append ratings",
    )
    command.add_argument("--infobox-format", choices=INFOBOX_FORMATS, default="json")
    command.add_argument("--catalog-format", choices=TABLE_FORMATS, default="csv")
    command.add_argument("--ratings-format", choices=TABLE_FORMATS, default="csv")
    command.add_argument(
        "--strict", action="store_true", help="stop at an invalid catalog value"
    )
    command.add_argument("--label", help="append the ratings only once under this name")
    command.add_argument(
        "--progress", action="store_true", help="report each batch as it is stored"
    )
    command.set_defaults(run=_run_load)

    command = commands.add_parser(
        "load-files",
        parents=[source_parser, target_parser],
        help="ingest messy files, then load",
    )
    command.add_argument("--label", help="take the files only once under this name")
    command.set_defaults(run=_run_load_files)

    command = commands.add_parser(
        "ingest", parents=[target_parser], help="store or quarantine raw files"
    )
    command.add_argument("kind", choices=_INGEST_JOBS)
    command.add_argument("--files", required=True, help="a file or a folder of files")
    command.add_argument("--label", help="take the files only once under this name")
    command.set_defaults(run=_run_ingest)

    command = commands.add_parser(
        "update", parents=[data_parser, target_parser], help="merge later deliveries"
    )
    command.add_argument("kind", choices=("ratings", "history", *_FEED_JOBS))
    command.set_defaults(run=_run_update)

    command = commands.add_parser(
        "stream", parents=[target_parser], help="follow a folder of new files"
    )
    command.add_argument("kind", choices=_STREAMING_JOBS)
    command.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    command.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    command.add_argument("--format", choices=TABLE_FORMATS, default="parquet")
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--interval", help='keep running, and look for files every "5 minutes"'
    )
    command.add_argument("--max-batches", type=int, help="stop after this many batches")
    command.set_defaults(run=_run_stream)

    command = commands.add_parser(
        "query", parents=[data_parser], help="run a named query"
    )
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    command.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, or on the command line."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    args.run(build_session(args.master), args)
