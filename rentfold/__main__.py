"""Command-line interface. Run `python -m rentfold --help` for usage."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from rentfold.jobs import discover_jobs
from rentfold.operators.remote_calls import RateLimitedService
from rentfold.plans.backfill import repair_lake
from rentfold.plans.compaction import ROWS_PER_FILE, compact_bronze
from rentfold.plans.download import crawl, repair
from rentfold.plans.ingest import EmptyCrawlError, ingest
from rentfold.plans.lineage import build_card_lineage
from rentfold.plans.nightly import run_nights
from rentfold.plans.refine import load_current_lookup, refine
from rentfold.schemas import (
    CRAWL_RUNS_SCHEMA,
    SAVED_SEARCHES_SCHEMA,
    STORED_PAGES_SCHEMA,
)
from rentfold.session import build_session
from rentfold.sources.geocoder import HttpGeocoder
from rentfold.sources.lake import Lake
from rentfold.sources.site import HttpSite
from rentfold.sources.tables import read_parquet


def _run_download(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.searches.endswith(".csv"):
        searches = spark.read.schema(SAVED_SEARCHES_SCHEMA).csv(
            args.searches, header=True, enforceSchema=False, mode="FAILFAST"
        )
    else:
        searches = read_parquet(spark, args.searches, SAVED_SEARCHES_SCHEMA)
    site = RateLimitedService(
        HttpSite(args.user_agent), args.calls_per_second, args.connections
    )
    if args.repair:
        repair(
            searches,
            args.pages,
            site,
            args.runs and read_parquet(spark, args.runs, CRAWL_RUNS_SCHEMA),
        )
    else:
        run_id = int(f"{args.date:%Y%m%d}") if args.run_id is None else args.run_id
        crawl(searches, args.date, run_id, args.pages, site)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    if (
        not ingest(
            spark, args.pages, Lake(args.lake).bronze, args.first, args.last
        ).filed
        and not args.allow_empty
    ):
        raise EmptyCrawlError(f"no cards from {args.first} to {args.last}")


def _run_refine(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(args.lake, args.table)
    refine(
        spark,
        args.bronze or lake.bronze,
        args.lookup,
        lake,
        _build_geocoder(args),
        args.tolerant,
    )


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    options = args.runs, _build_geocoder(args), args.tolerant, args.allow_empty
    run_nights(
        spark,
        args.pages,
        args.lookup,
        Lake(args.lake, args.table),
        args.first,
        args.last,
        *options,
    )


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    compact_bronze(spark, args.bronze, args.rows_per_file or None)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    report = repair_lake(
        spark, args.pages, args.lookup, Lake(args.lake, args.table), dict(args.fallback)
    )
    report.filter("repaired_rows > 0").orderBy("scrape_date").show(report.count())


def _run_trace(spark: SparkSession, args: argparse.Namespace) -> None:
    pages = read_parquet(spark, args.pages, STORED_PAGES_SCHEMA)
    build_card_lineage(
        pages, load_current_lookup(spark, args.lookup), Lake(args.lake).lineage
    ).groupBy("fate").count().show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_jobs()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_geocoder(args: argparse.Namespace) -> RateLimitedService | None:
    if not args.geocoder:
        return None
    return RateLimitedService(
        HttpGeocoder(args.geocoder, args.key_variable), args.calls_per_second
    )


def _build_parser() -> argparse.ArgumentParser:
    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument(
        "--lake", required=True, help="folder that holds bronze, silver and gold"
    )

    page_options = argparse.ArgumentParser(add_help=False)
    page_options.add_argument(
        "--pages", required=True, help="Parquet table of stored search pages"
    )
    page_options.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="first date"
    )
    page_options.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="last date"
    )
    page_options.add_argument(
        "--allow-empty",
        action="store_true",
        help="only warn if the crawl found no cards",
    )

    run_options = argparse.ArgumentParser(add_help=False)
    run_options.add_argument(
        "--runs",
        help="Parquet table of the crawler's runs, for nights that stored no page",
    )

    gold_options = argparse.ArgumentParser(add_help=False)
    gold_options.add_argument(
        "--lookup", required=True, help="Parquet table of geocoder candidates"
    )
    gold_options.add_argument(
        "--table", default=Lake.table, help="serving table, as database.table"
    )
    gold_options.add_argument(
        "--tolerant",
        action="store_true",
        help="match respelled addresses to known ones",
    )
    gold_options.add_argument(
        "--geocoder", help="URL of a service to ask about unknown addresses"
    )
    gold_options.add_argument(
        "--key-variable", help="environment variable with the service's key"
    )
    gold_options.add_argument("--calls-per-second", type=float, default=10.0)

    parser = argparse.ArgumentParser(prog="python -m rentfold")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    download_cmd = add_command(
        "download",
        _run_download,
        "fetch the planned pages of the saved searches",
        run_options,
    )
    download_cmd.add_argument(
        "--searches", required=True, help="Parquet table or CSV file of saved searches"
    )
    download_cmd.add_argument(
        "--pages", required=True, help="Parquet folder that the pages are appended to"
    )
    mode_group = download_cmd.add_mutually_exclusive_group(required=True)
    mode_group.add_argument("--date", type=date.fromisoformat, help="the date to crawl")
    mode_group.add_argument(
        "--repair", action="store_true", help="fetch what the stored dates lack"
    )
    download_cmd.add_argument(
        "--run-id",
        type=int,
        help="a higher one crawls the date afresh; default YYYYMMDD",
    )
    download_cmd.add_argument(
        "--calls-per-second", type=float, default=0.2, help="over all connections"
    )
    download_cmd.add_argument("--connections", type=int, default=1)
    download_cmd.add_argument("--user-agent", default=HttpSite.user_agent)
    add_command(
        "ingest",
        _run_ingest,
        "turn stored pages into bronze snapshots",
        lake_options,
        page_options,
    )
    refine_cmd = add_command(
        "refine",
        _run_refine,
        "rebuild silver and gold, then publish",
        lake_options,
        gold_options,
    )
    refine_cmd.add_argument("--bronze", help="read these snapshots and not the lake's")
    add_command(
        "night",
        _run_nightly,
        "ingest, then refine, and keep the ledger of nights",
        lake_options,
        page_options,
        run_options,
        gold_options,
    )
    compact_cmd = add_command(
        "compact", _run_compact, "merge the small files of a bronze folder"
    )
    compact_cmd.add_argument(
        "--bronze", required=True, help="folder with a subfolder per scrape_date"
    )
    compact_cmd.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="0 for one file per date",
    )
    backfill_cmd = add_command(
        "backfill",
        _run_backfill,
        "read the pages again after a redesign, and publish",
        lake_options,
    )
    backfill_cmd.add_argument(
        "--table", default=Lake.table, help="serving table, as database.table"
    )
    backfill_cmd.add_argument(
        "--fallback",
        required=True,
        nargs=2,
        action="append",
        metavar=("OLD", "NEW"),
        help="a selector, and the one to try where it matches nothing",
    )
    trace_cmd = add_command(
        "trace",
        _run_trace,
        "write down what became of every scraped card",
        lake_options,
    )
    for cmd in (backfill_cmd, trace_cmd):
        cmd.add_argument(
            "--pages", required=True, help="Parquet table of stored search pages"
        )
        cmd.add_argument(
            "--lookup", required=True, help="Parquet table of geocoder candidates"
        )
    query_cmd = add_command(
        "query", _run_query, "run a report, model or stream on a data folder"
    )
    jobs = discover_jobs()
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in jobs.items()
    )
    query_cmd.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    query_cmd.add_argument("--data", required=True, help="folder with the input tables")
    query_cmd.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rentfold").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


if __name__ == "__main__":
    main()
