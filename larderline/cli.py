"""Command-line interface: ``python -m larderline <command>``, or spark-submit ``__main__.py``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from larderline.plans.collection import fetching
from larderline.plans.collection.downloads import collect_reports
from larderline.plans.collection.scraper import Scraper
from larderline.plans.medallion.bronze import failed_requests_table, land_feed
from larderline.plans.medallion.checks import (
    find_missing_series,
    store_expectation_report,
)
from larderline.plans.medallion.refresh import (
    LandingFolders,
    RefreshRun,
    describe_tables,
    new_run_id,
)
from larderline.queries import Query, all_queries
from larderline.session import get_session
from larderline.sources import pdf
from larderline.sources.archive import SCHEMAS, read_table
from larderline.sources.feeds import FEEDS
from larderline.sources.http import WebClient
from larderline.sources.web_pages import RecallSite
from larderline.storage.scratch import temporary_results
from larderline.storage.warehouse import Table, Warehouse
from larderline.streaming.jobs import STREAM_JOBS
from larderline.streaming.sink import catch_up

_FEEDS = {feed.name: feed for feed in FEEDS}
_SOURCES = ("retail", "cpi", "notices", "reports")

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, client: WebClient = WebClient()) -> None:
    options = _build_parser().parse_args(argv, argparse.Namespace(client=client))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("larderline").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {_summary(query)}")
        return
    with temporary_results():
        options.run(get_session(), options)


def _pull_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch a feed from the statistics service and land the CSV responses."""
    warehouse = _warehouse(spark, options)
    feed = _FEEDS[options.feed]
    requests = fetching.pull_feed(spark, feed, options.url, options.client)
    land_feed(warehouse, requests, feed, options.folder or warehouse.folder(feed.name))
    if failure_count := warehouse.read(failed_requests_table(feed)).count():
        raise SystemExit(
            f"{failure_count} requests failed; their earlier answers stay in place"
        )


def _scrape_notices(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land recall notices from a live crawl or from archived pages."""
    site = RecallSite(options.site)
    if options.data_dir:
        scraper = Scraper.of_archive(spark, options.data_dir, site)
    else:
        scraper = fetching.crawl(spark, site, options.client)
    print(f"Landed in {scraper.land(_warehouse(spark, options), options.folder)}")


def _collect_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the listed reports from new or archived downloads."""
    if options.data_dir:
        sources = read_table(spark, options.data_dir, "report_sources")
        report_files = read_table(spark, options.data_dir, "report_files")
    else:
        manifest = spark.read.json(
            options.sources, SCHEMAS["report_sources"], mode="FAILFAST"
        )
        sources, report_files = fetching.download_reports(manifest, options.client)
    audit_log = collect_reports(
        _warehouse(spark, options), sources, report_files, options.folder
    )
    audit_log.groupBy("status").count().show()


def _refresh_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the ten medallion tables from landed files."""
    warehouse = _warehouse(spark, options)
    refresh = RefreshRun(
        warehouse, options.resume or new_run_id(), extractor=options.extractor
    )
    print(
        f"Run {refresh.run_id}; if it stops, continue it with --resume {refresh.run_id}"
    )
    folders = (
        getattr(options, source) or warehouse.folder(source) for source in _SOURCES
    )
    refresh.from_folders(LandingFolders(*folders))
    describe_tables(warehouse).show(truncate=False)
    store_expectation_report(warehouse).orderBy("dataset", "expectation").show(
        truncate=False
    )
    if missing := find_missing_series(warehouse).count():
        print(
            f"Warning: {missing} requested series are missing or do not reach back far enough"
        )


def _update_live_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a live table with files that have arrived since the last run."""
    job = STREAM_JOBS[options.job]
    if len(options.folders) != len(job.inputs):
        raise SystemExit(
            f"{options.job} needs a folder for each of: {', '.join(job.inputs)}"
        )
    catch_up(spark, job.writer(_warehouse(spark, options), *options.folders))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query over the raw tables, writing any output tables to the namespace if given."""
    query = all_queries()[options.name]
    query_kwargs = _parse_query_arguments(query, options.set)
    warehouse = _warehouse(spark, options) if options.namespace else None
    parameters = inspect.signature(query).parameters
    if "warehouse" in parameters:
        query_kwargs["warehouse"] = warehouse
    if options.stored and "upstream" in parameters:
        query_kwargs["upstream"] = warehouse
    if (options.save_as or options.stored) and warehouse is None:
        raise SystemExit("--save-as and --stored need --namespace")
    result = query(spark, options.data_dir, **query_kwargs)
    if options.save_as:
        result = warehouse.replace(Table(options.save_as, _summary(query)), result)
    result.show()


def _list_superseded_versions(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the folders of earlier table versions, which may be deleted while no job is running."""
    for folder in _warehouse(spark, options).superseded_folders():
        print(folder)


def _parse_query_arguments(query: Query, overrides: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` overrides, casting each value to the type of the parameter's default."""
    parameters = inspect.signature(query).parameters.values()
    types = {
        p.name: type(p.default) for p in parameters if p.default not in (p.empty, None)
    }
    kwargs = {}
    for override in overrides:
        name, _, value = override.partition("=")
        if name not in types:
            raise SystemExit(
                f"Cannot set {name}; this query has: {', '.join(types) or 'nothing'}"
            )
        kwargs[name] = (
            _parse_timestamp(value) if types[name] is datetime else types[name](value)
        )
    return kwargs


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.namespace, options.location)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larderline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, handler: Command, needs_namespace: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(handler), description=_summary(handler)
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--namespace", required=needs_namespace, help="created if missing"
        )
        subparser.add_argument(
            "--location", help="folder of the namespace, if it has to be created"
        )
        return subparser

    pull = add_command("pull", _pull_feed)
    pull.add_argument("feed", choices=list(_FEEDS))
    pull.add_argument(
        "--url", required=True, help="the feed's address, up to the request key"
    )

    scrape = add_command("scrape", _scrape_notices)
    scrape.add_argument(
        "--site", default=RecallSite.base_url, help="the site's address"
    )
    scrape.add_argument(
        "--data-dir", help="take the pages from these raw tables; fetch nothing"
    )

    collect = add_command("collect", _collect_reports)
    input_group = collect.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--sources", help="JSON lines that list the reports to download"
    )
    input_group.add_argument(
        "--data-dir", help="take list and files from these raw tables"
    )
    for ingest_parser in (pull, scrape, collect):
        ingest_parser.add_argument(
            "--folder", help="where to land the files; default: in the namespace"
        )

    refresh = add_command("refresh", _refresh_tables)
    for source in _SOURCES:
        refresh.add_argument(
            f"--{source}", metavar="FOLDER", help="default: in the namespace"
        )
    refresh.add_argument(
        "--resume", metavar="RUN_ID", help="continue a run that stopped"
    )
    refresh.add_argument(
        "--extractor",
        type=pkgutil.resolve_name,
        default=pdf.page_texts,
        metavar="MODULE:FUNCTION",
        help="takes a PDF file's bytes and gives its page texts; default: the built-in reader",
    )

    follow = add_command("follow", _update_live_table)
    follow.add_argument("job", choices=list(STREAM_JOBS))
    follow.add_argument(
        "folders", nargs="+", metavar="FOLDER", help="where the input arrives"
    )

    query = add_command("query", _run_query, needs_namespace=False)
    query.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query.add_argument("--data-dir", required=True, help="folder of the raw tables")
    query.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    query.add_argument(
        "--stored",
        action="store_true",
        help="start from the namespace's clean or silver tables",
    )
    query.add_argument(
        "--save-as", metavar="TABLE", help="store the result in the namespace"
    )

    add_command("superseded", _list_superseded_versions)
    return parser
