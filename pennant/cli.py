"""Command-line interface with one subcommand per job, intended to be run by a scheduler.

Commands exit with 0 if all feeds succeed, or 3 if some feeds fail because of bad data. The remaining
feeds are still processed normally.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pennant import schemas
from pennant.plans.dimension.build import rebuild_dimension, refresh_dimension
from pennant.plans.ingest.fetch import fetch_standings, with_endpoints
from pennant.plans.ingest.job import ingest, read_landed
from pennant.plans.load.archive import archive_snapshots
from pennant.plans.load.corrections import merge_corrections
from pennant.plans.load.daily import fetch_and_run_daily, run_daily
from pennant.plans.load.deduplicate import deduplicate
from pennant.plans.load.jobs import (
    resume_unpublished_loads,
    load_full,
    load_incremental,
    load_pending_snapshots,
)
from pennant.plans.load.publish import publish, read_published
from pennant.plans.report.team_summary import TeamSummary
from pennant.registry import named_queries
from pennant.session import build_session
from pennant.sources.dataset import read_history, read_table, table_path
from pennant.sources.files import read_document_files
from pennant.sources.namespace import read_namespace
from pennant.sources.warehouse import Warehouse
from pennant.sources.web import ResponseSource, HttpSource, RecordedSource
from pennant.spec import DEFAULT_SPEC, SnapshotSpec
from pennant.streaming.monitoring import feed_health_stream, feed_silences_stream
from pennant.streaming.snapshots import snapshot_stream
from pennant.streaming.standings import latest_standings_stream, leader_cards_stream
from pennant.streaming.verdicts import verdict_stream

EXIT_FEEDS_FAILED = 3

STREAMS = {
    "snapshots": snapshot_stream,
    "verdicts": verdict_stream,
    "latest-standings": latest_standings_stream,
    "leader-cards": leader_cards_stream,
    "feed-health": feed_health_stream,
    "feed-silences": feed_silences_stream,
}

# Commands that can have per-feed failures return them as a DataFrame; the others return None.
Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pennant").setLevel(logging.INFO)
    failures = options.command(spark or build_session(options.master), options)
    if failures is None or failures.isEmpty():
        return 0
    failures.show(truncate=False)
    return EXIT_FEEDS_FAILED


def _run_fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch standings for every feed and write the responses to the landing directory."""
    results = fetch_standings(
        _read_feeds(spark, options),
        _create_source(spark, options),
        options.landing,
        options.run_time,
    )
    return results.filter("NOT succeeded")


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest payloads from the landing directory as raw snapshots."""
    payloads = _read_payloads(spark, options)
    report = ingest(_open_warehouse(spark, options, payloads), payloads)
    print(f"Stored {report.stored_snapshots} snapshots.")
    return report.failed_feeds


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate snapshots, append new dates to the history table, and publish."""
    warehouse = _open_warehouse(spark, options)
    job = load_full if options.full else load_incremental
    resume_unpublished_loads(warehouse)
    report = job(warehouse, options.run_time, skip_failures=options.skip_failures)
    publish(warehouse, options.run_time)
    return report.failed_feeds


def _run_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load snapshots that passed validation but are missing from the history table, and publish."""
    warehouse = _open_warehouse(spark, options)
    load_pending_snapshots(warehouse, options.run_time)
    publish(warehouse, options.run_time)


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge corrections from snapshots replaced after loading into the history table, and publish."""
    warehouse = _open_warehouse(spark, options)
    resume_unpublished_loads(warehouse)
    changes = merge_corrections(warehouse, options.run_time)
    publish(warehouse, options.run_time)
    changes.groupBy("change_type").count().show()


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch payloads for --feeds or read them from --landing, then ingest, load and publish."""
    if options.landing:
        payloads = _read_payloads(spark, options)
        return run_daily(
            _open_warehouse(spark, options, payloads), payloads, options.run_time
        ).failed_feeds
    feeds = _read_feeds(spark, options)
    source = _create_source(spark, options)
    return fetch_and_run_daily(
        _open_warehouse(spark, options, feeds), feeds, source, options.run_time
    ).failed_feeds


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive old raw snapshots that are fully loaded into the history table."""
    archive_snapshots(_open_warehouse(spark, options), options.before).groupBy(
        "outcome"
    ).count().show()


def _run_dimension(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild or refresh the team dimension."""
    feeds = spark.read.schema(schemas.FEEDS_SCHEMA).parquet(options.feeds)
    team_codes = spark.read.schema(schemas.TEAM_CODES_SCHEMA).parquet(options.mapping)
    warehouse = _open_warehouse(spark, options, feeds)
    source = _create_source(spark, options)
    if options.refresh:
        return refresh_dimension(
            warehouse, feeds, team_codes, source, options.refresh
        ).violations
    return rebuild_dimension(
        feeds, team_codes, source, warehouse.root, warehouse.spec, options.cache
    ).violations


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a dataset's snapshots, validation log and history into an empty warehouse."""
    warehouse = _open_warehouse(
        spark, options, read_table(spark, options.data, "snapshot_catalog")
    )
    tables = {
        "raw_snapshots": warehouse.raw,
        "snapshot_catalog": warehouse.catalog,
        "validation_log": warehouse.log,
        "standings_history": warehouse.history,
    }
    if not all(table.read().isEmpty() for table in tables.values()):
        raise ValueError(f"{warehouse.root} already holds data.")
    for name, table in tables.items():
        table.import_files(table_path(options.data, name))
    publish(warehouse, options.run_time)


def _run_import_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import one feed's daily snapshot tables from a catalog database into the raw table."""
    warehouse = _open_warehouse(spark, options)
    catalog, raw = read_namespace(
        spark, options.database, options.feed_id, options.league_id, warehouse.spec
    )
    raw_without_lineage = raw.withColumns(
        {"payload_id": lit(None), "landed_at": lit(None)}
    )
    warehouse.raw.replace(raw_without_lineage, on=schemas.SNAPSHOT_KEY)
    warehouse.catalog.replace(catalog, on=["feed_id", "table_name"])


def _run_deduplicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a copy of the history table deduplicated by feed, date and team."""
    deduplicate(read_history(spark, options.data), options.target)


def _run_summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the stored team summary from the latest published run."""
    warehouse = _open_warehouse(spark, options)
    TeamSummary(spark, f"{warehouse.root}/team_summary").refresh(
        read_published(warehouse).history
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from the landing directory."""
    job = replace(
        STREAMS[options.job](_open_warehouse(spark, options)),
        state_partitions=options.state_partitions,
    )
    job.start(
        options.landing, options.checkpoint, options.files_per_batch, options.every
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a dataset."""
    result = named_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _open_warehouse(
    spark: SparkSession, options: argparse.Namespace, feeds: DataFrame | None = None
) -> Warehouse:
    spec = SnapshotSpec(
        options.expected_teams, options.season, options.minimum_total, options.prefix
    )
    settings = {"spec": spec, "format": options.format, "namespace": options.namespace}
    if options.buckets:
        return Warehouse(spark, options.warehouse, buckets=options.buckets, **settings)
    return Warehouse.open(spark, options.warehouse, feeds, **settings)


def _read_feeds(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    feeds = spark.read.parquet(options.feeds)
    return (
        with_endpoints(feeds, spark.read.parquet(options.endpoints))
        if options.endpoints
        else feeds
    )


def _read_payloads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (read_document_files if options.json_files else read_landed)(
        spark, options.landing
    )


def _create_source(spark: SparkSession, options: argparse.Namespace) -> ResponseSource:
    if options.recorded:
        return RecordedSource(
            spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(options.recorded)
        )
    return HttpSource()


def _parse_utc(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--buckets",
        type=int,
        help="folders per day; by default as stored, or by the input",
    )
    warehouse_args.add_argument(
        "--format", default="parquet", help="file format of the stored tables"
    )
    warehouse_args.add_argument(
        "--namespace",
        help="catalog database in which the tables can be queried by name",
    )
    warehouse_args.add_argument("--season", type=int, default=DEFAULT_SPEC.season)
    warehouse_args.add_argument(
        "--expected-teams", type=int, default=DEFAULT_SPEC.expected_teams
    )
    warehouse_args.add_argument(
        "--minimum-total", type=float, default=DEFAULT_SPEC.minimum_total
    )
    warehouse_args.add_argument(
        "--prefix", default=DEFAULT_SPEC.prefix, help="start of a snapshot table's name"
    )
    run_time_args = argparse.ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=_parse_utc,
        default="now",
        help="ISO time that the run stamps its rows with",
    )
    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument("--landing", required=True, help="folder of landed files")
    payload_args = argparse.ArgumentParser(add_help=False)
    payload_args.add_argument(
        "--json-files", action="store_true", help="the landed files are JSON documents"
    )
    feed_args = argparse.ArgumentParser(add_help=False)
    feed_args.add_argument("--feeds", required=True, help="Parquet table of feeds")
    http_args = argparse.ArgumentParser(add_help=False)
    http_args.add_argument(
        "--endpoints", help="Parquet table of each feed's standings_url"
    )
    http_args.add_argument(
        "--recorded", help="Parquet table of responses to use instead of the network"
    )
    data_args = argparse.ArgumentParser(add_help=False)
    data_args.add_argument(
        "--data", required=True, help="folder of input tables called NAME.parquet"
    )

    parser = argparse.ArgumentParser(prog="pennant", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("import", _run_import, data_args, warehouse_args, run_time_args)
    import_tables_parser = add_command(
        "import-tables", _run_import_tables, warehouse_args
    )
    import_tables_parser.add_argument("--database", required=True)
    import_tables_parser.add_argument("--feed-id", type=int, required=True)
    import_tables_parser.add_argument("--league-id", type=int, required=True)
    add_command("fetch", _run_fetch, feed_args, http_args, landing_args, run_time_args)
    add_command("ingest", _run_ingest, landing_args, payload_args, warehouse_args)
    load_parser = add_command("load", _run_load, warehouse_args, run_time_args)
    load_parser.add_argument(
        "--full",
        action="store_true",
        help="judge all snapshots anew and replace the log",
    )
    load_parser.add_argument(
        "--skip-failures",
        action="store_true",
        help="load a feed's sound days in any case",
    )
    add_command("resume", _run_resume, warehouse_args, run_time_args)
    add_command("merge", _run_merge, warehouse_args, run_time_args)
    source_group = add_command(
        "daily", _run_daily, payload_args, http_args, warehouse_args, run_time_args
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds", help="Parquet table of the feeds to fetch")
    source_group.add_argument("--landing", help="folder of landed files")
    add_command("archive", _run_archive, warehouse_args).add_argument(
        "--before", type=date.fromisoformat, required=True
    )
    add_command("deduplicate", _run_deduplicate, data_args).add_argument(
        "--target", required=True, help="folder for the copy"
    )
    add_command("summarize", _run_summarize, warehouse_args)
    dimension_parser = add_command(
        "dimension", _run_dimension, feed_args, http_args, warehouse_args
    )
    dimension_parser.add_argument(
        "--mapping", required=True, help="Parquet table of team codes"
    )
    dimension_parser.add_argument(
        "--cache", help="folder in which obtained logos are kept for later runs"
    )
    dimension_parser.add_argument(
        "--refresh",
        metavar="TABLE",
        help="update this table; failed feeds keep their rows",
    )
    stream_parser = add_command("stream", _run_stream, landing_args, warehouse_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's position"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; default one per core",
    )
    stream_parser.add_argument(
        "--every", help='keep watching at this interval, such as "5 minutes"'
    )
    query_parser = add_command("query", _run_query, data_args)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return parser
