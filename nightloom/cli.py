"""Command-line entry points for scheduled jobs. Each exits with status 1 if something needs attention."""

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from nightloom.analytics.validation import ERROR, validate_table
from nightloom.catalogue import FEEDS
from nightloom.catalogue.declared import read_feeds
from nightloom.catalogue.orders import REPLICA_WIDE_ORDER_LINES, WIDE_ORDER_LINES
from nightloom.clock import latest_run_date
from nightloom.operators.history import compute_feed_freshness
from nightloom.plans.feed import Feed
from nightloom.plans.ingest import ingest_landing_folder
from nightloom.plans.load import REJECTED, get_last_cursor
from nightloom.plans.nightly import read_history, run_nightly
from nightloom.plans.refresh import load_backlog, load_daily, load_night
from nightloom.plans.replica import run_cycle
from nightloom.plans.rules import Upsert
from nightloom.plans.views import run_nightly_then_view
from nightloom.session import build_session
from nightloom.sinks.warehouse import Warehouse
from nightloom.sources.base import LandedSource
from nightloom.sources.database import Connection
from nightloom.sources.inputs import Inputs
from nightloom.sources.landing import build_landing_inputs
from nightloom.sources.relational import RelationalSource


def nightly(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Refresh every data object in the manifest."""
    run_args = (
        inputs.table("feed_manifest"),
        options.now,
        warehouse,
        inputs,
        _get_feeds(options),
    )
    report = (
        run_nightly_then_view(*run_args, WIDE_ORDER_LINES)
        if options.wide
        else run_nightly(*run_args)
    )
    for result in report.objects:
        print(result.name, *[task.status for task in result.tasks])
    return not any(report.failed_objects().values())


def load(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Load one feed's dumps or files: the whole backlog, a single night, or specific run dates."""
    feed = _get_feeds(options).get(options.feed)
    if feed is None or not isinstance(feed.source, LandedSource):
        raise SystemExit(f"{options.feed} is no feed of dumps or files")
    if options.run_date:
        results = load_daily(feed, inputs, warehouse, options.run_date)
    elif options.night:
        results = load_night(feed, inputs, warehouse, options.night)
    else:
        results = load_backlog(feed, inputs, warehouse)
    for result in results:
        print(
            result.label,
            result.status,
            f"good={result.good_count}",
            f"bad={result.bad_count}",
        )
    return bool(results) and all(result.status != REJECTED for result in results)


def ingest(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Ingest a landing folder into staging tables and report file counts by outcome."""
    if not options.landing:
        raise SystemExit("name the landing folder with --landing")
    outcome_counts = dict(
        ingest_landing_folder(options.landing, warehouse, _get_feeds(options))
        .groupBy("outcome")
        .count()
        .collect()
    )
    print(*[f"{outcome}={count}" for outcome, count in sorted(outcome_counts.items())])
    return "unreadable" not in outcome_counts


def replicate(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Run one replication cycle for the upserted relational tables: repair, poll, then refresh the wide table."""
    feeds = _select_upsert_feeds(options)
    replicas = Warehouse(inputs.spark, options.replicas)
    wide_view = REPLICA_WIDE_ORDER_LINES
    views = (
        [wide_view]
        if {wide_view.lines, wide_view.details} <= {feed.name for feed in feeds}
        else []
    )
    cycle = run_cycle(
        feeds,
        inputs,
        warehouse,
        replicas,
        latest_run_date(options.now),
        options.overlap_ms,
        views,
    )
    for name, health in cycle.health.items():
        print(name, f"health={health}")
    for poll in cycle.polls:
        print(
            poll.name,
            f"delta_rows={poll.delta_rows}",
            f"reseeded={poll.name in cycle.reseeded}",
        )
    return True


def validate(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """Validate every row of the upserted relational tables against its source."""
    statuses = set()
    for feed in _select_upsert_feeds(options):
        watermarks = feed.source.changes.marks_at(get_last_cursor(feed, warehouse))
        source_df = feed.source.read(inputs)
        checks_df = validate_table(
            source_df,
            feed.table(warehouse).read().select(*source_df.columns),
            feed.rule.keys,
            watermarks,
        )
        for check in checks_df.collect():
            print(
                feed.name,
                check.check_name,
                check.status,
                f"failed_keys={check.failed_keys}",
            )
            statuses.add(check.status)
    return ERROR not in statuses


def status(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """List stale data objects: those that are scheduled but have not loaded for over a day."""
    freshness_df = compute_feed_freshness(
        inputs.table("feed_manifest"), read_history(warehouse), options.now
    )
    stale_rows = sorted(freshness_df.filter("is_stale").collect())
    for row in stale_rows:
        print(
            row.data_object,
            f"age_seconds={row.age_seconds}",
            f"failed_runs_since={row.failed_runs_since}",
        )
    return not stale_rows


def unused(options: Namespace, inputs: Inputs, warehouse: Warehouse) -> bool:
    """List data folders no longer referenced by any table, for a retention job to expire."""
    for folder in warehouse.unused_folders():
        print(folder)
    return True


def _get_feeds(options: Namespace) -> dict[str, Feed]:
    if not options.feeds:
        return FEEDS
    return {
        **FEEDS,
        **read_feeds(
            options.feeds, Connection(options.jdbc_url) if options.jdbc_url else None
        ),
    }


def _select_upsert_feeds(options: Namespace) -> list[Feed]:
    feeds = {
        name: feed
        for name, feed in _get_feeds(options).items()
        if isinstance(feed.source, RelationalSource)
        and feed.source.changes
        and isinstance(feed.rule, Upsert)
    }
    if unknown_tables := set(options.table or ()) - feeds.keys():
        raise SystemExit(
            f"no upserted relational table is called {', '.join(sorted(unknown_tables))}"
        )
    return [feeds[name] for name in options.table or feeds]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="nightloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parsers = {}
    for job in (nightly, load, ingest, replicate, validate, status, unused):
        job_parsers[job] = subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the batch tables"
        )
        subparser.add_argument("--inputs", help="the folder of the raw inputs")
        subparser.add_argument(
            "--landing",
            help="a folder of real files, read in place of the fetched files and dumps",
        )
        subparser.add_argument(
            "--now",
            type=int,
            default=int(time.time()),
            help="the run's start, in epoch seconds",
        )
    for job in (nightly, load, ingest, replicate, validate):
        job_parsers[job].add_argument(
            "--feeds", help="a JSON file that declares further feeds"
        )
        job_parsers[job].add_argument(
            "--jdbc-url", help="the database of the tables declared there"
        )
    for job in (replicate, validate):
        job_parsers[job].add_argument(
            "--table", action="append", help="only this table; may be repeated"
        )
    job_parsers[nightly].add_argument(
        "--wide", action="store_true", help="then refresh the wide order-line table"
    )
    job_parsers[load].add_argument("feed")
    job_parsers[load].add_argument(
        "--run-date", type=date.fromisoformat, action="append", help="for daily reports"
    )
    job_parsers[load].add_argument(
        "--night", type=date.fromisoformat, help="only what arrived on this night"
    )
    job_parsers[replicate].add_argument(
        "--replicas", required=True, help="the folder of the replicas"
    )
    job_parsers[replicate].add_argument(
        "--overlap-ms", type=int, default=0, help="how far to re-read behind the marks"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightloom").setLevel(logging.INFO)
    spark = build_session()
    inputs = (
        build_landing_inputs(spark, options.landing, options.inputs)
        if options.landing
        else Inputs(spark, options.inputs)
    )
    return 0 if options.job(options, inputs, Warehouse(spark, options.warehouse)) else 1
