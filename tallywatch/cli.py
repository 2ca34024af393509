"""Vendor-spend alerts for accounts payable. Paths may be local or any URI that Spark can read."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch import schemas
from tallywatch.operators.csv_checks import add_line_numbers
from tallywatch.operators.feed import AS_WRITTEN, INTENDED, Rules
from tallywatch.operators.feed_reports import preview_alerts
from tallywatch.plans import backfill, cleaning, feeds
from tallywatch.plans.ledger import ALERT_CHANGES, Ledger
from tallywatch.queries import catalog
from tallywatch.session import build_session
from tallywatch.sources.csv_files import (
    list_current_alert_files,
    list_superseded_alert_paths,
)
from tallywatch.sources.csv_lines import read_text_lines
from tallywatch.sources.store import Store
from tallywatch.sources.tables import TABLE_SCHEMAS
from tallywatch.streaming import alerts, tables
from tallywatch.streaming.landing import read_csv_stream, read_parquet_stream
from tallywatch.streaming.sink import Sink

_THRESHOLD_HELP = {
    "min_gap_days": "a longer silence raises a gap alert",
    "horizon_days": "coverage further ahead raises an accrual alert",
    "min_run": "this many billed months in a row make a vendor regular",
}

# Maps each streaming job name to its function and the schemas of its landing directories.
_STREAMS = {
    "monthly-spend": (tables.track_monthly_spend, [schemas.INVOICES]),
    "latest-changes": (tables.track_latest_changes, [schemas.INVOICE_CHANGES]),
    "change-intake": (tables.track_change_intake, [schemas.INVOICE_CHANGES]),
    "gap-alerts": (alerts.track_gap_alerts, [schemas.INVOICES]),
    "accrual-alerts": (
        alerts.track_accrual_alerts,
        [schemas.INVOICES, schemas.LINE_ITEMS],
    ),
    "spike-alerts": (alerts.track_spike_alerts, [schemas.INVOICES]),
    "missing-alerts": (alerts.track_missing_alerts, [schemas.INVOICES]),
}


def _read_optional_table(
    spark: SparkSession, args: Namespace, table: str
) -> DataFrame | None:
    path = getattr(args, table)
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path) if path else None


def _rules(args: Namespace) -> Rules:
    thresholds = {name: getattr(args, name) for name in _THRESHOLD_HELP}
    return replace(AS_WRITTEN if args.as_written else INTENDED, **thresholds)


def _show_alert_preview(feed_df: DataFrame) -> None:
    preview_alerts(feed_df).orderBy("alert_type", "preview_no").show(truncate=False)


def _run_feed(spark: SparkSession, args: Namespace) -> None:
    """Read invoice and line-item CSV files, apply the four rules, and publish the alerts as CSV."""
    feed_df = feeds.publish_csv_feed(
        spark, args.invoices, args.line_items, args.output, _rules(args)
    )
    _show_alert_preview(feed_df)


def _run_feed_files(spark: SparkSession, args: Namespace) -> None:
    """List the files in the current CSV feed for downstream consumers."""
    print(*list_current_alert_files(spark, args.output), sep="\n")


def _run_store_feed(spark: SparkSession, args: Namespace) -> None:
    """Apply the four rules to Parquet tables, and replace the stored alert table."""
    inputs = _read_optional_table(spark, args, "invoices"), _read_optional_table(
        spark, args, "line_items"
    )
    _show_alert_preview(
        feeds.publish_feed(Store(spark, args.store), *inputs, _rules(args))
    )


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill alerts for a month range, one directory per month, and show the latest months."""
    store = Store(spark, args.store)
    inputs = _read_optional_table(spark, args, "invoices"), _read_optional_table(
        spark, args, "line_items"
    )
    month_range = args.first, args.last
    backfill.backfill_alerts(
        store, *inputs, *month_range, resume=args.resume, rules=_rules(args)
    )
    backfill.build_backfill_manifest(store).orderBy(
        "alert_month", ascending=False
    ).show()


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load valid CSV records into typed tables, and quarantine invalid lines."""
    paths = (args.invoices, args.line_items)
    line_dfs = [add_line_numbers(read_text_lines(spark, path)) for path in paths]
    quarantined_df = cleaning.quarantine_csv_lines(Store(spark, args.store), *line_dfs)
    quarantined_df.groupBy("source_table").count().show()


def _run_deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate invoice headers, and store conflicting versions separately."""
    deduped_df = cleaning.publish_deduplicated(
        Store(spark, args.store), _read_optional_table(spark, args, "invoices")
    )
    deduped_df.groupBy("versions").count().orderBy("versions").show()


def _run_normalize_ids(spark: SparkSession, args: Namespace) -> None:
    """Store invoices and line items, normalizing ids that differ in case or surrounding spaces."""
    inputs = _read_optional_table(spark, args, "invoices"), _read_optional_table(
        spark, args, "line_items"
    )
    cleaning.publish_normalized(Store(spark, args.store), *inputs).groupBy(
        "id_kind"
    ).count().show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Initialize a ledger from an invoice extract. With line items, it also maintains alerts."""
    inputs = _read_optional_table(spark, args, "invoices"), _read_optional_table(
        spark, args, "line_items"
    )
    Ledger(Store(spark, args.store), _rules(args)).load(
        *inputs, monthly_spend=args.monthly_spend
    )


def _run_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge invoice changes into a ledger, and update its monthly spend and alerts."""
    ledger = Ledger(Store(spark, args.store), _rules(args))
    merge_fn = ledger.merge_by_month if args.by_month else ledger.merge
    start_version = ledger.store.version
    if args.line_items:
        ledger.add_lines(_read_optional_table(spark, args, "line_items"))
    merge_fn(_read_optional_table(spark, args, "invoice_changes"))
    if ALERT_CHANGES in ledger.store.tables:
        ledger.alert_changes(start_version).groupBy(
            "status", "alert_type"
        ).count().show(truncate=False)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each CSV file in a landing directory to a typed Parquet table exactly once."""
    stream_df = read_csv_stream(
        spark, args.landing, TABLE_SCHEMAS[args.kind], args.files_per_batch
    )
    Sink(args.table, args.every).append(stream_df).awaitTermination()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet files from landing directories to update alerts or a summary table."""
    job, input_schemas = _STREAMS[args.job]
    if len(args.landing) != len(input_schemas):
        raise SystemExit(f"{args.job} reads {len(input_schemas)} landing folder(s)")
    streams = [
        read_parquet_stream(spark, landing_dir, schema, args.files_per_batch)
        for landing_dir, schema in zip(args.landing, input_schemas)
    ]
    options = {"rules": _rules(args)} if args.job.endswith("-alerts") else {}
    job(*streams, Sink(args.store, args.every), **options).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory, show the result, and optionally store it."""
    query = catalog()[args.name]
    if args.date and len(inspect.signature(query).parameters) < 3:
        raise SystemExit(f"{args.name} takes no date")
    result_df = query(spark, args.data_dir, *([args.date] if args.date else []))
    if args.store:
        result_df = Store(spark, args.store).publish(args.name, result_df)
    result_df.show(truncate=60)


def _run_show(spark: SparkSession, args: Namespace) -> None:
    """List a store's tables, or show the first rows of the given table."""
    store = Store(spark, args.store)
    if args.table:
        store.read(args.table).show(truncate=60)
    else:
        print(f"version {store.version}", *store.tables, sep="\n")


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the paths in a store or CSV feed that its current version no longer references."""
    store = Store(spark, args.store)
    for path in store.superseded_paths() + list_superseded_alert_paths(
        spark, args.store
    ):
        print(path)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _add_rule_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    group.add_argument(
        "--as-written",
        action="store_true",
        help="use the older variants, to reproduce an old feed",
    )
    for name, help_text in _THRESHOLD_HELP.items():
        flag = "--" + name.replace("_", "-")
        default = getattr(INTENDED, name)
        group.add_argument(
            flag, type=int, default=default, help=f"{help_text} ({default})"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallywatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    feed_parser = add_command("feed", _run_feed, "invoices", "line_items", "output")
    add_command("feed-files", _run_feed_files, "output")
    store_feed_parser = add_command(
        "store-feed", _run_store_feed, "invoices", "line_items", "store"
    )
    backfill_parser = add_command(
        "backfill", _run_backfill, "invoices", "line_items", "store"
    )
    backfill_parser.add_argument(
        "--first", type=month, default=date.min, metavar="YYYY-MM"
    )
    backfill_parser.add_argument(
        "--last", type=month, default=date.max, metavar="YYYY-MM"
    )
    backfill_parser.add_argument(
        "--resume", action="store_true", help="keep the months already finished"
    )
    add_command("quarantine", _run_quarantine, "invoices", "line_items", "store")
    add_command("deduplicate", _run_deduplicate, "invoices", "store")
    add_command("respell", _run_normalize_ids, "invoices", "line_items", "store")

    load_parser = add_command("load", _load, "invoices", "store")
    load_parser.add_argument(
        "--monthly-spend", action="store_true", help="also keep spend per month"
    )
    merge_parser = add_command("merge", _run_merge, "invoice_changes", "store")
    merge_parser.add_argument(
        "--by-month", action="store_true", help="commit one month at a time"
    )
    load_parser.add_argument(
        "--line-items", help="the Parquet lines that the alerts are based on"
    )
    merge_parser.add_argument(
        "--line-items", help="Parquet lines that have come in since the last merge"
    )

    ingest_parser = add_command("ingest", _run_ingest, "landing", "table")
    ingest_parser.add_argument(
        "--kind", choices=["invoices", "line_items"], default="invoices"
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("landing", nargs="+")
    stream_parser.add_argument("store")
    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument(
            "--every", help='keep running, with a batch every "5 minutes" or so'
        )
        subparser.add_argument("--files-per-batch", type=int)
    for subparser in (
        feed_parser,
        store_feed_parser,
        backfill_parser,
        load_parser,
        merge_parser,
        stream_parser,
    ):
        _add_rule_options(subparser)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=catalog(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--date", type=date.fromisoformat, help="the as-of date or model cutoff"
    )
    query_parser.add_argument(
        "--store", help="keep the rows in this store, under the query's name"
    )
    subparsers.add_parser("queries", help="List the named queries.")
    add_command("show", _run_show, "store").add_argument("table", nargs="?")
    add_command("superseded", _run_superseded, "store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog().items():
            print(f"{name:36}{query.__doc__}")
    else:
        args.run(build_session(), args)
