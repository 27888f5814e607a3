"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tickmart.functions.clock import to_seoul_time
from tickmart.headlines.classifier import TitleClassifier
from tickmart.headlines.titles import Publisher
from tickmart.jobs import (
    audit,
    collect_filings,
    collect_news,
    collect_prices,
    gate,
    pickup,
    restore,
    serve,
    upkeep,
)
from tickmart.jobs.load import RECOVERY_FILE_LIMIT, Loader, get_loader_class
from tickmart.jobs.mart import VIEWS, Mart
from tickmart.operators import ledger, monitoring, prices
from tickmart.operators.checks import QualityError
from tickmart.plans.catalog import discover_queries
from tickmart.plans.dataset import Dataset
from tickmart.session import create_local_session, create_submit_session
from tickmart.sources import landed
from tickmart.sources.files import LockLost, LockTimeout
from tickmart.sources.lake import SERVING_SCHEMA, Lake
from tickmart.sources.landing_zone import Landing
from tickmart.streaming import alerts, news, quotes
from tickmart.streaming.chaining import run_streaming_pipeline, stream_lake_table

Arguments = argparse.Namespace

_RESPONSE_READERS = {
    "quotes": ("broker_payloads", landed.read_broker_files),
    "bars": ("broker_payloads", landed.read_broker_files),
    "news": ("feed_payloads", landed.read_feed_files),
    "filings": ("disclosure_pages", landed.read_disclosure_files),
}
# Maps each audit to its check function and the input table listing the expected collections.
_AUDITS = {
    "broker": (audit.check_broker_folder, "broker_payloads"),
    "feeds": (audit.check_feed_folder, "feed_payloads"),
}
# Maps each single-source landing directory option to its input table.
_LANDING_TABLES = {
    "broker": "broker_payloads",
    "feeds": "feed_payloads",
    "filings": "disclosure_pages",
}
# Maps each stream to its start function and input tables.
_STREAMS = {
    "collect-quotes": (quotes.collect, "broker_payloads"),
    "load-quotes": (quotes.load, "silver_quotes"),
    "last-quotes": (quotes.track_last_quotes, "silver_quotes"),
    "news": (news.load, "feed_payloads"),
    "quality": (alerts.watch_quality, "quality_files"),
    "overdue": (alerts.watch_overdue, "silver_manifests", "load_ledger"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid requests and failed checks exit with a message and status 1."""
    arguments = _build_parser().parse_args(argv)
    if arguments.run is None:
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    spark = (
        create_local_session(arguments.local)
        if arguments.local
        else create_submit_session()
    )
    try:
        arguments.run(spark, arguments)
    except (
        ValueError,
        QualityError,
        LockLost,
        LockTimeout,
        upkeep.HealthCheckError,
    ) as exc:
        raise SystemExit(str(exc)) from exc
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise SystemExit(str(exc)) from exc
        raise


def _build_dataset(spark: SparkSession, arguments: Arguments) -> Dataset:
    return Dataset(
        spark, arguments.data, arguments.graph_csv, Publisher(*arguments.publisher)
    )


def _build_lake(
    spark: SparkSession, arguments: Arguments, partition_by_stock: bool = False
) -> Lake:
    return Lake(spark, arguments.lake, partition_by_stock, schema=arguments.schema)


def _build_loader(spark: SparkSession, arguments: Arguments, source: str) -> Loader:
    return get_loader_class(source)(
        _build_lake(spark, arguments), only_passed=arguments.only_passed
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query against a directory of input tables."""
    result_df = discover_queries()[arguments.name](spark, arguments.data)
    if arguments.out:
        result_df.write.parquet(arguments.out)
    else:
        result_df.show()


def _collect(spark: SparkSession, arguments: Arguments) -> None:
    """Ingest landed responses into the lake."""
    lake = _build_lake(spark, arguments, arguments.stock_folders)
    dataset = _build_dataset(spark, arguments)
    table, read_files = _RESPONSE_READERS[arguments.kind]
    if arguments.days and not arguments.landed:
        raise ValueError("--days chooses among the folders of --landed")
    landing_dir = arguments.landed
    responses = (
        read_files(spark, landing_dir, arguments.days)
        if landing_dir
        else dataset[table]
    )
    strict = not arguments.allow_failures
    match arguments.kind:
        case "quotes":
            collect_prices.collect_quotes(lake, responses, strict=strict)
        case "bars":
            collect_prices.collect_bars(lake, responses, strict)
        case "news":
            collect_news.collect_news(
                lake, responses, dataset.classifier(), strict=strict
            )
        case "filings":
            collect_filings.collect_filings(lake, responses, strict)


def _pick_up(spark: SparkSession, arguments: Arguments) -> None:
    """Validate unprocessed landed files and ingest the accepted ones into silver."""
    landings = Landing.all_below(arguments.landed) if arguments.landed else []
    for option, table in _LANDING_TABLES.items():
        landings += [
            Landing.of_source(table, root) for root in getattr(arguments, option)
        ]
    if not landings:
        raise ValueError("name a folder with --landed, --broker, --feeds or --filings")
    lake = _build_lake(spark, arguments)
    classifier = _build_dataset(spark, arguments).classifier()
    run = pickup.pick_up(
        lake, landings, classifier, arguments.late, to_mart=arguments.to_mart
    )
    print(
        f"run {run.run_no} listed {run.days_listed} days and took {run.files_taken} files"
    )


def _gate(spark: SparkSession, arguments: Arguments) -> None:
    """Collect quotes and news, and load only the collections that pass every check."""
    lake = _build_lake(spark, arguments)
    dataset = _build_dataset(spark, arguments)
    responses = dataset["broker_payloads"], dataset["feed_payloads"]
    gate.collect_and_load(
        lake, *responses, dataset.classifier(), not arguments.allow_failures
    )


def _audit(spark: SparkSession, arguments: Arguments) -> None:
    """Validate the files in a bronze directory and check that each collection in --data has one."""
    check, table = _AUDITS[arguments.kind]
    expected = _build_dataset(spark, arguments)[table] if arguments.data else None
    strict = not arguments.allow_failures
    check(
        _build_lake(spark, arguments), arguments.landed, expected, strict, arguments.new
    )


def _recheck(spark: SparkSession, arguments: Arguments) -> None:
    """Rerun the silver checks on files listed in manifests and store any changed results."""
    gate.recheck_silver(
        _build_lake(spark, arguments), arguments.days, not arguments.allow_failures
    )


def _release(spark: SparkSession, arguments: Arguments) -> None:
    """Load held files that have since passed their checks and print counts of those still held."""
    lake = _build_lake(spark, arguments)
    gate.release_held(lake)
    held_counts = gate.get_held_files(lake).groupBy("source", "held_for").count()
    for source, reason, count in sorted(held_counts.collect()):
        print(f"{source}: {count} held for {reason}")


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Run one scheduled load for each source that is due."""
    run_at = to_seoul_time(arguments.at)
    for source in ledger.SCHEDULES:
        _build_loader(spark, arguments, source).run_scheduled(run_at)


def _catch_up(spark: SparkSession, arguments: Arguments) -> None:
    """Backfill all missed scheduled loads for both sources."""
    for source in ledger.SCHEDULES:
        _build_loader(spark, arguments, source).catch_up(until=to_seoul_time())


def _recover(spark: SparkSession, arguments: Arguments) -> None:
    """Load files that have no load marker and are outside the scheduled lookback window."""
    loader = _build_loader(spark, arguments, arguments.source)
    loader.recover(
        arguments.start, arguments.end, None if arguments.all else arguments.max_files
    )


def _rebuild(spark: SparkSession, arguments: Arguments) -> None:
    """Fully rebuild the mart from the silver tables in the lake or in --data."""
    lake = _build_lake(spark, arguments)
    if arguments.data:
        dataset = _build_dataset(spark, arguments)
        restore.rebuild_from_external(
            lake, *dataset.silver(), dataset.classifier(), arguments.only_passed
        )
    else:
        restore.rebuild_from_lake(lake, arguments.only_passed)
    Mart(lake).summary().show(truncate=False)


def _replay(spark: SparkSession, arguments: Arguments) -> None:
    """Restore silver and the mart from the lake's bronze layer."""
    lake = _build_lake(spark, arguments)
    classifier = _build_dataset(spark, arguments).classifier()
    restore.replay_bronze(lake, classifier, arguments.since, arguments.only_passed)


def _import(spark: SparkSession, arguments: Arguments) -> None:
    """Import directories of externally written silver files; with --data, classify their titles."""
    input_dirs = arguments.quotes, arguments.bars, arguments.articles
    if not any(input_dirs):
        raise ValueError("name a folder with --quotes, --bars or --articles")
    dataset = _build_dataset(spark, arguments)
    classifier = (
        dataset.classifier()
        if arguments.data
        else TitleClassifier(publisher=dataset.publisher)
    )
    restore.import_silver(
        _build_lake(spark, arguments), *input_dirs, classifier, arguments.only_passed
    )


def _reclassify(spark: SparkSession, arguments: Arguments) -> None:
    """Update the stored classifications after a change to the graph or the rules."""
    classifier = _build_dataset(spark, arguments).classifier()
    print(
        Mart(_build_lake(spark, arguments)).reclassify(classifier).count(),
        "events changed",
    )


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Write manifests for silver files that are not in any manifest and have not been loaded."""
    lake = _build_lake(spark, arguments)
    written_files = ledger.get_written_files(
        lake.silver.quotes.read(), lake.silver.articles.read()
    )
    manifests_and_ledger = lake.silver.manifests.read(), lake.ops.ledger.read()
    print(
        upkeep.repair_manifests(lake, written_files, *manifests_and_ledger).count(),
        "manifests added",
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the quotes from the lake or --data into a few large files per day."""
    lake = _build_lake(spark, arguments)
    if arguments.data:
        quotes_df = _build_dataset(spark, arguments)["silver_quotes"]
    else:
        quotes_df = lake.silver.quotes.read(arguments.days)
    upkeep.compact_quotes(lake, quotes_df, arguments.days)


def _compact_mart(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the closed daily partitions of the fact tables, ledger and load reports."""
    upkeep.compact_mart(_build_lake(spark, arguments), arguments.before)


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Register the mart's serving views in the catalog's --schema without loading or copying data."""
    Mart(_build_lake(spark, arguments)).publish(*VIEWS, take_over=True)


def _health(spark: SparkSession, arguments: Arguments) -> None:
    """Print the last hour's quality summary, and fail unless the lake is healthy."""
    lake = _build_lake(spark, arguments)
    check_at = to_seoul_time(arguments.at)
    summary = monitoring.build_quality_reports(
        upkeep.read_recent_results(lake, check_at), check_at
    ).first()
    print(summary.report if summary else "no checks ran in the last hour")
    upkeep.require_healthy_lake(lake, check_at)


def _incidents(spark: SparkSession, arguments: Arguments) -> None:
    """Write incidents (consecutive failures of a check) and their resolution times as JSON."""
    incidents_df = upkeep.get_lake_incidents(
        _build_lake(spark, arguments), arguments.days
    )
    output_df = (
        incidents_df.filter("resolved_at IS NULL") if arguments.open else incidents_df
    )
    output_df.write.json(arguments.out, ignoreNullFields=False)


def _prices(spark: SparkSession, arguments: Arguments) -> None:
    """Write the price page response as JSON."""
    mart = Mart(_build_lake(spark, arguments))
    serve.get_price_response(mart, arguments.stock, arguments.range).write_json(
        arguments.out
    )


def _latest(spark: SparkSession, arguments: Arguments) -> None:
    """Write the latest quotes for the front page as JSON."""
    response_df = serve.get_latest_prices(Mart(_build_lake(spark, arguments)))
    response_df.write.json(arguments.out, ignoreNullFields=False)


def _events(spark: SparkSession, arguments: Arguments) -> None:
    """Write the event page response as JSON."""
    mart = Mart(_build_lake(spark, arguments))
    response_df = serve.get_events(mart, arguments.stock, arguments.scope)
    response_df.write.json(arguments.out, ignoreNullFields=False)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming query over the lake's tables or over files arriving in --data."""
    lake = _build_lake(spark, arguments)
    dataset = _build_dataset(spark, arguments)
    start_stream, *tables = _STREAMS[arguments.name]
    if arguments.only_passed and start_stream is news.load:
        raise ValueError(
            "this stream writes no silver to check; use live, or drop --only-passed"
        )
    if arguments.only_passed and start_stream is quotes.load:
        if not arguments.data:
            # Stream the manifests: the lake writes rows first, then check results, then manifests.
            start_stream, tables = quotes.load_listed, ["silver_manifests"]
        start_stream = partial(start_stream, only_passed=True)
    if start_stream is alerts.watch_overdue and not arguments.data:
        start_stream, tables = alerts.watch_own_overdue, []
    inputs = [
        dataset.stream(name) if arguments.data else stream_lake_table(lake, name)
        for name in tables
    ]
    if start_stream is news.load:
        inputs.append(dataset.classifier())
    start_stream(lake, *inputs, arguments.every).awaitTermination()


def _live(spark: SparkSession, arguments: Arguments) -> None:
    """Run collectors, loaders and monitors as chained streams, for the sources in --data."""
    lake = _build_lake(spark, arguments)
    dataset = _build_dataset(spark, arguments)
    payloads = (
        dataset.stream("broker_payloads") if dataset.has("broker_payloads") else None
    )
    feed_args = (
        (dataset.stream("feed_payloads"), dataset.classifier())
        if dataset.has("feed_payloads")
        else ()
    )
    run_streaming_pipeline(
        lake, payloads, arguments.every, *feed_args, only_passed=arguments.only_passed
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickmart", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--graph-csv",
        nargs=2,
        metavar=("NODES", "EDGES"),
        help="jobs read the graph from these",
    )
    parser.add_argument(
        "--publisher",
        nargs=2,
        default=(),
        metavar=("NAME", "TAG"),
        help="signature that jobs cut",
    )
    parser.add_argument(
        "--only-passed",
        action="store_true",
        help="load only files with a stored silver pass",
    )
    parser.add_argument(
        "--schema", default=SERVING_SCHEMA, help="of the views in the catalog"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    dir_help = {
        "lake": "root of the lake",
        "data": "the input tables",
        "landed": "a folder with one file per response",
        "out": "a new folder",
    }

    def add_command(name, handler, *required_dirs, optional_dirs=()):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_option in (*required_dirs, *optional_dirs):
            subparser.add_argument(
                f"--{dir_option}",
                required=dir_option in required_dirs,
                metavar="DIR",
                help=dir_help[dir_option],
            )
        return subparser

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--out", metavar="DIR", help="write all rows as Parquet, not a preview"
    )

    collect_parser = add_command(
        "collect", _collect, "lake", "data", optional_dirs=["landed"]
    )
    collect_parser.add_argument("kind", choices=_RESPONSE_READERS)
    collect_parser.add_argument(
        "--stock-folders", action="store_true", help="split each day by stock"
    )
    collect_parser.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        default=(),
        help="of --landed, else all",
    )

    pickup_parser = add_command(
        "pick-up", _pick_up, "lake", "data", optional_dirs=["landed"]
    )
    pickup_parser.add_argument(
        "--late", action="store_true", help="search the finished days too"
    )
    pickup_parser.add_argument(
        "--to-mart", action="store_true", help="load new bars and filings too"
    )
    for option in _LANDING_TABLES:
        pickup_parser.add_argument(f"--{option}", nargs="+", default=(), metavar="DIR")

    audit_parser = add_command(
        "audit", _audit, "lake", "landed", optional_dirs=["data"]
    )
    audit_parser.add_argument("kind", choices=_AUDITS)
    audit_parser.add_argument(
        "--new", action="store_true", help="skip finished days once checked"
    )

    recheck_parser = add_command("recheck", _recheck, "lake")
    recheck_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="of the manifests"
    )

    for subparser in (
        collect_parser,
        audit_parser,
        recheck_parser,
        add_command("gate", _gate, "lake", "data"),
    ):
        subparser.add_argument(
            "--allow-failures", action="store_true", help="end with status 0"
        )

    import_parser = add_command("import", _import, "lake", optional_dirs=["data"])
    for table in ("quotes", "bars", "articles"):
        import_parser.add_argument(f"--{table}", nargs="+", default=(), metavar="DIR")

    for subparser in (
        add_command("load", _load, "lake"),
        add_command("health", _health, "lake"),
    ):
        subparser.add_argument(
            "--at", type=datetime.fromisoformat, help="ISO time, by default now"
        )

    recover_parser = add_command("recover", _recover, "lake")
    recover_parser.add_argument("source", help=" or ".join(ledger.SCHEDULES))
    recover_parser.add_argument(
        "--start", type=date.fromisoformat, help="first day of the manifests"
    )
    recover_parser.add_argument(
        "--end", type=date.fromisoformat, help="last day of the manifests"
    )
    recover_parser.add_argument("--max-files", type=int, default=RECOVERY_FILE_LIMIT)
    recover_parser.add_argument(
        "--all", action="store_true", help="lift the limit on files"
    )

    add_command("release", _release, "lake")
    add_command("catch-up", _catch_up, "lake")
    add_command("rebuild", _rebuild, "lake", optional_dirs=["data"])
    add_command("reclassify", _reclassify, "lake", "data")
    add_command("repair", _repair, "lake")
    add_command("publish", _publish, "lake")
    add_command("latest", _latest, "lake", "out")

    replay_parser = add_command("replay", _replay, "lake", "data")
    replay_parser.add_argument(
        "--since", type=date.fromisoformat, help="first day of the polls"
    )

    compact_parser = add_command("compact", _compact, "lake", optional_dirs=["data"])
    compact_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="by default all"
    )

    compact_mart_parser = add_command("compact-mart", _compact_mart, "lake")
    compact_mart_parser.add_argument(
        "--before", type=date.fromisoformat, help="first open day, else today"
    )

    incidents_parser = add_command("incidents", _incidents, "lake", "out")
    incidents_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="of the polls"
    )
    incidents_parser.add_argument(
        "--open", action="store_true", help="only those that no pass has ended"
    )

    prices_parser = add_command("prices", _prices, "lake", "out")
    prices_parser.add_argument("--stock", metavar="CODE")
    prices_parser.add_argument(
        "--range", default=prices.DEFAULT_RANGE, help=", ".join(prices.RANGES)
    )

    events_parser = add_command("events", _events, "lake", "out")
    events_parser.add_argument("--stock", metavar="CODE")
    events_parser.add_argument("--scope", help="keep only this scope")

    stream_parser = add_command("stream", _stream, "lake", optional_dirs=["data"])
    stream_parser.add_argument("name", choices=_STREAMS)
    for subparser in (stream_parser, add_command("live", _live, "lake", "data")):
        subparser.add_argument(
            "--every", help="such as '1 minute'; else take what is there and end"
        )
    return parser
