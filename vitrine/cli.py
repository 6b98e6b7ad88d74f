"""Load, build, check and query the retail warehouse. Exits with 0 on success and 1 on failure."""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from vitrine import registry
from vitrine.errors import SPARK_ERRORS, JobError, SettingsError, summarize_error
from vitrine.incremental.derived import DERIVED_TABLES
from vitrine.incremental.merge import MERGED_TABLES
from vitrine.incremental.store import Store
from vitrine.models.catalog import MARTS, MODELS, SELECTORS, Tables
from vitrine.parameters import DEFAULTS, Parameters
from vitrine.plans.erasure import Erasure
from vitrine.plans.load import attach_raw, copy_to_database, load_database, load_raw
from vitrine.plans.margins import publish_margins
from vitrine.plans.refresh import refresh, refresh_summary
from vitrine.plans.transform import transform
from vitrine.quality.report import evaluate_rules
from vitrine.quality.rules import RULES
from vitrine.reports.adhoc import run_adhoc_query
from vitrine.scratch import checkpoint
from vitrine.session import build_session, build_s3a_conf
from vitrine.sources.database import Database
from vitrine.sources.files import SOURCES, read_sources
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming.inbox import Inbox
from vitrine.streaming.jobs import start_upsert_stream, land

log = logging.getLogger("vitrine")

_LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")
_THRESHOLDS = [
    name for name, value in asdict(DEFAULTS).items() if isinstance(value, Decimal)
]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, in ``spark`` or in a session of its own, and return the exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)-7s %(message)s"
    )
    log.setLevel(args.log_level)
    if args.command == "list":
        for name, query in registry.QUERIES.items():
            print(f"{name}: {registry.get_query_description(query)}")
        return 0
    storage = (
        build_s3a_conf(args.s3_endpoint, args.s3_region) if args.s3_endpoint else {}
    )
    settings = storage | dict(args.conf)
    try:
        args.run(spark or build_session(f"vitrine {args.command}", settings), args)
    except (JobError, *SPARK_ERRORS) as error:
        log.error("%s failed: %s", args.command, summarize_error(error))
        log.debug("details of the failure", exc_info=True)
        return 1
    log.info("%s succeeded", args.command)
    return 0


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw tables with a delivery."""
    load_raw(args.source, _warehouse(spark, args)).show(truncate=False)


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the raw tables in the SQL database that the VITRINE_DB_* variables name."""
    load_database(args.source, Database.from_environment(spark)).show(
        100, truncate=False
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Rebuild models from the raw tables that are already loaded, or from files where they lie."""
    warehouse = _warehouse(spark, args)
    if args.source:
        attach_raw(args.source, warehouse)
    transform(warehouse, _parameters(args), args.models, args.quarantine)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load a delivery, then rebuild every model."""
    tables = refresh(
        args.source, _warehouse(spark, args), _parameters(args), args.quarantine
    )
    refresh_summary(tables).show(100, truncate=False)


def _margins(spark: SparkSession, args: Namespace) -> None:
    """Replace the cleaned unit costs with a delivery's, then the margin mart."""
    warehouse = _warehouse(spark, args)
    publish_margins(args.source, Tables.from_warehouse(warehouse), warehouse)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the names of inactive customers, and fail while replaced versions may hold any."""
    if left := Erasure(_warehouse(spark, args), args.retention_date).run():
        print(*left, sep="\n")
        raise JobError(
            "the tables are erased, but the folders listed must still be expired"
        )


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of replaced versions and failed writes, which may be expired."""
    for folder in _warehouse(spark, args).obsolete_folders():
        print(folder)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Evaluate all data rules on the published models, and fail if any does."""
    report = checkpoint(evaluate_rules(Tables.from_warehouse(_warehouse(spark, args))))
    _output_result(report.orderBy("passed", "model", "column_name"), args)
    if failed := report.where("NOT passed").count():
        raise JobError(f"{failed} of {len(RULES)} rules do not hold")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy published models to the SQL database that the VITRINE_DB_* variables name."""
    tables = Tables.from_warehouse(_warehouse(spark, args))
    models = {name: tables[name] for name in args.models}
    copy_to_database(models, Database.from_environment(spark))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query; see the list command."""
    query = registry.QUERIES[args.name]
    defaults = registry.options(query)
    chosen = {name: _parse_option(name, text, defaults) for name, text in args.set}
    if "warehouse" in defaults and args.warehouse:
        chosen["warehouse"] = _warehouse(spark, args)
    if "parameters" in defaults:
        chosen["parameters"] = _parameters(args, defaults["parameters"])
    if not registry.requires_source_files(query):
        _output_result(query(spark, _tables(spark, args), **chosen), args)
    elif args.source:
        _output_result(query(spark, args.source, **chosen), args)
    else:
        raise SettingsError(f"{args.name} starts from delivered files: give --source")


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a read-only SQL query over the gold tables."""
    _output_result(
        run_adhoc_query(_tables(spark, args), args.statement, dict(args.set)), args
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply a delivery to a store, updating only what it changes."""
    _open_store(spark, args).apply(
        read_sources(spark, args.source, args.sources, args.suffix)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a store's tables as snapshots, and print the folders that may then be expired."""
    for folder in _open_store(spark, args).compact():
        print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a store current from files as they arrive."""
    inboxes = [
        Inbox(source, folder, args.files_per_batch) for source, folder in args.inbox
    ]
    start_upsert_stream(
        inboxes, _open_store(spark, args), args.interval
    ).awaitTermination()


def _land(spark: SparkSession, args: Namespace) -> None:
    """Append arriving files, exactly once, to a folder that later jobs take as their source."""
    inboxes = [
        Inbox(source, folder, args.files_per_batch) for source, folder in args.inbox
    ]
    for running in [land(spark, inbox, args.into, args.interval) for inbox in inboxes]:
        running.awaitTermination()


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.prefix, args.partition_by_date, args.run_id
    )


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.maintain, _parameters(args))


def _tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.warehouse:
        return Tables.from_warehouse(_warehouse(spark, args), _parameters(args))
    if args.store:
        return Store(
            spark, args.store, [*MERGED_TABLES, *DERIVED_TABLES], _parameters(args)
        ).tables()
    return Tables.from_folder(spark, args.source, _parameters(args))


def _parameters(args: Namespace, base: Parameters = DEFAULTS) -> Parameters:
    given = {name: getattr(args, name) for name in (*_THRESHOLDS, "data_referencia_cs")}
    return replace(
        base, **{name: value for name, value in given.items() if value is not None}
    )


def _parse_option(name: str, text: str, defaults: dict[str, object]) -> object:
    readers = {int: int, float: float, str: str, date: date.fromisoformat}
    settable = [key for key, value in defaults.items() if type(value) in readers]
    if name not in settable:
        raise SettingsError(
            f"no option {name}; this query has: {', '.join(settable) or 'none'}"
        )
    try:
        return readers[type(defaults[name])](text)
    except ValueError as error:
        raise SettingsError(f"option {name}: {error}") from error


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ArgumentTypeError(f"{text!r} is not a number") from None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vitrine", description=__doc__)
    parser.add_argument("--log-level", choices=_LOG_LEVELS, default="INFO")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store for s3a:// paths"
    )
    parser.add_argument("--s3-region", help="region of that store")
    parser.set_defaults(partition_by_date=False, run_id=None)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the named queries.")

    def command(
        run: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for add_arguments in groups:
            add_arguments(sub)
        return sub

    command(_load, _from_files, _in_warehouse, _writing)
    command(_load_database, _from_files)
    rebuild = command(_transform, _in_warehouse, _writing, _building)
    selectors = f"names of models, or any of: {', '.join(SELECTORS)}"
    rebuild.add_argument(
        "--models", nargs="+", default=MODELS, metavar="MODEL", help=selectors
    )
    rebuild.add_argument(
        "--source", help="use this delivery as the raw tables, without a copy"
    )
    command(_refresh, _from_files, _in_warehouse, _writing, _building)
    command(_margins, _from_files, _in_warehouse)
    command(_erase, _in_warehouse).add_argument(
        "--retention-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    command(_obsolete, _in_warehouse)
    command(_check, _in_warehouse, _with_result)
    command(_export, _in_warehouse).add_argument(
        "--models", nargs="+", choices=MODELS, default=list(MARTS), metavar="MODEL"
    )
    command(_query, _asking).add_argument(
        "name", choices=registry.QUERIES, metavar="name"
    )
    command(_sql, _asking).add_argument("statement")
    merge = command(_merge, _from_files, _in_store)
    merge.add_argument("--sources", nargs="+", choices=SOURCES, default=SOURCES)
    merge.add_argument("--suffix", default="", help="read <source><suffix>.parquet")
    command(_compact, _in_store)
    command(_stream, _from_inboxes, _in_store)
    command(_land, _from_inboxes).add_argument(
        "--into", required=True, metavar="FOLDER"
    )
    return parser


def _from_files(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="folder of <table>.parquet")


def _from_inboxes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", nargs="+", required=True, type=_pair, metavar="SOURCE=FOLDER"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )


def _in_warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    parser.add_argument("--prefix", default="", help="prefix of the catalog namespaces")


def _in_store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="folder of the incrementally kept tables"
    )
    parser.add_argument(
        "--maintain",
        nargs="+",
        choices=[*MERGED_TABLES, *DERIVED_TABLES],
        default=list(MARTS),
    )
    _add_parameter_args(parser)


def _writing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="on a restart, keep the tables finished under this id"
    )


def _building(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", action="store_true", help="set malformed rows aside"
    )
    parser.add_argument(
        "--partition-by-date", action="store_true", help="store facts by day"
    )
    _add_parameter_args(parser)


def _asking(parser: ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--source", help="derive the models from this folder of delivered files"
    )
    origin.add_argument("--warehouse", help="read the tables published in this folder")
    origin.add_argument("--store", help="read the tables kept current in this folder")
    parser.add_argument("--prefix", default="", help="prefix of the catalog namespaces")
    parser.add_argument(
        "--set", action="append", default=[], type=_pair, metavar="NAME=VALUE"
    )
    _add_parameter_args(parser)
    _with_result(parser)


def _add_parameter_args(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("business parameters")
    for name in _THRESHOLDS:
        default = f"default {getattr(DEFAULTS, name)}"
        group.add_argument(
            f"--{name.replace('_', '-')}", type=_amount, metavar="N", help=default
        )
    group.add_argument(
        "--data-referencia-cs", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )


def _with_result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print without --output"
    )
