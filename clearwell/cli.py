"""Ingest drinking-water results from the service, and run queries on them."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clearwell import catalog
from clearwell.plans.ingestion.extracts import RUN_LOG, convert_to_batches, ingest
from clearwell.plans.ingestion.fetching import fetch_scopes, new_run_name
from clearwell.plans.ingestion.loads import RAW_TABLE
from clearwell.plans.ingestion.review import (
    REVIEW_CHECKS,
    REVIEW_SUMMARIES,
    store_review,
)
from clearwell.schema import (
    COMMUNE,
    DEFAULT_COMMUNE,
    DEFAULT_PARAMETER,
    PARAMETER,
    SAMPLED_AT,
    SCOPE_KEYS,
)
from clearwell.session import build_session
from clearwell.sources import service
from clearwell.storage.compaction import TARGET_FILE_BYTES, compact
from clearwell.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    return options.command(build_session(options.master, spark_conf), options)


def _run_ingest(spark: SparkSession, options: Namespace) -> int:
    warehouse = _warehouse(spark, options)
    report = ingest(
        *_fetch(warehouse, options),
        warehouse,
        table=options.table,
        require_all=not options.partial,
        gate=options.gate,
    )
    print(report)
    n_failed = _print_failures(
        report.failures, "outcome", f"{RUN_LOG} in {warehouse.root}"
    )
    return 0 if report.published and not n_failed else 1


def _run_review(spark: SparkSession, options: Namespace) -> int:
    warehouse = _warehouse(spark, options)
    fetched_dfs = _fetch(warehouse, options)
    with warehouse.transaction() as txn:
        checks = store_review(*convert_to_batches(*fetched_dfs), txn)
    print(
        f"stored {checks.count()} checks in {REVIEW_CHECKS}, and figures in {REVIEW_SUMMARIES}"
    )
    failed = checks.filter(~col("passed"))
    return (
        1
        if _print_failures(failed, "check_name", f"{REVIEW_CHECKS} in {warehouse.root}")
        else 0
    )


def _run_compact(spark: SparkSession, options: Namespace) -> int:
    layout = (options.together, options.then_by, options.file_mb << 20)
    before, after = compact(_warehouse(spark, options), options.table, *layout)
    print(f"before: {before}\nafter: {after}")
    return 0


def _run_superseded(spark: SparkSession, options: Namespace) -> int:
    for path in _warehouse(spark, options).expire(options.keep).removable:
        print(path)
    return 0


def _run_sql(spark: SparkSession, options: Namespace) -> int:
    _warehouse(spark, options).register_views()
    return _output_result(spark.sql(options.statement), options)


def _run(spark: SparkSession, options: Namespace) -> int:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clearwell").setLevel(logging.INFO)
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(options.query)
    }
    return _output_result(options.query(spark, options.data, **kwargs), options)


def _fetch(warehouse: Warehouse, options: Namespace) -> tuple[DataFrame, DataFrame]:
    if options.scopes:
        scopes = warehouse.spark.read.csv(options.scopes, header=True)
    else:
        scope_columns = {
            COMMUNE: lit(options.commune),
            PARAMETER: lit(options.parameter),
        }
        scopes = warehouse.spark.range(1).withColumns(scope_columns)
    policy = service.FetchPolicy(connections=options.connections)
    run_name = options.resume or new_run_name()
    print(f"fetching; if this is stopped, go on with --resume {run_name}")
    return fetch_scopes(
        scopes,
        options.endpoint,
        warehouse,
        options.page_size,
        service.http_get,
        policy,
        run_name,
    )


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.dataset)


def _print_failures(failures: DataFrame, reason_column: str, table: str) -> int:
    """Print failure counts by reason and the table holding the details, and return the total."""
    counts = dict(sorted(failures.groupBy(reason_column).count().collect()))
    if counts:
        summary = ", ".join(f"{count} {reason}" for reason, count in counts.items())
        print(f"failed: {summary}; each is listed in table {table}")
    return sum(counts.values())


def _output_result(result: DataFrame, options: Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clearwell", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, as KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_warehouse_command(
        name: str, handler: Callable, help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the published tables"
        )
        subparser.add_argument(
            "--dataset", help="database of Spark's catalog to show the tables in"
        )
        return subparser

    ingest_parser = add_warehouse_command(
        "ingest", _run_ingest, "fetch scopes and replace the raw table with them"
    )
    _add_fetch_options(ingest_parser)
    ingest_parser.add_argument("--table", default=RAW_TABLE)
    ingest_parser.add_argument(
        "--partial", action="store_true", help="publish even if some scopes failed"
    )
    ingest_parser.add_argument(
        "--gate", action="store_true", help="load only what passes the review"
    )

    _add_fetch_options(
        add_warehouse_command(
            "review", _run_review, "fetch scopes and check their quality"
        )
    )

    compact_parser = add_warehouse_command(
        "compact", _run_compact, "rewrite a table in even, sorted files"
    )
    compact_parser.add_argument("--table", default=RAW_TABLE)
    compact_parser.add_argument("--together", nargs="+", default=SCOPE_KEYS)
    compact_parser.add_argument("--then-by", nargs="*", default=[SAMPLED_AT])
    compact_parser.add_argument("--file-mb", type=int, default=TARGET_FILE_BYTES >> 20)

    superseded_parser = add_warehouse_command(
        "superseded", _run_superseded, "list what only old versions need"
    )
    superseded_parser.add_argument(
        "--keep", type=int, required=True, help="number of versions to keep"
    )

    sql_parser = add_warehouse_command(
        "sql", _run_sql, "query a warehouse with Spark SQL"
    )
    sql_parser.add_argument("statement")
    _add_output_options(sql_parser)

    _add_query_parsers(subparsers.add_parser("run", help="run a ready-made query"))
    return parser


def _add_fetch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--endpoint", required=True, help="url of the service's results"
    )
    parser.add_argument("--commune", default=DEFAULT_COMMUNE)
    parser.add_argument("--parameter", default=DEFAULT_PARAMETER)
    parser.add_argument(
        "--scopes", help=f"CSV of {COMMUNE} and {PARAMETER}, to fetch many scopes"
    )
    parser.add_argument("--page-size", type=int, default=service.PAGE_SIZE)
    parser.add_argument(
        "--connections", type=int, default=service.FetchPolicy.connections
    )
    parser.add_argument(
        "--resume", metavar="RUN", help="fetch only what that run has not landed"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )


def _add_query_parsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.queries().items():
        description = inspect.getdoc(query)
        help_text = description.splitlines()[0].replace("%", "%%")
        query_parser = subparsers.add_parser(
            name, help=help_text, description=description
        )
        query_parser.set_defaults(command=_run, query=query)
        query_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        _add_output_options(query_parser)
        for param in _get_query_parameters(query):
            arg_type = int if param.annotation in (int, int | None) else str
            query_parser.add_argument(
                f"--{param.name}", type=arg_type, default=param.default
            )


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the session and the input directory."""
    return list(inspect.signature(query).parameters.values())[2:]
