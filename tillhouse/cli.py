"""The command line: ``python -m tillhouse <command>``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics import queries as analytics
from tillhouse.analytics.mart import StoredMart
from tillhouse.incremental import customers, gold, reviews
from tillhouse.incremental import queries as incremental
from tillhouse.layers import queries as layers
from tillhouse.layers.dimensions import Calendar
from tillhouse.models import queries as models
from tillhouse.plans import publish, refresh
from tillhouse.plans import queries as plans
from tillhouse.plans.run import LoadRun, read_audit
from tillhouse.quality import constraints
from tillhouse.quality import queries as quality
from tillhouse.session import build_session
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.alerts import alert_on_bad_reviews
from tillhouse.streaming.orders import count_hourly_orders, track_order_status
from tillhouse.streaming.payments import ingest_payments
from tillhouse.streaming.runner import Inbox
from tillhouse.streaming.sales import track_daily_sales

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (layers, plans, quality, analytics, incremental, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Maps each stream name to its job and sources, in the order of the job's landing folder arguments.
STREAMS = {
    "payments": (ingest_payments, [schemas.ORDER_PAYMENTS]),
    "daily-sales": (track_daily_sales, [schemas.ORDER_ITEMS]),
    "hourly-orders": (count_hourly_orders, [schemas.ORDERS]),
    "order-status": (track_order_status, [schemas.ORDER_UPDATES]),
    "review-alerts": (alert_on_bad_reviews, [schemas.ORDER_REVIEWS, schemas.ORDERS]),
}

MAX_DISPLAY_ROWS = 60


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=60)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load extracts through bronze, silver and gold, resuming a refresh that failed."""
    extracts = Extracts(spark, args.extracts, args.format)
    warehouse = Warehouse(spark, args.warehouse)
    calendar = Calendar(*args.calendar)
    run = refresh.refresh_warehouse(
        extracts, warehouse, calendar, resume=not args.start_over, strict=args.strict
    )
    _show_or_write(refresh.refresh_report(run))


def _rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold from the stored silver layer while readers keep the old one, resuming a rebuild that failed."""
    _show_or_write(
        refresh.refresh_report(
            refresh.reload_gold(
                Warehouse(spark, args.warehouse), Calendar(*args.calendar)
            )
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Save the business answers and the dashboard's tables from the stored gold layer."""
    run = LoadRun.start(Warehouse(spark, args.warehouse))
    publish.publish_business_answers(run)
    publish.publish_dashboard_measures(run)
    publish.publish_dashboard_cube(run.warehouse, StoredMart(run.warehouse))
    _show_or_write(publish.answers_report(run))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check the stored silver columns, and the columns and keys of gold."""
    warehouse = Warehouse(spark, args.warehouse)
    _show_or_write(constraints.check_columns(warehouse, strict=args.strict))
    _show_or_write(
        constraints.check_gold_constraints(warehouse, args.strict).filter(
            "violations > 0"
        )
    )
    constraints.verify_gold(warehouse)
    _show_or_write(warehouse.read(constraints.FOREIGN_KEY_REPORT_TABLE))


def _stage_feed(
    warehouse: Warehouse, args: Namespace, source: schemas.Source
) -> DataFrame:
    Extracts(warehouse.spark, args.extracts, args.format).stage(
        warehouse, source, args.strict
    )
    return warehouse.read(f"staging.{source.name}")


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge an order feed into the silver orders, all four facts and their quarantines."""
    warehouse = Warehouse(spark, args.warehouse)
    gold.merge_updates_into_gold(
        warehouse, _stage_feed(warehouse, args, schemas.ORDER_UPDATES), args.strict
    )


def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge a customer feed into the customer history, which starts from the silver customers."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.exists(customers.HISTORY_TABLE):
        customers.initialize_customer_history(
            warehouse, warehouse.read("silver.customers")
        )
    customers.merge_customer_updates(
        warehouse, _stage_feed(warehouse, args, schemas.CUSTOMER_UPDATES)
    )


def _append_reviews(spark: SparkSession, args: Namespace) -> None:
    """Append the review files in a folder that have not been loaded yet."""
    reviews.append_review_files(Warehouse(spark, args.warehouse), args.inbox)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream on the files arriving in <inbox>/<extract name>."""
    job, sources = STREAMS[args.stream]
    landing_folders = [
        Inbox(f"{args.inbox}/{source.name}", args.format, args.files_per_batch)
        for source in sources
    ]
    job(
        Warehouse(spark, args.warehouse), *landing_folders, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run one query straight on a folder of Parquet extracts."""
    _show_or_write(QUERIES[args.query](spark, args.extracts), args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the stored layers, in which gold.fact_sales is the view gold_fact_sales."""
    Warehouse(spark, args.warehouse).register_views("bronze", "silver", "gold")
    _show_or_write(spark.sql(args.statement), args.output)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a table while its stream is stopped."""
    Warehouse(spark, args.warehouse).compact(args.table)


def _table(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a stored table, such as answers.top_cities."""
    _show_or_write(Warehouse(spark, args.warehouse).read(args.table))


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Show the latest entries of the load audit."""
    _show_or_write(
        read_audit(Warehouse(spark, args.warehouse))
        .drop("counters")
        .orderBy("logged_at", ascending=False)
    )


_ARGUMENTS = {
    "extracts": {"help": "folder with raw_<name>.<format> files"},
    "warehouse": {"help": "root folder of the warehouse"},
    "inbox": {"help": "folder into which files arrive"},
    "table": {"help": "<layer>.<table>"},
    "statement": {"help": "a SELECT statement"},
    "stream": {"choices": STREAMS},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of: %(choices)s"},
    "--format": {"choices": ["csv", "parquet"], "default": "csv"},
    "--calendar": {
        "nargs": 2,
        "type": date.fromisoformat,
        "default": [],
        "metavar": ("START", "END"),
    },
    "--start-over": {
        "action": "store_true",
        "help": "ignore what a failed refresh has finished",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on any malformed record or column violation",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}
_COMMANDS = {
    "refresh": (
        _refresh,
        "extracts warehouse --format --calendar --start-over --strict",
    ),
    "rebuild-gold": (_rebuild_gold, "warehouse --calendar"),
    "publish": (_publish, "warehouse"),
    "check": (_check, "warehouse --strict"),
    "merge-orders": (_merge_orders, "extracts warehouse --format --strict"),
    "merge-customers": (_merge_customers, "extracts warehouse --format --strict"),
    "append-reviews": (_append_reviews, "inbox warehouse"),
    "stream": (_stream, "stream inbox warehouse --format --every --files-per-batch"),
    "query": (_query, "query extracts --output"),
    "sql": (_sql, "statement warehouse --output"),
    "table": (_table, "table warehouse"),
    "compact": (_compact, "table warehouse"),
    "audit": (_audit, "warehouse"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A marketplace warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.action(SparkSession.getActiveSession() or build_session(), args)
