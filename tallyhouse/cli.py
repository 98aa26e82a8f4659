"""Run the daily refresh, the dashboard, a streaming job or any query from a shell or a scheduler."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import dashboard
from tallyhouse.functions.text_values import NULL_MARKERS
from tallyhouse.operators.locations import STANDARD_ALIASES
from tallyhouse.plans import models, publication
from tallyhouse.plans.daily_refresh import DailyRefresh, StageError
from tallyhouse.plans.ingest import Downloads, Rules
from tallyhouse.quality.gate import DataQualityError
from tallyhouse.quality.model_tests import ModelTestError
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.schema import DATASETS, SchemaError
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import Database
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.wide_csv import Dialect
from tallyhouse.streaming.counts import CorrectionAlerts, CountryTotals, LatestCounts
from tallyhouse.streaming.hourly import HourlyQuality
from tallyhouse.streaming.pairs import MeasurePairs
from tallyhouse.streaming.runner import start_stream
from tallyhouse.streaming.snapshots import SnapshotRefresh

log = logging.getLogger(__name__)

_STREAM_JOBS = {
    "latest-counts": LatestCounts,
    "country-totals": CountryTotals,
    "correction-alerts": CorrectionAlerts,
    "hourly-quality": HourlyQuality,
    "measure-pairs": MeasurePairs,
    "snapshot-refresh": SnapshotRefresh,
}


class ExitCode(IntEnum):
    """Exit codes that let a scheduler decide on retries and route alerts. Invalid arguments exit with 2."""

    DONE = 0
    STAGE_FAILED = 1
    INPUT_REFUSED = 3
    MODEL_TESTS_FAILED = 4


def main(argv: Sequence[str] | None = None) -> ExitCode:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, SchemaError) as exc:
        log.error("nothing was published, because %s", exc)
        return ExitCode.INPUT_REFUSED
    except ModelTestError as exc:
        log.error("%s", exc)
        return ExitCode.MODEL_TESTS_FAILED
    except StageError:
        log.exception(
            "the run stopped; start it again with the same --run to resume it"
        )
        return ExitCode.STAGE_FAILED
    return ExitCode.DONE


def _refresh(options: Namespace) -> None:
    spark = _get_session(options)
    warehouse = Warehouse(spark, options.warehouse)
    rules = Rules({**STANDARD_ALIASES, **dict(options.alias)}, options.flag_by)
    log.info("starting the run %s", options.run)
    snapshots = Downloads(
        spark,
        options.downloads,
        Dialect(options.missing_words, options.any_column_order),
    )
    database = (
        Database.locate(spark) if options.publish or options.publish_raw else None
    )
    run_dir = f"{warehouse.root}/runs/{options.run}"
    DailyRefresh(
        snapshots,
        warehouse,
        run_dir,
        rules,
        database=database,
        publish_raw=options.publish_raw,
    ).run()


def _run_dashboard(options: Namespace) -> None:
    spark = _get_session(options)
    if options.warehouse:
        warehouse = Warehouse(spark, options.warehouse)
        models.reopen(warehouse)
        marts = models.read_marts(warehouse)
    else:
        marts = {
            mart: publication.read_published(Database.locate(spark), mart)
            for mart in models.MARTS
        }
    _write_or_show(
        dashboard.page(
            marts["country_daily"], marts["global_daily"], options.countries
        ),
        options,
    )


def _run_stream_job(options: Namespace) -> None:
    job = _STREAM_JOBS[options.job](_get_session(options), options.folder)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    start_stream(
        job, options.inbox, options.max_batch_bytes, **trigger
    ).awaitTermination()
    _write_or_show(job.read(), options)


def _run_query(options: Namespace) -> None:
    _write_or_show(
        get_all_queries()[options.name](_get_session(options), options.data_dir),
        options,
    )


def _list_queries(_: Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:28}{query.__doc__}")


def _get_session(options: Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {"action": "append", "type": _parse_key_value, "default": []}
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; otherwise its first rows are shown",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild the warehouse from the day's two downloads"
    )
    refresh_parser.add_argument(
        "downloads",
        help="the folder with confirmed_global_raw.csv and deaths_global_raw.csv",
    )
    refresh_parser.add_argument("warehouse", help="the folder that holds the tables")
    refresh_parser.add_argument(
        "--run",
        default=f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
        help="a run to start or resume",
    )
    refresh_parser.add_argument(
        "--alias",
        metavar="RAW=NAME",
        help="an addition to the country dictionary",
        **key_value_kwargs,
    )
    refresh_parser.add_argument(
        "--flag-by",
        nargs="+",
        choices=DATASETS,
        default=DATASETS,
        help="whose falls are flagged",
    )
    refresh_parser.add_argument(
        "--missing-words",
        nargs="*",
        default=NULL_MARKERS,
        help="what stands for no value",
    )
    refresh_parser.add_argument(
        "--any-column-order",
        action="store_true",
        help="find the location columns by name",
    )
    refresh_parser.add_argument(
        "--publish", action="store_true", help="also replace the marts at WAREHOUSE_URL"
    )
    refresh_parser.add_argument(
        "--publish-raw",
        action="store_true",
        help="publish the raw table as well as the marts",
    )
    refresh_parser.set_defaults(command=_refresh)

    dashboard_parser = subparsers.add_parser(
        "dashboard",
        parents=[output_parser],
        help="answer the dashboard from the stored marts",
    )
    dashboard_parser.add_argument(
        "warehouse",
        nargs="?",
        help="the folder that holds the tables; otherwise WAREHOUSE_URL is read",
    )
    dashboard_parser.add_argument(
        "--countries",
        nargs="*",
        help="the countries to compare instead of the default ones",
    )
    dashboard_parser.set_defaults(command=_run_dashboard)

    stream_parser = subparsers.add_parser(
        "follow", parents=[output_parser], help="start or resume a streaming job"
    )
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "folder", help="the folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of catching up",
    )
    stream_parser.add_argument(
        "--max-batch-bytes", type=int, help="split a backlog into batches of this size"
    )
    stream_parser.set_defaults(command=_run_stream_job)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run one query over a data folder"
    )
    query_parser.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query_parser.add_argument("data_dir", help="the folder with the input tables")
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list_queries
    )
    return parser
