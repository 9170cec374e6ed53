"""Command-line interface: `python -m cdcmart <command>`."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cdcmart import jobs
from cdcmart.functions.times import DAY_MICROS
from cdcmart.plans.ingest.loading import LOAD
from cdcmart.plans.mart.stages import open_mart
from cdcmart.plans.normalize.stage import LATE_KEY_STEPS, STANDARD_STEPS
from cdcmart.plans.refresh.chain import (
    dashboard_view,
    downloaded_deliveries,
    forced_deliveries,
    new_deliveries,
    refresh,
)
from cdcmart.plans.reports.dashboard import SEARCH_WORDS
from cdcmart.plans.reports.serving import dashboard_panels
from cdcmart.schema import DIM_WORDS
from cdcmart.session import get_session
from cdcmart.sources.folders import (
    midnight_micros,
    read_catalog,
    read_downloads,
    read_landing_folder,
)
from cdcmart.storage.warehouse import Warehouse


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    job_kwargs = {"warehouse_dir": args.warehouse} if "warehouse" in args else {}
    return getattr(jobs, args.command)(spark, args.data_dir, **job_kwargs)


def _run_csv_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = open_mart(spark, args.warehouse)
    if forced_loads := sorted(args.reload):
        lines = read_landing_folder(
            spark, args.landing_dir, lambda load: load in forced_loads
        )
        refresh(
            warehouse, forced_deliveries(warehouse, lines, forced_loads), args.steps
        )
    since_micros = warehouse.batch_after(LOAD) - args.recheck_days * DAY_MICROS
    lines = read_landing_folder(
        spark, args.landing_dir, lambda load: load >= since_micros
    )
    refresh(warehouse, new_deliveries(warehouse, lines), args.steps)
    return dashboard_view(warehouse)


def _run_download_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = open_mart(spark, args.warehouse)
    downloads = read_downloads(spark, args.downloads_dir)
    deliveries = downloaded_deliveries(
        warehouse, downloads, read_catalog(spark, args.catalog)
    )
    refresh(warehouse, deliveries, args.steps)
    return dashboard_view(warehouse)


def _serve_dashboards(spark: SparkSession, args: Namespace) -> DataFrame:
    mart = Warehouse(spark, args.warehouse)
    if not mart.parts(DIM_WORDS):
        raise SystemExit(f"{args.warehouse} holds no mart")
    return dashboard_panels(mart, args.words)


def _parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    mart_parser = ArgumentParser(add_help=False, parents=[common_parser])
    mart_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    mart_parser.add_argument(
        "--late-keys",
        dest="steps",
        action="store_const",
        const=LATE_KEY_STEPS,
        default=STANDARD_STEPS,
        help="hold lyrics until their song and word arrive, and pass late genres on",
    )

    parser = ArgumentParser(prog="cdcmart")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    command = commands.add_parser(
        "csv", parents=[mart_parser], help="Refresh from daily CSV folders."
    )
    command.add_argument("landing_dir", help="holds <yyyy-mm-dd>/<source>[-<part>].csv")
    command.add_argument(
        "--reload",
        nargs="+",
        default=[],
        type=midnight_micros,
        metavar="YYYY-MM-DD",
        help="first load these days again, each as the newest load",
    )
    command.add_argument(
        "--recheck-days",
        type=int,
        default=7,
        metavar="N",
        help="fail if a file of the last N loaded days is late or changed (default: 7)",
    )
    command.set_defaults(run=_run_csv_refresh)
    command = commands.add_parser(
        "downloads", parents=[mart_parser], help="Refresh from raw downloads."
    )
    command.add_argument("downloads_dir", help="holds <source>/<file>, plain or zipped")
    command.add_argument("catalog", help="the JSON file that describes the sources")
    command.set_defaults(run=_run_download_refresh)
    command = commands.add_parser(
        "dashboards", parents=[common_parser], help="Serve a stored mart."
    )
    command.add_argument(
        "warehouse", help="the folder of a refreshed mart; it is only read"
    )
    command.add_argument("--words", nargs="+", type=str.lower, default=SEARCH_WORDS)
    command.set_defaults(run=_serve_dashboards)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, parents=[common_parser], help=summary)
        command.add_argument("data_dir", help="the folder of the input tables")
        if "warehouse_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--warehouse", help="keep the tables here and continue from them"
            )
        command.set_defaults(run=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cdcmart").setLevel(logging.INFO)
    result = args.run(get_session(args.local), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
