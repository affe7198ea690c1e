"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cotalake.jobs.clean import run_clean, run_spreadsheets
from cotalake.jobs.current_funds import run_upsert_funds
from cotalake.jobs.daily_run import run_daily
from cotalake.jobs.derived_tables import run_sector_history, run_ticker_sketches
from cotalake.jobs.ingest import run_ingest
from cotalake.jobs.late_snapshots import run_merge_late
from cotalake.jobs.maintenance import run_compact, run_quarantine, run_reingest
from cotalake.jobs.price_bars import run_price_bars
from cotalake.jobs.refine import BY_DAY, BY_DAY_AND_TICKER, run_refine
from cotalake.jobs.refined_queries import run_sql
from cotalake.jobs.scrape import run_scrape
from cotalake.plans.index import discover_queries
from cotalake.schemas import LISTINGS
from cotalake.session import build_session
from cotalake.sources.raw_history import register_history
from cotalake.streaming import arrivals, pages, snapshots
from cotalake.streaming.folders import WatchedFolder
from cotalake.streaming.refresh import start_refresh

MAX_DISPLAY_ROWS = 20


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_folder: str | None = None
) -> DataFrame | None:
    """Run a named query, and write its result to a new folder or show its first rows."""
    result = discover_queries()[query](spark, data_dir)
    if output_folder is None:
        return result
    result.write.parquet(output_folder)
    return None


COMMANDS: dict[str, Callable] = {
    "ingest": run_ingest,
    "register-raw": register_history,
    "refine": run_refine,
    "daily-run": run_daily,
    "sql": run_sql,
    "scrape": run_scrape,
    "clean": run_clean,
    "spreadsheets": run_spreadsheets,
    "price-bars": run_price_bars,
    "quarantine": run_quarantine,
    "compact": run_compact,
    "reingest": run_reingest,
    "merge-late": run_merge_late,
    "upsert-funds": run_upsert_funds,
    "sector-history": run_sector_history,
    "ticker-sketches": run_ticker_sketches,
    "stream-refresh": start_refresh,
    "stream-pages": pages.start_ingest,
    "stream-summary": snapshots.start_summary,
    "stream-alerts": snapshots.start_alerts,
    "stream-manifests": arrivals.start_manifests,
    "stream-register": arrivals.start_register,
    "stream-bursts": arrivals.start_bursts,
    "query": run_query,
}


def _build_choice_option(choices: dict[str, object]) -> dict[str, object]:
    def parse_choice(name: str) -> object:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"expected one of: {' '.join(choices)}")
        return choices[name]

    return {"type": parse_choice, "metavar": "|".join(choices)}


# Job parameters exposed as command-line options. All others keep their defaults.
OPTIONS: dict[str, dict[str, object]] = {
    "pages_path": {"help": "Parquet table of stored pages"},
    "fund_pages_path": {"help": "Parquet table of stored fund pages"},
    "stock_pages_path": {"help": "Parquet table of stored stock pages"},
    "feed_path": {"help": "Parquet table of daily bars from the market feed"},
    "batch_path": {"help": "Parquet files of raw snapshots"},
    "input_folder": {"help": "folder of comma-separated listing files"},
    "raw_folder": {"help": "the raw history, with one dt= folder per day"},
    "refined_folder": {"help": "where the refined tables were published"},
    "output_folder": {"help": "where to write"},
    "report_folder": {
        "help": "where to list rejected input (default: beside the output)"
    },
    "database": {"help": "catalog database, created if it is missing"},
    "source_table": {
        "help": "catalog name of the raw history, such as market.fund_raw"
    },
    "source": {"help": "source tag to stamp on the rows"},
    "listing": {"help": "the kind of listing", **_build_choice_option(LISTINGS)},
    "partition_by": {
        "help": "folder layout of the refined tables",
        **_build_choice_option(
            {",".join(layout): layout for layout in (BY_DAY, BY_DAY_AND_TICKER)}
        ),
    },
    "loaded_since": {
        "help": "merge only loads from this day on",
        "type": date.fromisoformat,
    },
    "from_day": {
        "help": "replace only the days from this one on",
        "type": date.fromisoformat,
    },
    "to_day": {
        "help": "replace only the days up to this one",
        "type": date.fromisoformat,
    },
    "keep_origin": {
        "help": "start each record with its page and row, so that cleaning can refuse single pages",
        "action": argparse.BooleanOptionalAction,
    },
    "fail_on_rejects": {
        "help": "stop before writing any output if some input is rejected",
        "action": "store_true",
    },
    "folder": {"help": "folder to watch for Parquet files"},
    "state_folder": {"help": "where the stream records its progress for restarts"},
    "interval": {"help": "keep running and look this often, such as '5 minutes'"},
    "max_files_per_batch": {"help": "divide a backlog into batches", "type": int},
    "max_file_age": {
        "help": "forget and skip files this much older than the newest, such as 30d"
    },
    "query": {
        "help": "see the command 'queries'",
        "choices": list(discover_queries()),
        "metavar": "NAME",
    },
    "statement": {"help": "Spark SQL, such as 'SELECT * FROM market.fund_summary'"},
    "data_dir": {"help": "folder that holds the input tables"},
}
POSITIONAL_ARGS = ("query", "statement")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "cotalake", description="Spark jobs over market listings."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name,
                help=_get_docstring_summary(job),
                description=_get_docstring_summary(job),
            ),
            job,
        )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    local_cores = options.pop("local_cores")
    if command == "queries":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cotalake").setLevel(logging.INFO)
    job = COMMANDS[command]
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is WatchedFolder:
            options[name] = WatchedFolder(
                *(options.pop(f.name) for f in fields(WatchedFolder))
            )
    result = job(
        SparkSession.getActiveSession() or build_session(local_cores), **options
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.annotation is WatchedFolder:
            _add_options(parser, WatchedFolder)
        elif name in POSITIONAL_ARGS:
            parser.add_argument(name, **OPTIONS[name])
        elif name in OPTIONS:
            required = parameter.default is parameter.empty
            kwargs = {"required": True} if required else {"default": parameter.default}
            parser.add_argument(
                "--" + name.replace("_", "-"), **kwargs, **OPTIONS[name]
            )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
