"""Command-line interface with one subcommand per entry point and options from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from duewatch.plans import (
    collections,
    forecasts,
    ledger,
    pulls,
    reports,
    rosters,
    steps,
    watcher,
)
from duewatch.rules import DEFAULT_PACING, FIRST_DUE_DATE, OverdueRule, Pacing
from duewatch.session import build_session
from duewatch.sinks.tables import JdbcTable, replace_table
from duewatch.streaming.changes import stream_changes
from duewatch.streaming.deliveries import Feed
from duewatch.streaming.firings import (
    stream_debounce,
    stream_scheduled_refresh,
    stream_throttle,
)
from duewatch.streaming.outstanding import stream_outstanding
from duewatch.streaming.refresh import refresh_on_change, watch_and_refresh
from duewatch.streaming.roster_sync import stream_roster_sync

_BATCH_MODULES = (
    ledger,
    pulls,
    rosters,
    watcher,
    collections,
    reports,
    forecasts,
    steps,
)
_STREAMING_JOBS = (
    watch_and_refresh,
    refresh_on_change,
    stream_changes,
    stream_debounce,
    stream_throttle,
    stream_scheduled_refresh,
    stream_outstanding,
    stream_roster_sync,
)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _database(jdbc_url: str | None, jdbc_table: str) -> JdbcTable | None:
    return JdbcTable(jdbc_url, jdbc_table) if jdbc_url else None


# CLI options by entry point parameter. `_ARGUMENT_BUILDERS` combines multiple options into one value.
_OPTIONS = {
    "data_dir": {"data_dir": dict(help="folder of the input tables")},
    "output": {"output": dict(help="folder of the stored tables")},
    "files": {"files": dict(help="crawl the real files under this folder")},
    "sheet_no": {"sheet_no": dict(type=int, help="number of the sheet")},
    "first_due": {"first_due": dict(type=date.fromisoformat, default=FIRST_DUE_DATE)},
    "date_formats": {
        "date_formats": dict(nargs="+", help="tried after ISO, such as DD/MM/YYYY")
    },
    "source": {
        "source": dict(type=resolve_name, help="your page client, as module:function")
    },
    "service": {
        "service": dict(
            type=resolve_name, help="your roster client, as module:function"
        )
    },
    "start": {
        "start": dict(type=datetime.fromisoformat, required=True, help="baseline time")
    },
    "poll_interval": {
        "poll_interval": dict(type=_seconds, help="seconds between rounds")
    },
    "keep_pending": {
        "keep_pending": dict(action="store_true", help="fire nothing early")
    },
    "rule": {
        "as_of": dict(
            type=date.fromisoformat, required=True, help="reporting day, YYYY-MM-DD"
        ),
        "first_due": dict(type=date.fromisoformat, default=FIRST_DUE_DATE),
    },
    "pacing": {
        "debounce": dict(
            type=_seconds, default=DEFAULT_PACING.debounce, help="seconds"
        ),
        "cooldown": dict(
            type=_seconds, default=DEFAULT_PACING.cooldown, help="seconds"
        ),
    },
    "database": {
        "jdbc_url": dict(help="load into this database instead of a folder"),
        "jdbc_table": dict(default="overdue_snapshot"),
    },
    "feed": {
        "inbox": dict(
            required=True, help="folder in which the stream's Parquet files land"
        ),
        "interval": dict(
            type=_seconds, help="keep running, and look every so many seconds"
        ),
        "max_files": dict(type=int, help="most files per micro-batch"),
        "grace": dict(
            type=_seconds, default=Feed.grace, help="seconds to wait for late rows"
        ),
        "closing": dict(
            action="store_true", help="let pending firings happen at the end"
        ),
    },
}
_ARGUMENT_BUILDERS = {
    "rule": OverdueRule,
    "pacing": Pacing,
    "database": _database,
    "feed": Feed,
}


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs, streaming jobs and reports, keyed by name."""
    batch_jobs = (
        function
        for module in _BATCH_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    )
    return {function.__name__: function for function in (*batch_jobs, *_STREAMING_JOBS)}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected entry point and show or save the resulting DataFrame."""
    cli_args = vars(_build_parser().parse_args(argv))
    function = get_entry_points()[cli_args["command"]]
    arguments = {}
    for parameter in _OPTIONS.keys() & inspect.signature(function).parameters.keys():
        values = {option: cli_args[option] for option in _OPTIONS[parameter]}
        builder = _ARGUMENT_BUILDERS.get(parameter)
        arguments[parameter] = builder(**values) if builder else values[parameter]
    kwargs = {name: value for name, value in arguments.items() if value is not None}
    result_df = function(build_session(), **kwargs)
    if cli_args["save"]:
        replace_table(result_df, cli_args["save"])
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duewatch")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in get_entry_points().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(function).parameters.values():
            for option, settings in _OPTIONS.get(parameter.name, {}).items():
                is_required = (
                    option == parameter.name and parameter.default is parameter.empty
                )
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(flag, **{"required": is_required, **settings})
        subparser.add_argument(
            "--save", help="write the returned table to this Parquet folder"
        )
    return parser
