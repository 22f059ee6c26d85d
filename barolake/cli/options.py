"""Option definitions shared by the CLI commands.

Omitted paths default to their standard location under ``--lake``.
"""

from argparse import ArgumentParser, Namespace
from datetime import UTC, date, datetime, timedelta
from operator import attrgetter

from barolake.catalog import QUERIES
from barolake.functions.times import validate_period
from barolake.sources.lake import Lake
from barolake.sources.table import ROWS_PER_FILE
from barolake.sources.topics import DEFAULT_TOPIC
from barolake.streaming.aggregates import CITY_BUCKETS, HEAVY_PRECIPITATION_MM
from barolake.streaming.runner import DEFAULT_INTERVAL_SECONDS, AVAILABLE_NOW
from barolake.streaming.sessions import SESSION_GAP


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Maps each table option to its ``Lake`` attribute and help text.
_TABLE_OPTIONS = {
    "locations": ("locations", "the location list: a Parquet table or a YAML file"),
    "responses": ("current_responses", "recorded calls to the live endpoint"),
    "archive": ("archive_responses", "recorded calls to the history endpoint"),
    "broker": (
        "messages",
        "kafka://host:port, or a folder that stands in for a broker",
    ),
    "bronze": ("bronze", "landed messages"),
    "silver": ("silver.live", "streamed observations"),
    "history": ("silver.history", "backfilled observations"),
    "gold": ("gold", "city hours"),
}
# Directories that are specific to each command.
_COMMAND_FOLDER_OPTIONS = {
    "checkpoint": (Lake.checkpoint, "the stream's progress and state"),
    "output": (Lake.report, "where the command writes its table or reports"),
}
_GENERAL_OPTIONS = {
    "topic": {"default": DEFAULT_TOPIC, "help": "name of the topic (%(default)s)"},
    "url": {
        "help": "address of the weather endpoint; without it, only recorded calls are used"
    },
    "kafka_option": {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "a further option of Spark's Kafka connector, such as kafka.security.protocol",
    },
    "keep_going": {
        "action": "store_true",
        "help": "record failed calls instead of ending the run",
    },
    "buckets": {
        "type": int,
        "default": CITY_BUCKETS,
        "help": "of a new table (%(default)s)",
    },
    "tasks": {
        "type": int,
        "default": 8,
        "help": "tasks that connect at once (%(default)s)",
    },
    "interval": {
        "type": float,
        "default": DEFAULT_INTERVAL_SECONDS,
        "help": "seconds between batches (%(default)s)",
    },
    "once": {"action": "store_true", "help": "process what is waiting, then stop"},
    "lateness": {
        "type": minutes,
        "help": "drop rows this many minutes behind the newest",
    },
    "forget_ids": {
        "action": "store_true",
        "help": "keep seen ids only up to the lateness limit",
    },
    "silence": {
        "type": minutes,
        "default": SESSION_GAP,
        "help": "minutes that end a session",
    },
    "alert_mm": {
        "type": float,
        "default": HEAVY_PRECIPITATION_MM,
        "help": "total that alerts",
    },
    "start_date": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "end_date": {"type": date.fromisoformat, "help": "last day, inclusive"},
    "overlap": {
        "type": minutes,
        "default": timedelta(minutes=60),
        "help": "minutes that an observation may take from collection to Silver (%(default)s)",
    },
    "database": {"required": True, "help": "JDBC address of the serving database"},
    "rows_per_file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "limit (%(default)s)",
    },
    "new_lake": {"required": True, "help": "root folder of the lake to build"},
    "model": {"required": True, "help": "folder of the saved model"},
    "cutoff": {
        "type": instant,
        "required": True,
        "help": "train before this UTC time, test after",
    },
    "landed_before": {
        "type": instant,
        "required": True,
        "help": "UTC cutoff for Bronze",
    },
    "observed_before": {
        "type": instant,
        "required": True,
        "help": "UTC cutoff for Silver",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "required": True,
        "help": "one of %(choices)s",
    },
    "save_to": {
        "help": "a new folder for the result as Parquet; without it, a preview is shown"
    },
}


def add_option(parser: ArgumentParser, name: str) -> None:
    path_options = _TABLE_OPTIONS | _COMMAND_FOLDER_OPTIONS
    kwargs = _GENERAL_OPTIONS.get(name) or {
        "metavar": "PATH",
        "help": path_options[name][1],
    }
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def check_period_options(parser: ArgumentParser, args: Namespace) -> None:
    """Exit with a usage error if the date range is reversed, or unbounded when ``--url`` is set."""
    if "start_date" not in args:
        return
    if getattr(args, "url", None) and not (args.start_date and args.end_date):
        parser.error("fetching history needs --start-date and --end-date")
    try:
        validate_period(args.start_date, args.end_date)
    except ValueError as error:
        parser.error(str(error))


def fill_defaults(parser: ArgumentParser, args: Namespace) -> None:
    """Fill in option defaults, or exit with a usage error if a path cannot be resolved."""
    if getattr(args, "once", False):
        args.interval = AVAILABLE_NOW
    for name in [
        name
        for name in _TABLE_OPTIONS | _COMMAND_FOLDER_OPTIONS
        if getattr(args, name, "") is None
    ]:
        if args.lake is None:
            parser.error(f"{args.command} needs --{name} or --lake")
        lake = Lake(args.lake.rstrip("/"))
        if name in _TABLE_OPTIONS:
            setattr(args, name, attrgetter(_TABLE_OPTIONS[name][0])(lake))
        else:
            setattr(args, name, _COMMAND_FOLDER_OPTIONS[name][0](lake, args.command))
