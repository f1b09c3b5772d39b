"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from pathlib import Path

from cliptally.functions.times import utc_now
from cliptally.marts.catalog import MARTS
from cliptally.plans.named_tables import SchemaNames
from cliptally.registry import JOBS, Job, parameters
from cliptally.session import start_session
from cliptally.sources.database import Database
from cliptally.sources.files import MissingColumnsError
from cliptally.sources.warehouse import MissingTableError
from cliptally.storage import materialize
from cliptally.streaming.runner import TriggerConfig

# A job exits with status 1 if any result row matches its condition, so schedulers can detect the failure.
_FAILURE_CONDITIONS = {
    "hourly_build": "status <> 'passed'",
    "column_test_report": "not passed",
    "assertion_report": "not passed",
    "source_freshness": "status = 'error'",
}

_DATE_OPTION = {
    "type": datetime.date.fromisoformat,
    "metavar": "DATE",
    "required": True,
}

# Maps each job parameter to its CLI options.
_OPTIONS = {
    "source_dir": {
        "--sources": {
            "dest": "source_dir",
            "required": True,
            "help": "folder of the raw tables",
        }
    },
    "warehouse_dir": {
        "--warehouse": {
            "dest": "warehouse_dir",
            "help": "folder of the stored tables, if kept",
        }
    },
    "accepted_dir": {
        "--accepted": {
            "dest": "accepted_dir",
            "help": "folder for the rows that pass, if kept",
        }
    },
    "quarantine_dir": {
        "--quarantine": {
            "dest": "quarantine_dir",
            "help": "folder for the other rows, if kept",
        }
    },
    "schemas": {
        "--schemas": {
            "nargs": 3,
            "default": [],
            "metavar": ("SOURCES", "STAGING", "MARTS"),
        }
    },
    "keep": {
        "--keep": {
            "type": int,
            "default": 2,
            "metavar": "COPIES",
            "help": "of each table; default: 2",
        }
    },
    "marts": {
        "--marts": {
            "nargs": "+",
            "choices": list(MARTS),
            "default": list(MARTS),
            "metavar": "MART",
        }
    },
    "statement": {"statement": {"help": "the Spark SQL to run"}},
    "strict": {
        "--strict": {"action": "store_true", "help": "fail on invalid time text"}
    },
    "as_of": {
        "--as-of": {
            "type": datetime.datetime.fromisoformat,
            "metavar": "TIME",
            "help": "UTC; default: now",
        }
    },
    "first_day": {"--first-day": _DATE_OPTION},
    "last_day": {"--last-day": _DATE_OPTION},
    "train_before": {"--train-before": _DATE_OPTION},
    "pace": {
        "--files-per-batch": {
            "type": int,
            "metavar": "N",
            "help": "default: all that have arrived",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every e.g. '5 minutes'",
        },
    },
    "database": {
        "--database": {
            "type": Path,
            "metavar": "FILE",
            "required": True,
            "help": "JSON file with url and schema, and optionally options, connections and table_names",
        }
    },
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cliptally").setLevel(logging.INFO)

    try:
        result = options.run(
            start_session(options.master), **_build_job_arguments(options)
        )
    except (MissingTableError, MissingColumnsError, FileExistsError) as error:
        print(f"cliptally: {error}", file=sys.stderr)
        return 1

    failure_condition = _FAILURE_CONDITIONS.get(options.job)
    if failure_condition:
        result = materialize(result)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)
    return int(
        bool(failure_condition) and not result.filter(failure_condition).isEmpty()
    )


def _build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cliptally", description="Analytics jobs for short videos."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(run=job)
        for parameter in _get_cli_parameters(job):
            for flag, settings in _OPTIONS[parameter].items():
                subparser.add_argument(flag, **settings)
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=60,
            metavar="ROWS",
            help="rows to print otherwise",
        )
        subparser.add_argument(
            "--master", help="Spark master; default: that of spark-submit, else local"
        )
    return parser


def _get_cli_parameters(job: Job) -> list[str]:
    """Return the job parameters exposed through the CLI. All others keep their defaults."""
    return [parameter for parameter in parameters(job) if parameter in _OPTIONS]


def _build_job_arguments(options: argparse.Namespace) -> dict:
    cli_parameters = _get_cli_parameters(options.run)
    values = vars(options).copy()
    if "as_of" in cli_parameters:
        values["as_of"] = options.as_of or utc_now()
    if "pace" in cli_parameters:
        values["pace"] = TriggerConfig(options.files_per_batch, options.every)
    if "schemas" in cli_parameters:
        values["schemas"] = SchemaNames(*options.schemas)
    if "database" in cli_parameters:
        values["database"] = Database(
            **json.loads(options.database.read_text(encoding="utf-8"))
        )
    return {name: values[name] for name in cli_parameters}
