"""Run any named job, report or stream from the command line. Its keyword arguments become options.

The library's fixed default days never apply here. ``--as-of`` and ``--run-ts`` default to the present, and any other
day must be given.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any

from partledger.catalog import PLANS, Plan
from partledger.operators.quality.rules import InvalidRuleError, Rule
from partledger.plans.quality.steward_rules import load_rules
from partledger.session import build_session
from partledger.sources.readers import MissingInputError
from partledger.sources.writers import write_csv, write_json, write_parquet
from partledger.streaming.runner import AVAILABLE_NOW, TriggerConfig

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}

# How an option is parsed, by the annotation of its parameter.
_OPTION_TYPES: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    date | None: {"type": date.fromisoformat, "metavar": "DAY"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIMESTAMP"},
    Sequence[date]: {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "nargs": "+",
        "help": "the days to compare",
    },
    Sequence[Rule]: {
        "type": load_rules,
        "metavar": "FILE",
        "help": "a TOML file of SQL rules",
    },
}


def build_parser(plans: Mapping[str, Plan] = PLANS) -> argparse.ArgumentParser:
    """A parser with one command per plan. It reads the clock once, for the day and the timestamp of the run."""
    now = datetime.now().replace(microsecond=0)
    from_clock = {"as_of": now.date(), "run_ts": now}
    parser = argparse.ArgumentParser(prog="partledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder of the source tables")
        for parameter in _get_plan_parameters(plan):
            _add_option(command, parameter, from_clock)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result here instead of showing its first rows",
        )
        command.add_argument(
            "--format",
            choices=_WRITERS,
            default="parquet",
            help="the format for --save",
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, plans: Mapping[str, Plan] = PLANS
) -> None:
    """Run one command."""
    parser = build_parser(plans)
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("partledger").setLevel(logging.INFO)

    plan = plans[options.command]
    keywords = {
        parameter.name: _get_option_value(options, parameter)
        for parameter in _get_plan_parameters(plan)
    }
    try:
        result = plan(build_session(), options.data_dir, **keywords)
    except (MissingInputError, InvalidRuleError) as error:
        parser.exit(1, f"partledger: {error}\n")
    except KeyboardInterrupt:
        parser.exit(
            130,
            "partledger: stopped; run it again, with the same day and timestamp, to go on\n",
        )
    if options.save:
        _WRITERS[options.format](result, options.save)
    else:
        result.show(truncate=60)


def _get_plan_parameters(plan: Plan) -> list[inspect.Parameter]:
    """The plan's parameters after the session and the input folder."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_option(
    command: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    from_clock: Mapping[str, date],
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "output_dir":
        command.add_argument(flag, required=True, help="the folder to publish in")
    elif parameter.annotation is TriggerConfig:
        command.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        command.add_argument(
            "--interval",
            help='keep running and look for files this often, such as "1 minute"',
        )
    elif (
        parameter.annotation in (date, date | None, Sequence[date])
        and parameter.name not in from_clock
    ):
        command.add_argument(flag, required=True, **_OPTION_TYPES[parameter.annotation])
    else:
        settings = {
            "default": from_clock.get(parameter.name, parameter.default),
            "help": "default: %(default)s",
        }
        command.add_argument(flag, **settings | _OPTION_TYPES[parameter.annotation])


def _get_option_value(options: argparse.Namespace, parameter: inspect.Parameter) -> Any:
    if parameter.annotation is TriggerConfig:
        return TriggerConfig(options.files_per_batch, options.interval)
    return getattr(options, parameter.name)
