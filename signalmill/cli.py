"""Command-line interface. Each command maps to a library function, with options generated from its signature."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from signalmill.commands import COMMANDS
from signalmill.functions.embeddings import Encoder, sentence_encoder
from signalmill.models.catalog import ParamGrid, ModelSpec
from signalmill.models.text import TrainingOptions
from signalmill.plans.crm.tables import CrmTables
from signalmill.plans.knowledge.answers import Writer
from signalmill.plans.tables import Parameters
from signalmill.session import build_session
from signalmill.sources.location import Location
from signalmill.sources.store import Store
from signalmill.streaming.inbox import Inbox

STORED_PREFIX = "store:"

# Parameters of these types are expanded into one option per field.
_OPTION_GROUP_CLASSES = (TrainingOptions, Inbox)

# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    ModelSpec: (ModelSpec.parse, "FAMILY[,balanced][,SETTING=VALUE]"),
    ParamGrid: (json.loads, "JSON"),
    Parameters: (json.loads, "JSON"),
    Writer: (pkgutil.resolve_name, "MODULE:FUNCTION"),
    Encoder: (str, "MODEL_DIR"),
    DataFrame: (str, f"PARQUET_PATH|{STORED_PREFIX}TABLE"),
    CrmTables: (str, "RAW_TABLES_DIR"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("signalmill").setLevel(logging.INFO)
    spark = build_session()
    try:
        run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"error: {error}") from error
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "signalmill", description="Customer, housing, text and job-market analytics."
    )
    domain_parsers = parser.add_subparsers(required=True)
    for domain, jobs in COMMANDS.items():
        command_parsers = domain_parsers.add_parser(domain).add_subparsers(
            required=True, metavar="COMMAND"
        )
        for job in jobs:
            doc = inspect.getdoc(job)
            subparser = command_parsers.add_parser(
                _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument(
                "--store", help="the folder that holds the tables, models and reports"
            )
            subparser.add_argument(
                "--output",
                help="a new folder for the resulting rows; otherwise some are shown",
            )
            subparser.set_defaults(job=job)
            _add_options(subparser, job, inspect.Parameter.empty)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(**_build_call_kwargs(spark, args, args.job))
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _add_options(
    parser: argparse.ArgumentParser, func: Callable, defaults: Any
) -> None:
    for name, param in inspect.signature(func).parameters.items():
        param_type = _unwrap_optional(param.annotation)
        default = getattr(defaults, name, param.default)
        if param_type in _OPTION_GROUP_CLASSES:
            _add_options(parser, param_type, default)
        elif param_type is not Store:
            required = default is param.empty and param_type is not CrmTables
            help_text = (
                f"default: {default}"
                if isinstance(default, (int, float, str, date))
                else None
            )
            flag = f"--{_to_kebab_case(name)}"
            parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                help=help_text,
                **_get_argparse_kwargs(param_type),
            )


def _get_argparse_kwargs(param_type: Any) -> dict[str, Any]:
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {**_get_argparse_kwargs(get_args(param_type)[0]), "nargs": "+"}
    return dict(zip(("type", "metavar"), _OPTION_TYPES.get(param_type, (str, None))))


def _build_call_kwargs(
    spark: SparkSession, args: argparse.Namespace, func: Callable
) -> dict[str, Any]:
    """Build the keyword arguments for ``func`` from the supplied CLI options."""
    kwargs = {}
    for name, param in inspect.signature(func).parameters.items():
        param_type = param.annotation
        if param_type in _OPTION_GROUP_CLASSES:
            fields = _build_call_kwargs(spark, args, param_type)
            has_default = param.default is not param.empty
            kwargs[name] = (
                replace(param.default, **fields)
                if has_default
                else param_type(**fields)
            )
        elif name in args or param_type is CrmTables:
            kwargs[name] = _resolve_option_value(
                spark, args, param_type, getattr(args, name, None)
            )
    return kwargs


def _resolve_option_value(
    spark: SparkSession, args: argparse.Namespace, param_type: Any, value: Any
) -> Any:
    """Resolve a path or table name to the object the parameter expects. Other values are returned unchanged."""
    if param_type is Store:
        return _open_store(spark, args)
    if param_type is CrmTables:
        return (
            CrmTables.from_folder(spark, value)
            if value
            else CrmTables.from_store(_open_store(spark, args))
        )
    if param_type is DataFrame and value.startswith(STORED_PREFIX):
        return _open_store(spark, args).read(value.removeprefix(STORED_PREFIX))
    if param_type is DataFrame:
        return spark.read.parquet(Location(spark, value).require("Input table").path)
    return sentence_encoder(spark, value) if param_type is Encoder else value


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if not args.store:
        raise ValueError("this command needs --store")
    return Store(spark, args.store)


def _unwrap_optional(annotation: Any) -> Any:
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
