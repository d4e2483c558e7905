"""Run any job from the command line. A job's keyword options become its flags."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import tomllib
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from mailwright import catalog
from mailwright.session import build_session

Jobs = Mapping[str, catalog.Job]


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job specified on the command line, and print or save its result."""
    jobs = jobs or catalog.discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, data_dir, output_path, num_rows = (
        options.pop(key) for key in ("job", "data", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("mailwright").setLevel(logging.INFO)
    result = jobs[name](build_session(f"mailwright {name}"), data_dir, **options)
    if output_path is None:
        result.show(num_rows, truncate=False)
    else:
        result.write.parquet(output_path)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one flag per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog="mailwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or catalog.discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        hints = typing.get_type_hints(job)
        if hints["data_dir"] is str:
            subparser.add_argument(
                "--data", required=True, help="folder of the files to load"
            )
        else:
            data_help = (
                "folder of the source tables, then any output folders to lay over them"
            )
            subparser.add_argument("--data", required=True, nargs="+", help=data_help)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or print this many of its rows"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag, **_argparse_kwargs(hints[param.name], param.default)
                )
    return parser


def read_rules(rules_cls: type, path: str) -> object:
    """Load a rules object from a TOML file of field overrides; tables map to nested rules."""
    try:
        return _convert_value(
            rules_cls, tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, TypeError, ValueError, ArithmeticError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _argparse_kwargs(hint: object, default: object) -> dict[str, object]:
    target_type = _unwrap_optional(hint)
    base_kwargs = {"default": argparse.SUPPRESS, "help": f"default: {default}"}
    if dataclasses.is_dataclass(target_type):
        help_text = f"TOML file with the fields of {target_type.__name__} to change"
        return {
            **base_kwargs,
            "type": lambda path: read_rules(target_type, path),
            "help": help_text,
        }
    if target_type is bool:
        return {**base_kwargs, "action": argparse.BooleanOptionalAction}
    if typing.get_origin(target_type) is tuple:
        return {**base_kwargs, "type": typing.get_args(target_type)[0], "nargs": "*"}
    return {
        **base_kwargs,
        "type": (
            target_type.fromisoformat
            if target_type in (date, datetime)
            else target_type
        ),
    }


def _convert_value(hint: object, value: object) -> object:
    target_type = _unwrap_optional(hint)
    if dataclasses.is_dataclass(target_type) and isinstance(value, dict):
        hints = typing.get_type_hints(target_type)
        if unknown_fields := sorted(value.keys() - hints.keys()):
            raise ValueError(
                f"{target_type.__name__} has no field {unknown_fields[0]!r}"
            )
        return target_type(
            **{name: _convert_value(hints[name], item) for name, item in value.items()}
        )
    if typing.get_origin(target_type) is tuple and isinstance(value, list):
        return tuple(
            _convert_value(typing.get_args(target_type)[0], item) for item in value
        )
    if target_type is Decimal:
        return Decimal(str(value))
    if type(value) is not target_type:
        raise TypeError(f"expected {target_type.__name__}, not {value!r}")
    return value


def _unwrap_optional(hint: object) -> object:
    return typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
