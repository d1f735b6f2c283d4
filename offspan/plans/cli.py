"""Run any job by name: ``python -m offspan.plans.cli detect_batch /data --set threshold=0.5 --out /results``."""

from __future__ import annotations

import argparse
import ast
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from offspan.plans import (
    alerts,
    archive,
    detection,
    devices,
    experiments,
    intake,
    matrices,
    screening,
    sketching,
    streams,
    tuning,
    wide,
)
from offspan.runtime import build_session

_MODULES = (
    streams,
    intake,
    detection,
    alerts,
    archive,
    matrices,
    sketching,
    wide,
    devices,
    experiments,
    tuning,
    screening,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public functions in the job modules whose positional parameters are ``spark, data_dir``."""
    registry = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                if inspect.getfullargspec(function).args == ["spark", "data_dir"]:
                    registry[name] = function
    return registry


def _setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE with a Python literal, not {text!r}"
        ) from None


def main(args: Sequence[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(
        prog="offspan-job",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in registry.items()
        ),
    )
    parser.add_argument("job", choices=registry, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    parser.add_argument(
        "--out",
        help="a folder for the job's output and its result; by default a few rows are shown",
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job setting",
    )
    parsed_args = parser.parse_args(args)

    job = registry[parsed_args.job]
    settings = dict(parsed_args.set)
    supported_settings = inspect.getfullargspec(job).kwonlyargs
    if unknown := settings.keys() - supported_settings:
        parser.error(
            f"{parsed_args.job} has no setting {min(unknown)}; it has: {', '.join(supported_settings) or 'none'}"
        )
    if parsed_args.out and "out_dir" in supported_settings:
        settings.setdefault("out_dir", f"{parsed_args.out}/output")

    result = job(
        build_session(f"offspan {parsed_args.job}"), parsed_args.data_dir, **settings
    )
    if parsed_args.out:
        result.write.parquet(f"{parsed_args.out}/result")
    else:
        result.show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
