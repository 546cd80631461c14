"""Run a built-in report on a directory of raw tables."""

import importlib
import inspect
import pkgutil
from argparse import ArgumentParser
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from slackwater import plans
from slackwater.functions.event_time import duration_ms
from slackwater.session import build_session
from slackwater.sinks.append import console_sink

Report = Callable[..., DataFrame]


def discover_reports() -> Iterator[Report]:
    """Yield public ``slackwater.plans`` functions whose first parameters are ``spark, data_dir``."""
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                yield function


def add_report_options(parser: ArgumentParser, report: Report) -> None:
    """Add the input and output options, plus one per ``report`` parameter after ``data_dir``."""
    parser.add_argument("--data", required=True, help="the folder of raw tables")
    parser.add_argument(
        "--output", help="a new folder for the result; by default it is printed"
    )
    for parameter in list(inspect.signature(report).parameters.values())[2:]:
        parser.add_argument(
            f"--{parameter.name.removesuffix('_ms').replace('_', '-')}",
            dest=parameter.name,
            type=(
                duration_ms if parameter.name.endswith("_ms") else parameter.annotation
            ),
            nargs="+" if isinstance(parameter.default, tuple) else None,
            default=parameter.default,
            help="default %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified in ``argv``."""
    parser = ArgumentParser(prog="python -m slackwater", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in discover_reports():
        summary = report.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            report.__name__, help=summary, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        add_report_options(subparser, report)

    options = vars(parser.parse_args(argv))
    report, data_dir, output = (
        options.pop(name) for name in ("report", "data", "output")
    )
    result = report(build_session(f"slackwater {report.__name__}"), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        console_sink(result, 0)


if __name__ == "__main__":
    main()
