"""Run one job from the command line: ``python -m loamline JOB DATA_DIR [NAME=VALUE ...]``."""

import argparse
import ast
import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loamline import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def parse_setting(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``. The value is a Python literal, an ISO date or datetime, or a string."""
    name, value = text.split("=", 1)
    if name == "days":
        return name, [date.fromisoformat(day) for day in value.split(",")]
    for parse in (ast.literal_eval, date.fromisoformat, datetime.fromisoformat):
        try:
            return name, value if name.endswith(("_dir", "_path")) else parse(value)
        except (ValueError, SyntaxError):
            continue
    return name, value


def main(argv: list[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="loamline",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {job.__doc__.splitlines()[0]}"
            for name, job in jobs.items()
        ),
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        type=parse_setting,
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"loamline {args.job}")
        # Unlike the default, this timestamp type lets predicate pushdown skip row groups.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.data_dir, **dict(args.settings))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
