"""Run a job from the command line: ``python -m quarterline.submit JOB DATA_DIR [--setting value ...]``.

The settings are those of the job's function and are read as the types it declares, for
example ``--max-depth 5 --quarters 2020Q1,2020Q2``.  ``--save PATH`` writes the result as Parquet;
without it the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from quarterline.plans import backtesting, evaluation, fundamentals, history, incremental, modeling, panel, picks, prices, statements, storage, streams

MODULES = [backtesting, evaluation, fundamentals, history, incremental, modeling, panel, picks, prices, statements, storage, streams]


def jobs() -> dict[str, Callable]:
    """Every job by name: the public functions of the plans that take a session and a data folder."""
    found = {}
    for module in MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if job.__module__ == module.__name__ and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"] and name[0] != "_":
                found[name] = job
    return found


def reader(kind) -> Callable[[str], object]:
    """How to read a setting of a declared type; lists are separated by commas."""
    options = [k for k in typing.get_args(kind) if k is not type(None)] if isinstance(kind, types.UnionType) else [kind]
    if typing.get_origin(options[0]) is list:
        item = reader(typing.get_args(options[0])[0])
        return lambda text: [item(part) for part in text.split(",")]
    if options[0] is bool:
        return lambda text: {"true": True, "false": False}[text.lower()]
    return options[0]


def parse(arguments: Sequence[str] | None = None) -> tuple[Callable, str, dict, str | None]:
    """The job, its data folder, its settings and where to save the result."""
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    names = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        one = names.add_parser(name, help=(job.__doc__ or name).split("\n")[0].replace("%", "%%"), argument_default=argparse.SUPPRESS)
        one.add_argument("data_dir")
        one.add_argument("--save", default=None)
        kinds = typing.get_type_hints(job)
        for setting in list(inspect.signature(job).parameters)[2:]:
            if setting in kinds:
                one.add_argument("--" + setting.replace("_", "-"), type=reader(kinds[setting]))
    settings = vars(parser.parse_args(arguments))
    return jobs()[settings.pop("job")], settings.pop("data_dir"), settings, settings.pop("save")


def main(arguments: Sequence[str] | None = None) -> None:
    job, data_dir, settings, save = parse(arguments)
    result = job(SparkSession.builder.getOrCreate(), data_dir, **settings)
    if save:
        result.write.parquet(save)
    else:
        result.show()


if __name__ == "__main__":
    main()
