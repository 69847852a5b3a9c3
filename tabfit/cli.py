"""Run any job from an input folder to an output folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tabfit.errors import SchemaError
from tabfit.plans import (
    any_table,
    baselines,
    cost_models,
    design_matrices,
    explanation,
    exploration,
    features,
    gaps,
    ingestion,
    model_suite,
    polynomial_study,
    readings,
    reliability,
    sampling,
    series_models,
    streams,
    tuning,
)
from tabfit.session import build_session
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import releasing_tables

Job = Callable[..., DataFrame]

_MODULES = (
    model_suite,
    ingestion,
    exploration,
    features,
    sampling,
    cost_models,
    baselines,
    tuning,
    polynomial_study,
    explanation,
    reliability,
    any_table,
    series_models,
    readings,
    gaps,
    design_matrices,
    streams,
)

# Maps job parameter annotations to argparse options. Parameters of other types can only be passed from Python.
_OPTION_TYPES = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[float]": {"type": float, "nargs": "+"},
    "Sequence[str]": {"type": str, "nargs": "*"},
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)


def run_job(
    spark: SparkSession, job: Job, data_dir: str, output_dir: str, /, **options: object
) -> DataFrame:
    """Run a job and write the returned DataFrame to the `result` table alongside its other outputs.

    Intermediate tables written by the job are cleaned up afterwards.
    """
    output_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    with releasing_tables(spark):
        return OutputFolder(spark, output_dir, job.__name__).table(
            "result", job(spark, data_dir, **output_kwargs, **options)
        )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    parser = argparse.ArgumentParser(prog="tabfit", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    name, data_dir, output_dir = map(options.pop, ("job", "input", "output"))
    try:
        result = run_job(build_session(), jobs[name], data_dir, output_dir, **options)
    except SchemaError as error:
        parser.exit(1, f"tabfit: {error}\n")
    result.show()


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("input", help="the folder that holds the input tables")
    parser.add_argument(
        "output", help="the folder to write to; a rerun replaces the job's outputs"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        argument_kwargs = _OPTION_TYPES.get(
            parameter.annotation.removesuffix(" | None")
        )
        if argument_kwargs and name not in ("data_dir", "output_dir"):
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **argument_kwargs,
            )
