"""Commands for populating a data directory and running jobs against it."""

import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelkeep import plans, streaming
from reelkeep.cli.common import (
    AddParser,
    add_command,
    load_session_and_config,
    session,
    show,
)
from reelkeep.plans.deliveries import store_newer_delivery, store_older_delivery
from reelkeep.workspace import tune_shuffle_partitions, temporary_tables

Job = Callable[[SparkSession, str], DataFrame]


def add_commands(add_parser: AddParser) -> None:
    """Register this module's subcommands."""
    import_parser = add_command(add_parser, "import", _import, "config")
    import_parser.add_argument(
        "data_dir", help="the data folder, which must not have these tables yet"
    )
    import_parser.add_argument(
        "--next", action="store_true", help="as the next delivery's raw lines"
    )

    add_command(add_parser, "jobs", _list_jobs)

    run_parser = add_command(add_parser, "run", _run, "--rows")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that `jobs` lists"
    )
    run_parser.add_argument("data_dir", help="the data folder")
    run_parser.add_argument(
        "--out", help="write all rows as Parquet to this new folder instead"
    )


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the package's `jobs` modules, keyed by name."""
    return {
        name: job
        for module in _import_job_modules()
        for name, job in _get_module_jobs(module).items()
    }


def _import(arguments: Namespace) -> None:
    """Import the configured delivery into a data directory."""
    spark, config = load_session_and_config(arguments)
    tune_shuffle_partitions(spark, config.akas_path, config.basics_path)
    store_delivery = store_newer_delivery if arguments.next else store_older_delivery
    store_delivery(spark, config.akas_path, config.basics_path, arguments.data_dir)


def _list_jobs(_: Namespace) -> None:
    """List the jobs that can run against a data directory, and what each returns."""
    sections = []
    for module in _import_job_modules():
        job_lines = (
            f"  {name:31}{_get_docstring_summary(job)}"
            for name, job in _get_module_jobs(module).items()
        )
        sections.append("\n".join([_get_docstring_summary(module), *job_lines]))
    print("\n\n".join(sections))


def _run(arguments: Namespace) -> None:
    """Run a job against a data directory, and show or write its result."""
    spark = session(arguments)
    tune_shuffle_partitions(spark, arguments.data_dir)
    with temporary_tables(spark):
        result_df = discover_jobs()[arguments.job](spark, arguments.data_dir)
        if arguments.out:
            result_df.write.parquet(arguments.out)
        else:
            show(result_df, arguments)


def _import_job_modules() -> list[ModuleType]:
    return [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".jobs")
    ]


def _get_module_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _get_docstring_summary(obj: ModuleType | Job) -> str:
    return inspect.getdoc(obj).splitlines()[0]
