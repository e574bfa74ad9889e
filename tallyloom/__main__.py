"""Run a built-in job from the command line: ``python -m tallyloom JOB DATA_DIR [--out OUT_DIR]``."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyloom import plans, streaming
from tallyloom.session import build_session
from tallyloom.sources.workspace import JobOutput

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType, input_param: str = "data_dir") -> Jobs:
    """Return, by name, the public functions defined in a module that require only ``spark`` and ``input_param``."""

    def is_job(function: Callable) -> bool:
        parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        return (
            required == ["spark", input_param]
            and function.__module__ == module.__name__
        )

    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if not name.startswith("_") and is_job(function)
    }


def find_jobs(input_param: str = "data_dir") -> Jobs:
    """Discover batch and streaming jobs by input parameter: ``data_dir`` for tables, ``source`` for ingestion."""
    walkers = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    modules = [
        importlib.import_module(module_info.name)
        for walker in walkers
        for module_info in walker
    ]
    return {
        name: job
        for module in modules
        for name, job in get_module_jobs(module, input_param).items()
    }


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs | None = None,
    program: str = "tallyloom",
) -> None:
    """Run one job and show the first rows of its result. With ``--out``, also save the result under the job's name."""
    jobs = jobs or find_jobs() | find_jobs("source")
    job_list = "\n".join(
        f"  {name:30}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = ArgumentParser(
        program, epilog=f"jobs:\n{job_list}", formatter_class=RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder of input tables, or what is to be imported",
    )
    parser.add_argument(
        "--out",
        metavar="OUT_DIR",
        help="the folder for the result and the job's other outputs",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark, job = build_session(), jobs[args.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.data_dir, **({"out_dir": args.out} if accepts_out_dir else {})
    )
    if args.out:
        result = JobOutput(spark, args.job, args.out).table(args.job, result)
    result.show()


if __name__ == "__main__":
    main()
