"""Run a built-in job from the command line and write its result. ``--help`` lists the jobs."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hopspan import jobs
from hopspan.plans.staging import staging_scope
from hopspan.sources.filesystem import require_paths_absent


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__):
        if module_info.name in ("__main__", "common") or module_info.name.endswith(
            "_sql"
        ):
            continue
        module = importlib.import_module(f"{jobs.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job in the active Spark session, or in a new one."""
    jobs_by_name = find_jobs()
    summaries = [
        f"  {name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    ]
    parser = argparse.ArgumentParser(
        prog="hopspan-job",
        description="Run a ready-made job and store its result as Parquet.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument("result_path", help="the table to create")
    parser.add_argument(
        "--output-dir",
        help="where a job that writes keeps its files and tables; by default RESULT_PATH.outputs",
    )
    args = parser.parse_args(argv)

    job = jobs_by_name[args.job]
    job_kwargs = {}
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = (
            args.output_dir or f"{args.result_path.rstrip('/')}.outputs"
        )
    elif args.output_dir:
        parser.error(f"{args.job} writes nothing but its result")
    spark = SparkSession.builder.appName(f"hopspan {args.job}").getOrCreate()
    require_paths_absent(spark, args.result_path)
    with staging_scope(spark):
        job(spark, args.data_dir, **job_kwargs).write.parquet(args.result_path)


if __name__ == "__main__":
    main()
