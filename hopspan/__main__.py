"""Run the neighborhood file job from the command line or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hopspan.file_job import run_neighborhood_job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job in the active Spark session, or in a new one."""
    parser = argparse.ArgumentParser(
        prog="hopspan",
        description="Write each vertex's neighbors within k hops as a line of text.",
    )
    parser.add_argument(
        "input_path", help="a tab-separated edge file, or a folder of them"
    )
    parser.add_argument("k", type=int, help="the greatest number of hops")
    parser.add_argument("output_path", help="the folder to create")
    parser.add_argument(
        "--ids-only",
        dest="include_distance",
        action="store_false",
        help="leave out the distances",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a line that gives no edge"
    )
    parser.add_argument("--quarantine-path", help="where such lines go otherwise")
    args = parser.parse_args(argv)
    run_neighborhood_job(
        SparkSession.builder.appName("hopspan").getOrCreate(), **vars(args)
    )


if __name__ == "__main__":
    main()
