"""Command line: rank a wiki dump.

    spark-submit linkrank/cli.py INPUT_PATHS OUTPUT_PATH [--work DIR] [--damping D] [--rounds K]
                                 [--whole-pages] [--checkpoint-dir DIR]

INPUT_PATHS is a comma-separated list of files, folders or globs of dump
lines; OUTPUT_PATH receives the ranking as one ordered text file and must not
exist.  The link graph is saved after the build and after every round under
the work folder (default: a new folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkrank import DAMPING, ROUNDS
from linkrank.plans.rank_wiki import rank_wiki


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input_paths")
    parser.add_argument("output_path")
    parser.add_argument("--work", default=None)
    parser.add_argument("--damping", type=float, default=DAMPING)
    parser.add_argument("--rounds", type=int, default=ROUNDS)
    parser.add_argument("--whole-pages", action="store_true",
                        help="the dumps hold <page> elements of many lines")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints, used when the session names none")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    rank_wiki(spark, args.input_paths, args.output_path, args.work, args.damping, args.rounds,
              args.whole_pages)
    spark.stop()


if __name__ == "__main__":
    main()
