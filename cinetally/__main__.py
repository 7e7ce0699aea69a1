"""Command line: ``python -m cinetally JOB INPUT OUTPUT [options]`` (or through spark-submit)."""

from __future__ import annotations

import argparse
import logging
import sys

from cinetally.plans.jobs import MOVIE_JOBS, movie_job, word_count_job
from cinetally.session import build_session, size_shuffles


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__)
    parser.add_argument("job", choices=["word_count", *MOVIE_JOBS])
    parser.add_argument("input", help="file, folder or glob of text / JSON Lines input")
    parser.add_argument("output", help="new folder for the sorted key<TAB>value text")
    parser.add_argument("--user-id", type=int, default=10)
    parser.add_argument("--min-avg", type=float, default=4.0)
    parser.add_argument("--rejects", help="new folder to keep unreadable lines in")
    parser.add_argument("--single-file", action="store_true", help="write one part file")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"cinetally-{args.job}")
    try:
        size_shuffles(spark, args.input)
        if args.job == "word_count":
            word_count_job(spark, args.input, args.output, args.single_file)
        else:
            movie_job(spark, args.job, args.input, args.output, args.user_id, args.min_avg,
                      args.rejects, args.single_file)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
