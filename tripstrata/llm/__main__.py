"""Runs one corpus job on a data folder and writes its result as Parquet."""

import argparse
import logging
from collections.abc import Sequence

from tripstrata.llm.jobs import JOBS
from tripstrata.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "data_dir", metavar="DATA_DIR", help="has a NAME.parquet per table"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    spark = create_session(f"tripstrata {args.job}")
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
