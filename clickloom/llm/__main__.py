"""Run one corpus job on the tables of a folder."""

import argparse
from collections.abc import Sequence

from clickloom import build_session
from clickloom.jobs import get_module_jobs
from clickloom.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(prog="clickloom.llm", description=__doc__)
    parser.add_argument("job", choices=available_jobs)
    parser.add_argument("--data-dir", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", metavar="NEW_FOLDER", help="write the result, not show it"
    )
    args = parser.parse_args(argv)
    result_df = available_jobs[args.job](build_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
