"""Run one corpus job from the command line."""

from argparse import ArgumentParser

from milepost.llm import plans
from milepost.session import build_session


def main(argv: list[str] | None = None) -> None:
    jobs = {job.__name__: job for job in plans.JOBS}
    parser = ArgumentParser(prog="python -m milepost.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are printed",
    )
    args = parser.parse_args(argv)
    result_df = jobs[args.job](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
