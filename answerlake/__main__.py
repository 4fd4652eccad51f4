"""Run a job from the command line: ``python -m answerlake --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence

from answerlake.jobs import Job, discover_jobs, get_job_options
from answerlake.session import get_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List, describe or run jobs."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(sorted(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:<39}{inspect.getdoc(jobs[name]).splitlines()[0]}")
        return
    job = jobs[args.job]
    if args.command == "describe":
        defaults = (
            f"  {name} = {value!r}" for name, value in get_job_options(job).items()
        )
        print(inspect.getdoc(job), "", "Options:", *defaults, sep="\n")
        return
    options = dict(args.options)
    if unknown_options := options.keys() - get_job_options(job).keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("answerlake").setLevel(logging.INFO)
    result_df = job(get_session(), args.data_dir, **options)
    if args.output:
        result_df.write.save(args.output, args.format, ignoreNullFields=False)
    else:
        result_df.show()


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="answerlake", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and its options"
    )
    run_parser = subparsers.add_parser("run", help="run a job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=job_names, metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the inputs")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_parse_option,
        metavar="name=value",
        help="the job's options; a value is read as JSON if it is JSON, and else as text",
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    run_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "orc"]
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


if __name__ == "__main__":
    main()
