"""Run a job from the command line: ``python -m tallyworks <job> --data <dir> --out <dir>``."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from tallyworks.jobs import Job, all_jobs
from tallyworks.plans.lineage import temporary_tables
from tallyworks.session import build_session


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a job, or list all jobs if none is named."
    )
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder of the input tables or files")
    parser.add_argument(
        "--out",
        help="folder for the Parquet table 'result' and the job's other outputs",
    )
    parser.add_argument(
        "--set", help="a parameter of the job, as text or JSON", **assignment_kwargs
    )
    parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job from ``jobs`` (default: all registered jobs) and write its result as Parquet."""
    parser, jobs = _build_parser(), jobs or all_jobs()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job_func in jobs.items():
            print(f"{name:34} {inspect.getdoc(job_func).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job named {args.job!r}; run without arguments to list them"
        )
    if not (args.data and args.out):
        parser.error("a job needs --data and --out")

    job_func = jobs[args.job]
    job_kwargs = {name: _parse_value(value) for name, value in args.set}
    signature = inspect.signature(job_func)
    if "out_dir" in signature.parameters:
        job_kwargs["out_dir"] = args.out
    try:
        signature.bind(None, args.data, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    spark = build_session(args.job, args.master, dict(args.conf))
    with temporary_tables(spark):
        job_func(spark, args.data, **job_kwargs).write.parquet(
            f"{args.out}/result", mode="overwrite"
        )


if __name__ == "__main__":
    main()
