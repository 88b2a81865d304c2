"""Run one job over an input folder from the command line.

    python -m regflow JOB INPUT_DIR [--out PATH] [--master URL] [--param KEY=VALUE ...] [--conf KEY=VALUE ...]

The job's result is written as Parquet to ``--out`` (nothing is collected to
the driver); ``--param`` sets a job's own parameters, such as the tier or the
names of a literature lookup. Without ``--out`` only its row count is printed. ``--list``
prints each job's name and what it does.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from regflow.plans import annotation_jobs, build_jobs, cohort_jobs, discovery_jobs, literature_jobs, network_jobs
from regflow.session import build_session

JOB_MODULES = (build_jobs, network_jobs, cohort_jobs, literature_jobs, annotation_jobs, discovery_jobs)


def available_jobs() -> dict:
    """Every ``<name>_job(spark, data_dir)`` function of the job modules, keyed by ``<name>``."""
    jobs = {}
    for module in JOB_MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                jobs[attr[: -len("_job")]] = getattr(module, attr)
    return jobs


def job_parameters(job, given: list[str]) -> dict:
    """``KEY=VALUE`` texts as the job's keyword arguments: whole numbers where its default is one, comma lists where it is a list."""
    known = {n: p.default for n, p in inspect.signature(job).parameters.items() if n not in ("spark", "data_dir")}
    values = {}
    for item in given:
        name, _, text = item.partition("=")
        if name not in known:
            raise ValueError(f"unknown parameter {name!r}; this job has: {', '.join(known) or 'none'}")
        default = known[name]
        values[name] = int(text) if isinstance(default, int) else text.split(",") if isinstance(default, (list, tuple)) else text
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m regflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. load_causal_network")
    parser.add_argument("input_dir", nargs="?", help="folder holding one Parquet table per input")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master URL; default: the environment's")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting KEY=VALUE")
    parser.add_argument("--param", action="append", default=[], help="a job's own parameter KEY=VALUE, such as hr=3")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0]}" if doc else name)
        return 0
    if args.job not in jobs or not args.input_dir:
        parser.error(f"give a job and an input folder; jobs: {', '.join(sorted(jobs))}")
    try:
        parameters = job_parameters(jobs[args.job], args.param)
    except ValueError as error:
        parser.error(str(error))
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, app_name=f"regflow-{args.job}", **conf)
    result = jobs[args.job](spark, args.input_dir, **parameters)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
