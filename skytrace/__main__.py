"""Run one named job over a data folder from the command line.

    python -m skytrace highest_aircraft /data/adsb --show 10
    python -m skytrace unique_aircraft_per_day /data/adsb --output /data/reports/unique
    python -m skytrace fetch_day /data/adsb --day 2025-01-01 --header "User-Agent: archive"

On a cluster, submit this file with the package zipped on ``--py-files``.

The job's result is shown, or written as Parquet with ``--output``.  ``--day``
and ``--header`` go to the jobs that ask for a day or send requests.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from skytrace.plans import jobs
from skytrace.session import build_session


# Parameters of jobs that the command line can fill.
DAY, HEADERS = ("day", "first_day"), "headers"


def job_names() -> list[str]:
    """Names of the jobs that take (spark, folder) and otherwise only what has a default or the command line can fill."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "folder"] and all(
                    p.name in DAY or p.default is not inspect.Parameter.empty for p in params[2:]):
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skytrace", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names(), metavar="JOB",
                        help="job to run; one of: " + ", ".join(job_names()))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--day", type=dt.date.fromisoformat, help="day for jobs on one day, or the first of several: YYYY-MM-DD")
    parser.add_argument("--header", action="append", default=[], metavar="NAME: VALUE", help="request header for jobs that fetch; may be repeated")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {}
    for name, param in list(inspect.signature(job).parameters.items())[2:]:
        if name in DAY and args.day:
            options[name] = args.day
        elif name in DAY and param.default is inspect.Parameter.empty:
            parser.error(f"{args.job} needs --day")
        elif name == HEADERS:
            options[name] = {k.strip(): v.strip() for k, _, v in (h.partition(":") for h in args.header)}
    if args.day and not any(name in options for name in DAY):
        parser.error(f"{args.job} takes no --day")
    spark = build_session(args.master, app_name=f"skytrace-{args.job}")
    result = job(spark, args.folder, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
