"""Run one job over a folder of tables from the command line.

    python -m farebox hourly_duration_report /data/trips --show 24
    python -m farebox score_requests /data/trips --write /data/out/scored
    python -m farebox payment_report /data/trips --explain

JOB is the name of a function taking ``(spark, tables_dir)`` in one of the
job modules (cleaning, reports, profiles, models, requests, daily tasks,
database hand-over). The result is shown, written as a new Parquet version
under ``--write``, or its physical plan printed with ``--explain`` (jobs that
write tables or fit models still do so while building the plan).
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = [
    "farebox.plans.cleaning_jobs", "farebox.plans.report_jobs", "farebox.plans.profile_jobs",
    "farebox.plans.model_jobs", "farebox.plans.request_jobs", "farebox.plans.daily_jobs",
    "farebox.plans.jdbc_jobs", "farebox.plans.audit_jobs",
]


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    for module_name in JOB_MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m farebox", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--write", help="folder to write the result to, as a new version")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job")
    args = parser.parse_args(argv)

    from farebox.session import build_session
    from farebox.plans.silver import replace_table

    spark = build_session(f"farebox-{args.job}")
    result = find_job(args.job)(spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    elif args.write:
        replace_table(spark, result, args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
