"""Run one job from the command line: ``python -m turnstile JOB FOLDER [--out PATH] [--show N]``.

With ``--out`` the job's result is written as Parquet (replacing what is
there); otherwise its first rows are printed. Under spark-submit the
cluster's session settings apply; run alone, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from turnstile import jobs


def available_jobs() -> dict:
    """Public job functions of ``turnstile.jobs`` taking ``(spark, data_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m turnstile", description="Run one turnstile job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding the input tables (export_files.parquet, ...)")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master when not started by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)

    from turnstile.session import build_session
    spark = build_session(args.master)
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
