"""Run one newsflow job from the command line.

    python -m newsflow JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--set NAME=VALUE ...]

Without ``--out`` the first rows are printed. ``--set`` passes job
parameters (for example ``--set keywords=harbor --set language=de``); values
are converted to the type of the parameter's default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from newsflow.plans import analytics, articles, ingest, messages, reports, search, storage, windows

MODULES = (articles, search, messages, ingest, storage, reports, windows, analytics)


def job_functions() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def convert(fn, settings: list[str]) -> dict:
    sig = inspect.signature(fn)
    out = {}
    for item in settings:
        name, _, raw = item.partition("=")
        if name not in sig.parameters:
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        default = sig.parameters[name].default
        if raw.lower() in ("none", "null"):
            out[name] = None
        elif isinstance(default, bool):
            out[name] = raw.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(raw)
        else:
            out[name] = raw
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = job_functions()
    parser = argparse.ArgumentParser(prog="python -m newsflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--set", action="append", default=[], dest="settings")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    from newsflow.session import build_session
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.data_dir, **convert(jobs[args.job], args.settings))
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        df.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
