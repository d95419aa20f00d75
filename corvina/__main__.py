"""Run one job from the command line and write its result.

    python -m corvina advisor.advisor_answer_requests <base> <out> [--format parquet]

``<module>.<job>`` names a function of ``corvina.plans`` or
``corvina.streaming``; ``<base>`` is the folder holding the input data sets;
the result is written to ``<out>`` (replacing earlier output)."""

from __future__ import annotations

import argparse
import importlib

from corvina.session import build_session

PACKAGES = ("corvina.plans", "corvina.streaming")


def resolve(name: str):
    """The job function for ``<module>.<job>``."""
    module_name, _, job = name.partition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, job, None)
        if callable(fn):
            return fn
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corvina", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, e.g. star.q70_state_county_rollup")
    parser.add_argument("base", help="folder holding the input Parquet data sets")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session()
    result = job(spark, args.base)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
