"""Run one lakegate job over a folder of intake tables.

    python -m lakegate validate_deliveries /data/tables --show 20
    spark-submit lakegate/__main__.py intake_end_to_end /data/tables --out /data/reports/intake --format parquet

The job's result is shown, or written to ``--out`` (overwriting that folder).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    from lakegate.plans import (
        fixes,
        history,
        intake,
        inventory,
        notices,
        quality,
        readmission,
        reporting,
        requeue,
        routing,
        schedule,
        silver,
        streams,
        validation,
    )

    modules = [inventory, notices, intake, validation, reporting, quality, routing, streams, requeue, schedule, silver]
    modules += [history, fixes, readmission]
    found = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="lakegate", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables", help="folder holding <name>.parquet for the intake tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lakegate-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
