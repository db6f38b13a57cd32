"""Command line for scheduled runs, for use with spark-submit or python -m caravan.

    python -m caravan nightly  --root <landed feeds> [--as-of 2026-07-01T02:00]
    python -m caravan backfill --root <landed feeds> --lake <raw price lake> --start D --end D
    python -m caravan export   --root <landed feeds> --out <folder>
    python -m caravan stream-weather --root <landed feeds> --staged <folder> --daily <folder>
                                     --checkpoint <folder> [--every "1 hour"]

Each command uses the active session (spark-submit's) or starts a local one, and writes
below ``spark.checkpoint.dir`` where it needs working space.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="caravan")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="loads, gated builds, extracts and manifest")
    nightly.add_argument("--root", required=True)
    nightly.add_argument("--as-of", default=None)
    nightly.add_argument("--home", default=None, help="lake, published tables and extracts")
    backfill = sub.add_parser("backfill", help="load an inclusive date range of price bars")
    backfill.add_argument("--root", required=True)
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--start", required=True)
    backfill.add_argument("--end", required=True)
    export = sub.add_parser("export", help="write the three JSON extracts and the manifest")
    export.add_argument("--root", required=True)
    export.add_argument("--out", required=True)
    stream = sub.add_parser("stream-weather", help="process new weather files, then stop")
    stream.add_argument("--root", required=True)
    stream.add_argument("--staged", required=True)
    stream.add_argument("--daily", default=None)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", default=None, help='keep running, e.g. "1 hour"')
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from caravan.session import local_session
        spark = local_session()

    if args.command == "nightly":
        from caravan.plans.exports import nightly_build
        nightly_build(spark, args.root, args.as_of, args.home).show(truncate=False)
    elif args.command == "backfill":
        from caravan.plans.loads import price_range_backfill
        price_range_backfill(spark, args.root, args.start, args.end, lake=args.lake).orderBy(
            "trade_date").show(1000, truncate=False)
    elif args.command == "export":
        from caravan.plans.exports import export_all
        _, meta = export_all(spark, args.root, args.out)
        meta.show(truncate=False)
    elif args.command == "stream-weather":
        from caravan.streaming.jobs import run_weather_ingest
        run_weather_ingest(spark, args.root, args.staged, args.checkpoint, args.daily,
                           every=args.every)


if __name__ == "__main__":
    main()
