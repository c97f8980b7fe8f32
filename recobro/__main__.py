"""Command line: run the full refresh, a single stage or one job, for use with ``spark-submit``.

    spark-submit -m recobro refresh --raw s3a://lake/raw --lake s3a://lake --database cobranza
    spark-submit -m recobro stage silver --raw s3a://lake/raw --format csv --lake s3a://lake
    spark-submit -m recobro stage gold --lake s3a://lake
    python -m recobro job kpi_cliente --raw /data/raw --out /data/out/kpi_cliente

The session comes from ``spark-submit`` (or a local one when run directly);
settings such as the master, memory and ``spark.checkpoint.dir`` are passed the
usual Spark way.
"""

from __future__ import annotations

import argparse
import logging
import sys

from recobro.plans import medallion, queries
from recobro.session import build_session
from recobro.sources.csv import land_csv_folder
from recobro.sources.storage import write_parquet


def _counts(spark, rows: dict[str, int]):
    return spark.createDataFrame(list(rows.items()), "table_name string, n_rows bigint")


#: Stages by name, with the options that each needs.
STAGES = {
    "silver": (
        ["raw"],
        lambda spark, a: medallion.silver_summary(spark, medallion.silver_typed_refresh_run(spark, a.raw, a.lake, a.format)),
    ),
    "gold": ([], lambda spark, a: _counts(spark, medallion.gold_kpi_refresh_run(spark, a.lake))),
    "publish": (["database"], lambda spark, a: _counts(spark, medallion.gold_publish_bi_run(spark, a.lake, a.database))),
    "land": (["raw"], lambda spark, a: land_csv_folder(spark, a.raw, a.lake)),
    "promote": ([], lambda spark, a: medallion.promote_bronze_run(spark, a.lake)),
    "check": ([], lambda spark, a: medallion.promotion_check(spark, a.lake)),
}


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="recobro", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw extracts -> Silver -> Gold -> external and BI tables")
    refresh.add_argument("--raw", required=True, help="folder of <table>.parquet raw extracts")
    refresh.add_argument("--lake", required=True, help="lake root for the silver, gold and warehouse folders")
    refresh.add_argument("--database", required=True, help="catalog database for the external and BI tables")
    refresh.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the raw extracts")
    stage = sub.add_parser("stage", help="run one stage on an existing lake and show what it did")
    stage.add_argument("name", choices=sorted(STAGES))
    stage.add_argument("--raw", help="folder of raw extracts (silver, land)")
    stage.add_argument("--lake", required=True, help="lake root")
    stage.add_argument("--database", help="catalog database (publish)")
    stage.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the raw extracts (silver)")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name", choices=sorted(_jobs()))
    job.add_argument("--raw", required=True, help="folder of <table>.parquet raw extracts")
    job.add_argument("--out", required=True, help="where to write the result")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        if args.command == "refresh":
            medallion.medallion_full_refresh_run(spark, args.raw, args.lake, args.database, args.format).show(truncate=False)
        elif args.command == "stage":
            needed, run = STAGES[args.name]
            if missing := [x for x in needed if getattr(args, x) is None]:
                parser.error(f"stage {args.name} needs --{' --'.join(missing)}")
            run(spark, args).show(100, truncate=False)
        else:
            write_parquet(_jobs()[args.name](spark, args.raw), args.out)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
