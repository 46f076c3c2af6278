"""Command line: run the migration, the reports or any named job.

Examples::

    python -m navette migrate /data/transit /warehouse/transit_docs
    spark-submit navette/__main__.py migrate /data/transit /warehouse/transit_docs
    python -m navette report --form relational /data/transit /reports/sql
    python -m navette report --form document /warehouse/transit_docs /reports/doc
    python -m navette reconcile /data/transit
    python -m navette job rel_line_delay /data/transit --show 20
    python -m navette job doc_pollution_level /data/transit --out /reports/pollution.parquet

The session comes from ``navette.session.build_session`` (AQE, UTC, RocksDB
streaming state); on a cluster, pass the master and settings through
``spark-submit`` as usual and set ``spark.checkpoint.dir`` to a shared folder.
The shuffle partition count is sized from the input folder's file sizes
unless it was set at launch.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from navette import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="navette", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master (default: from spark-submit or local[*])")
    sub = parser.add_subparsers(dest="command", required=True)

    m = sub.add_parser("migrate", help="build and store the three collections with JSON backups")
    m.add_argument("source_dir")
    m.add_argument("target_dir")
    m.add_argument("--no-backup", action="store_true")

    r = sub.add_parser("report", help="run and save the fourteen business queries as CSV")
    r.add_argument("--form", choices=["relational", "document"], required=True)
    r.add_argument("input_dir", help="source tables (relational) or stored collections (document)")
    r.add_argument("out_dir")

    c = sub.add_parser("reconcile", help="compare the two forms of each query and score the migration")
    c.add_argument("source_dir")

    j = sub.add_parser("job", help="run one named job")
    j.add_argument("name", choices=_job_names())
    j.add_argument("source_dir")
    j.add_argument("--out", help="write the result as Parquet to this path")
    j.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    args = parser.parse_args(argv)

    from navette.session import build_session, size_shuffle_partitions

    spark = build_session(master=args.master)
    size_shuffle_partitions(spark, getattr(args, "source_dir", None) or args.input_dir)
    if args.command == "migrate":
        from navette.plans.migration import migrate

        migrate(spark, args.source_dir, args.target_dir, backup=not args.no_backup).show()
    elif args.command == "report":
        from navette.plans import document_queries as dq
        from navette.plans import relational as rq
        from navette.plans.reports import run_report

        if args.form == "relational":
            from navette.sources.tables import read_sources

            tables = read_sources(spark, args.input_dir)
            queries = {code: (lambda q=q: q(tables)) for code, q in rq.RELATIONAL_QUERIES.items()}
        else:
            from navette.sources.collections import read_collections

            stored = read_collections(spark, args.input_dir)
            queries = {code: (lambda c=code: dq.run_document_query(c, stored)) for code in rq.RELATIONAL_QUERIES}
        run_report(spark, queries, args.out_dir).show(truncate=False)
    elif args.command == "reconcile":
        from navette.plans.reports import migration_score

        verdicts = jobs.reconcile_reports(spark, args.source_dir).cache()
        verdicts.show()
        migration_score(verdicts).show()
    else:
        df = getattr(jobs, args.name)(spark, args.source_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
