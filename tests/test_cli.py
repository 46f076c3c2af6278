"""The command line runs a named job and writes its result."""

from __future__ import annotations

import os
import tempfile

from navette import jobs
from navette.__main__ import main

from table_checks import assert_same_rows


def test_job_command_writes_the_jobs_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="navette-cli-"), "result.parquet")
    assert main(["job", "rel_district_stops", sf0001, "--out", out]) == 0
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert_same_rows(written, [tuple(r) for r in jobs.rel_district_stops(spark, sf0001).collect()])


def test_report_command_saves_fourteen_results(spark, sf0001):
    out = tempfile.mkdtemp(prefix="navette-cli-")
    assert main(["report", "--form", "relational", sf0001, out]) == 0
    saved = sorted(p for p in os.listdir(out) if p.startswith("resultat_req_"))
    assert saved == [f"resultat_req_{c}.csv" for c in "ABCDEFGHIJKLMN"]
