"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from gamelens.__main__ import available_jobs, main


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"report_suite", "clean_catalog", "popularity_model", "rating_deltas", "streaming_genre_counts"} <= set(names)
    assert set(names) == set(available_jobs())


def test_runs_a_job_to_parquet(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "bands")
    assert main(["price_ranges", small_dir, "--out", out]) == 0
    assert sum(r["count"] for r in spark.read.parquet(out).collect()) == spark.read.parquet(os.path.join(small_dir, "listings.parquet")).count()
