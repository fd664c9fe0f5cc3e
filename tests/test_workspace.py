"""Job folders come from the session's checkpoint setting and are stable per input."""

from __future__ import annotations

from gamelens.workspace import checkpoint_root, job_folder


def test_job_folder_is_under_the_checkpoint_setting_and_stable(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a = job_folder(spark, "report_suite", "/data/catalog")
    assert a.startswith(root.rstrip("/") + "/gamelens/report_suite/")
    assert a == job_folder(spark, "report_suite", "/data/catalog/")
    assert a != job_folder(spark, "report_suite", "/data/other")
