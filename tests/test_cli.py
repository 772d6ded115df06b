import os
import tempfile

from shelfwise.__main__ import JOBS, main


def test_cli_runs_a_job_and_writes_its_result(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "stats")
    assert main(["item_rating_stats", "--root", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf_small}/reviews.parquet").select("item_id").distinct().count()
    assert main(["search_items", "--root", sf_small, "--param", "page=2"]) == 0
    assert "nightly_refresh" in JOBS and main(["--list"]) == 0
