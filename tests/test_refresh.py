import tempfile

from shelfwise.plans.refresh import STEPS, nightly_refresh


def test_nightly_refresh_writes_all_steps_once(spark, sf_small):
    out = tempfile.mkdtemp(prefix="nightly-")
    first = {r.step: r.rows for r in nightly_refresh(spark, sf_small, out, run_ts=1000).collect()}
    again = {r.step: r.rows for r in nightly_refresh(spark, sf_small, out, run_ts=1000).collect()}
    assert list(first) == list(STEPS) and first == again
    assert spark.read.parquet(f"{out}/best_items").count() == first["best_items"]
    assert spark.read.parquet(f"{out}/recommendations").count() == first["recommendations"]
