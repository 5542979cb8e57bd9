"""Each declared data test can fail, and reports its failures."""

from __future__ import annotations

from farebox.jobs import models


def test_declared_tests_cover_33_assertions(spark, sf001):
    out = models.run_model_data_tests(spark, sf001).collect()
    assert len(out) == 33
    assert len({(r["model"], r["test"], r["column_name"]) for r in out}) == 33
    # Raw for-hire rows without a zone id reach staging, so not_null reports them.
    fails = {(r["model"], r["column_name"]) for r in out if not r["passed"]}
    assert ("stg_fhv_tripdata", "pickup_location_id") in fails
    assert all(r["passed"] for r in out if r["test"] == "unique")
