"""Rejected input is kept with its reason; all rows are made up for the tests."""

import json

from builders import T0, results
from shoreline.plans import jobs
from shoreline.sources.landed import FEED_RESPONSES_SCHEMA


def test_rejected_input_is_kept_once(spark, tmp_path):
    landing = tmp_path / "landing"
    times = [None, "yesterday", "yesterday", "2024-06-01T10:00:00Z"]
    results(spark, [{"load_id": "1", "taken_at": t} for t in times]).write.parquet(f"{landing}/water_results.parquet")
    site = lambda i: {"bathingWater": {"id": i}}
    bodies = [("waters", 200, 0, json.dumps([site("A")])), ("waters", 200, 7, json.dumps([site("A"), site("")])),
              ("waters", 200, 7, json.dumps([site("B")])), ("waters", 200, 14, "[]"), ("waters", 200, 14, "{}"),
              ("waters", 500, 14, "oops"), ("forecasts", 200, 7, '{"forecasts": []} x'), ("forecasts", 200, 7, "[]"),
              ("forecasts", 200, 7, '{"forecasts": [], "forecasts": []}'), ("forecasts", 200, 7, None)]
    rows = [(i, feed, None, T0.replace(day=1 + day), status, body) for i, (feed, status, day, body) in enumerate(bodies)]
    spark.createDataFrame(rows, FEED_RESPONSES_SCHEMA).write.parquet(f"{landing}/feed_responses.parquet")
    wh = jobs.Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):  # the second run adds nothing
        found = jobs.write_rejected_input(wh, str(landing)).collect()
        assert sorted((r.source, r.reason, r.response_id or 0, r.raw_text) for r in found if r.source == "results") == [
            ("results", "bad_time", 0, "yesterday"), ("results", "bad_time", 0, "yesterday"), ("results", "missing_time", 0, None)]
        assert {r.response_id: r.reason for r in found if r.source != "results"} == {
            1: "missing_site_id", 2: "missing_site_id", 4: "wrong_shape", 6: "invalid_json", 7: "wrong_shape", 9: "invalid_json"}
    assert wh.read(jobs.REJECTED_RESPONSES).columns == [*FEED_RESPONSES_SCHEMA.fieldNames(), "reason"]
