"""Feeds with unknown fields, and results from all deliveries."""

import json
from datetime import timedelta

import pytest

from builders import T0, results
from shoreline.plans import reconcile
from shoreline.sources.landed import FEED_RESPONSES_SCHEMA


def land(spark, folder, rows):
    """Append responses: id, feed, day and body (made up)."""
    spark.createDataFrame([(i, feed, None, T0 + timedelta(days=day), 200, body if isinstance(body, str) else json.dumps(body)) for i, feed, day, body in rows],
                          FEED_RESPONSES_SCHEMA).write.mode("append").parquet(f"{folder}/feed_responses.parquet")


@pytest.mark.parametrize("turned", [False, True])
def test_the_last_delivery_of_a_sample_counts(spark, turned):
    sample = lambda load, time, **values: {"load_id": load, "taken_at": time, **values}
    rows = [sample("1", "2024-06-01T12:00:00+02:00", algal_id=4), sample("3", "2024-06-01T10:00:00Z", algal_id=3, comment="b"), sample("3", "2024-06-01T10:00:00.000Z", algal_id=3),
            sample("3", "2024-06-01T10:00:00Z", algal_id=3, comment="b"), sample("2", "2024-06-02T08:00:00Z", algal_id=4), sample("3", "2024-05-01T08:00:00Z", water_temp="9"),
            sample("3", "soon", algal_id=3), sample("3", None)]
    table = results(spark, rows[::-1] if turned else rows).repartition(3)
    from shoreline.plans import loads
    found = {(r.taken_at.month, r.taken_at.day): r for r in reconcile.reconciled_results(table, loads.ingest_results(table)).collect()}
    first = found[6, 1]
    assert (first.algal_id, first.comment, first.n_deliveries, first.n_contents, first.is_restored) == (3, "b", 4, 3, False)
    assert (first.first_fetched_at.day, first.last_fetched_at.day) == ((T0 + timedelta(days=1)).day, (T0 + timedelta(days=3)).day)
    assert {k: r.is_restored for k, r in found.items()} == {(6, 1): False, (6, 2): False, (5, 1): True}
