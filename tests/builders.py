"""Small landed tables built in tests (all values are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from shoreline.sources.landed import FEED_RESPONSES_SCHEMA, PROFILES_SCHEMA, RESULTS_SCHEMA

T0 = datetime(2024, 6, 1, 4, 0, tzinfo=timezone.utc)


def results(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed result rows; unspecified fields are NULL, ``fetched_at`` defaults
    to a time that orders loads by their id."""
    names = RESULTS_SCHEMA.fieldNames()
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("fetched_at", T0 + timedelta(days=int(r["load_id"])))
        r.setdefault("waters_id", "SITE1")
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, RESULTS_SCHEMA)


def profiles(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = PROFILES_SCHEMA.fieldNames()
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("fetched_at", T0 + timedelta(days=7 * int(r["load_id"])))
        bw = r.get("bathing_water") or {}
        r["bathing_water"] = (
            bw.get("id", r["waters_id"]), bw.get("name", "Beach"), bw.get("water_type_id", 3),
            bw.get("eu_type", True), (bw.get("municipality", "Town"),),
            (bw.get("longitude", "11.5"), bw.get("latitude", "58.1")))
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, PROFILES_SCHEMA)


def site_list_loads(spark: SparkSession, loads: list[list[dict]]) -> DataFrame:
    """Feed responses holding one weekly site-list load per entry of ``loads``.

    Each record dict gives ``id`` and optionally ``level`` (advisory level)
    and ``dissuasion`` (a (type, issuedAt) pair).
    """
    rows = []
    for i, records in enumerate(loads):
        body = [{"bathingWater": {"id": r["id"], "name": r.get("name", "Beach"),
                                  "municipality": {"name": "Town"}},
                 "dissuasion": (None if r.get("dissuasion") is None else
                                {"type": r["dissuasion"][0], "issuedAt": r["dissuasion"][1]}),
                 "advisoryLevel": r.get("level")} for r in records]
        rows.append((i + 1, "waters", None, T0 + timedelta(days=7 * i), 200, json.dumps(body)))
    return spark.createDataFrame(rows, FEED_RESPONSES_SCHEMA)
