"""Cursor and versioned loads against straightforward sequential versions."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings, strategies as st, HealthCheck

import builders
from shoreline.operators.cursor import INITIAL_CURSOR
from shoreline.plans import loads

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")
RECORD = ["waters_id", "taken_at", "algal_id", "comment"]


def parse(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)
    except ValueError:
        return None


def sequential_cursor_load(rows):
    """Apply batches one at a time, as the load is specified."""
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["load_id"], []).append(r)
    order = sorted(by_batch, key=lambda b: (min(r["fetched_at"] for r in by_batch[b]), b))
    cursor, stored, seen = INITIAL_CURSOR, [], set()
    for b in order:
        kept = []
        for r in by_batch[b]:
            ts = parse(r["taken_at"])
            if ts is None or ts < cursor:
                continue
            key = tuple(r.get(c) for c in RECORD)
            if ts == cursor and key in seen:
                continue
            kept.append((b, key, ts))
        for b_, key, ts in kept:
            stored.append((b_, key))
            seen.add(key)
            cursor = max(cursor, ts)
    return Counter(stored)


INSTANTS = ["2024-06-01T10:00:00Z", "2024-06-02T10:00:00Z", "2024-06-02T12:00:00+02:00",
            "2024-06-03T10:00:00Z", "2024-06-03T10:00:00.000Z", "1999-12-31T10:00:00Z", "bad", None]

row_strategy = st.fixed_dictionaries({
    "load_id": st.sampled_from(["1", "2", "3", "4"]),
    "waters_id": st.sampled_from(["S1", "S2"]),
    "taken_at": st.sampled_from(INSTANTS),
    "algal_id": st.sampled_from([3, 4, None]),
})


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_cursor_load_equals_sequential(spark, rows):
    df = builders.results(spark, rows)
    rows = [r.asDict() for r in df.collect()]
    got = Counter((r.load_id, r.waters_id, r.taken_at.replace(tzinfo=timezone.utc), r.algal_id, r.comment)
                  for r in loads.ingest_results(df).collect())
    expected = Counter()
    for (load_id, key), n in sequential_cursor_load(rows).items():
        waters_id, text, algal_id, comment = key
        expected[(load_id, waters_id, parse(text), algal_id, comment)] += n
    assert got == expected


def test_cursor_worked_case(spark):
    first = [{"load_id": "1", "taken_at": "1999-12-31T10:00:00Z", "comment": "w"},
             {"load_id": "1", "taken_at": "2024-06-01T10:00:00Z", "comment": "x"},
             {"load_id": "1", "taken_at": "2024-06-03T10:00:00Z", "comment": "y"}]
    second = [{"load_id": "2", "taken_at": "2024-06-01T10:00:00Z", "comment": "x"},
              {"load_id": "2", "taken_at": "2024-06-03T10:00:00Z", "comment": "y"},
              {"load_id": "2", "taken_at": "2024-06-02T10:00:00Z", "comment": "late"},
              {"load_id": "2", "taken_at": "2024-06-03T10:00:00Z", "comment": "z"},
              {"load_id": "2", "taken_at": "2024-06-04T10:00:00Z", "comment": "v"}]
    stored1 = loads.ingest_results(builders.results(spark, first))
    assert sorted(r.comment for r in stored1.collect()) == ["x", "y"]
    added = loads.ingest_results(builders.results(spark, second), stored1)
    assert sorted(r.comment for r in added.collect()) == ["v", "z"]
    # Rerunning a stored batch adds nothing.
    both = stored1.unionByName(added)
    assert loads.ingest_results(builders.results(spark, second), both).count() == 0
    decisions, batches = loads.result_decisions(builders.results(spark, first + second))
    reasons = {r.comment: r._decision for r in decisions.collect() if r.load_id == "2"}
    assert reasons == {"x": "redelivered", "y": "redelivered", "late": "late", "z": "stored", "v": "stored"}
    cursors = {r.load_id: r._cursor_after for r in batches.collect()}
    assert cursors["2"].replace(tzinfo=timezone.utc) == datetime(2024, 6, 4, 10, tzinfo=timezone.utc)


def test_copies_within_a_batch_are_all_stored(spark):
    rows = [{"load_id": "1", "taken_at": "2024-06-01T10:00:00Z", "comment": "c"}] * 3
    assert loads.ingest_results(builders.results(spark, rows)).count() == 3


def sequential_versions(snapshots):
    """Open and close versions load by load."""
    order = sorted(snapshots, key=lambda t: t[0])
    open_, out = {}, []
    for t, contents in order:
        if not contents:
            continue
        for c in contents - set(open_):
            open_[c] = t
        for c in set(open_) - contents:
            out.append((c, open_.pop(c), t))
    out += [(c, t, None) for c, t in open_.items()]
    return sorted(out, key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.frozensets(st.sampled_from(["A", "A2", "B", "C"]), max_size=4), min_size=1, max_size=5))
def test_versions_equal_sequential(spark, loads_contents):
    rows, snaps = [], []
    for i, contents in enumerate(loads_contents):
        t = builders.T0 + timedelta(days=7 * i)
        snaps.append((t, set(contents)))
        for c in contents:
            rows.append({"load_id": str(i), "waters_id": c[0], "fetched_at": t,
                         "bathing_water": {"name": c}})
            rows.append({"load_id": str(i), "waters_id": c[0], "fetched_at": t,
                         "bathing_water": {"name": c}})
    if not rows:
        return
    versions = loads.flat_profile_versions(loads.profile_versions_nested(builders.profiles(spark, rows)))
    got = sorted(((r.bathing_water__name, r._valid_from.replace(tzinfo=timezone.utc),
                   None if r._valid_to is None else r._valid_to.replace(tzinfo=timezone.utc))
                  for r in versions.collect()), key=repr)
    assert got == sequential_versions(snaps)


def test_versions_worked_case(spark):
    # t1 {A, B}; t2 {A', B, C}; t3 {A, C}; then t3 again and an empty snapshot.
    t = [builders.T0 + timedelta(days=7 * i) for i in range(3)]
    content = {"A": ("A", "Beach"), "A'": ("A", "Beach renamed"), "B": ("B", "Beach"), "C": ("C", "Beach")}
    loads_in = [(t[0], ["A", "B"]), (t[1], ["A'", "B", "C"]), (t[2], ["A", "C"])]
    rows = [{"load_id": str(i), "waters_id": content[c][0], "fetched_at": ts,
             "bathing_water": {"name": content[c][1]}} for i, (ts, cs) in enumerate(loads_in) for c in cs]
    versions = loads.flat_profile_versions(loads.profile_versions_nested(builders.profiles(spark, rows)))
    got = sorted((r.waters_id, r.bathing_water__name, r._valid_from, r._valid_to) for r in versions.collect())
    naive = [x.replace(tzinfo=None) for x in t]
    assert got == [("A", "Beach", naive[0], naive[1]), ("A", "Beach", naive[2], None),
                   ("A", "Beach renamed", naive[1], naive[2]), ("B", "Beach", naive[0], naive[2]),
                   ("C", "Beach", naive[1], None)]
    again = rows + [dict(r, load_id="3", fetched_at=t[2] + timedelta(days=7)) for r in rows if r["load_id"] == "2"]
    v2 = loads.flat_profile_versions(loads.profile_versions_nested(builders.profiles(spark, again)))
    assert sorted((r.waters_id, r.bathing_water__name, r._valid_from) for r in v2.filter("_valid_to is null").collect()) == \
        sorted((r.waters_id, r.bathing_water__name, r._valid_from) for r in versions.filter("_valid_to is null").collect())
    assert v2.count() == versions.count()
