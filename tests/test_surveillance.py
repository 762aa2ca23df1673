"""Worked cases of the surveillance queries, on small made-up tables."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from builders import T0, site_list_loads
from shoreline.operators.components import smallest_connected
from shoreline.plans import feeds, surveillance


def at(day, hour=8, year=2024):
    return datetime(year, 7, day, hour, tzinfo=timezone.utc)


def local(instant):
    return instant.replace(tzinfo=timezone.utc) if instant else None


@pytest.fixture(autouse=True)
def checkpoints(spark):
    from shoreline.session import checkpoint_root
    checkpoint_root(spark)


FACT = ("id string, taken_at timestamp, sample_year int, has_algae_data boolean, is_bloom boolean, has_bacteria_data boolean,"
        " is_bacteria_fail boolean")


def fact(spark, rows):
    """Rows of id, time, bloom and bacteria failure; None means no data."""
    return spark.createDataFrame([(i, t, t.year, b is not None, b, f is not None, f) for i, t, b, f in rows], FACT)


def test_episodes_end_with_the_next_clean_sampling_of_the_year(spark):
    rows = [("A", at(1), True, None), ("A", at(8), True, None), ("A", at(8), False, None), ("A", at(15), False, None),
            ("A", at(20), None, True), ("A", at(22), True, True), ("A", at(2, year=2025), True, None)]
    found = surveillance.adverse_episodes(fact(spark, rows + rows[:2])).collect()
    assert {(r.indicator, r.sample_year, r.started_at.day, r.last_adverse_at.day, r.cleared_at and r.cleared_at.day, r.n_samplings) for r in found} == {
        ("algae", 2024, 1, 8, 15, 2), ("algae", 2024, 22, 22, None, 1), ("algae", 2025, 2, 2, None, 1), ("bacteria", 2024, 20, 22, None, 2)}


def test_samples_meet_the_profile_of_their_time(spark):
    versions = [("A", at(5), at(10), "old"), ("A", at(12), None, "new"), ("A", at(12), None, "twin"), ("B", at(5), at(6), "gone")]
    columns = "id string, _valid_from timestamp, _valid_to timestamp, name string"
    profiles = spark.createDataFrame(versions, columns).selectExpr("*", *[f"'x' as {c}" for c in (
        "water_type_status_code", "quality_status_code", "municipality", "nuts2_name")])
    samples = [("A", at(1)), ("A", at(5)), ("A", at(9)), ("A", at(10)), ("A", at(12)), ("B", at(7)), ("C", at(7)), ("A", at(9))]
    found = surveillance.samples_with_profile(fact(spark, [(i, t, False, None) for i, t in samples]), profiles)
    assert sorted((r.id, r.taken_at.day, r.match, r.name) for r in found.collect()) == sorted([
        ("A", 1, "first_known", "old"), ("A", 5, "valid", "old"), ("A", 9, "valid", "old"), ("A", 9, "valid", "old"), ("A", 10, "none", None),
        ("A", 12, "valid", "new"), ("A", 12, "valid", "twin"), ("B", 7, "none", None), ("C", 7, "none", None)], key=lambda r: (r[0], r[1], r[2], r[3] or ""))


def test_advice_comes_from_the_next_accepted_list(spark):
    advised = {"id": "A", "dissuasion": ("algae", None)}
    lists = site_list_loads(spark, [[{"id": "A"}], [], [{"id": None}, advised], [advised, {"id": "A"}], [{"id": "B"}]])
    week = lambda n, seconds=0: T0 + timedelta(days=7 * n, seconds=seconds)
    rows = [("A", week(0), True, None), ("A", week(0, 1), None, True), ("A", week(3), True, False), ("A", week(3, 1), True, None),
            ("A", week(4, 1), True, None), ("A", week(0, -1), True, None), ("A", week(1), False, False)]
    found = surveillance.advice_after_adverse_samples(fact(spark, rows), *feeds.accepted_site_list(lists)).collect()
    assert {((local(r.taken_at) - T0).total_seconds(), (local(r.list_at) - T0).days // 7, r.is_listed, r.is_advised) for r in found} == {
        (0, 0, True, False), (1, 3, True, True), (7 * 86400 * 3, 3, True, True), (7 * 86400 * 3 + 1, 4, False, None)}


def test_nearest_sites_equal_all_pairs_across_the_date_line_and_poles(spark):
    random.seed(21)
    place = lambda: (random.choice([0, 58.5, 89.9, -89.9, -17]) + random.random() / 10, random.choice([179.95, -180, 11.5, 100]) + random.random() / 20)
    sites = {f"S{i}": [place() for _ in range(1 + i % 2)] for i in range(60)}
    sites |= {"twin1": [(0.0, 0.0)], "twin2": [(0.0, 0.0)], "odd": [(91.0, 0.0)], "lost": [(math.nan, 1.0)]}
    state = {s: i % 4 == 0 for i, s in enumerate(sites)} | {"twin1": False, "twin2": False}
    points = spark.createDataFrame([(s, *p) for s, ps in sites.items() for p in ps], "id string, latitude double, longitude double")
    states = surveillance.site_states(fact(spark, [(s, at(2), bad, None) for s, bad in state.items()] + [(s, at(1), not bad, None) for s, bad in state.items()]))

    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in pair] for pair in (a, b))
        half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half)))
    known = {s: ps for s, ps in sites.items() if s not in ("odd", "lost")}
    expected = {}
    for s in known:
        if state[s]:
            ranked = sorted((min(km(a, b) for a in known[s] for b in known[c]), c) for c in known if not state[c])[:3]
            expected.update({(s, n + 1): (c, round(d, 6)) for n, (d, c) in enumerate(ranked)})
    found = surveillance.nearest_clean_sites(states, surveillance.site_positions(points)).collect()
    assert {(r.id, r.nearest_rank): (r.clean_id, round(r.distance_km, 6)) for r in found} == expected


def test_outbreaks_equal_all_links(spark):
    random.seed(5)
    sites = {f"S{i:02}": [(58 + random.random(), 179.5 + random.random())] for i in range(40)}
    sites = {s: [(lat, lon - 360 if lon > 180 else lon) for lat, lon in ps] for s, ps in sites.items()} | {"lost": []}
    sites["S00"].append((10.0, 10.0))
    sites["far"] = [(10.0, 10.1)]
    blooms = {(s, at(1) + timedelta(hours=random.randrange(0, 4000, 12))) for s in sites for _ in range(6)}
    blooms |= {("S00", at(1)), ("far", at(8)), ("lost", at(1)), ("lost", at(8)), ("lost", at(15, hour=9))}  # a week apart, and an hour more

    def km(a, b):
        (p, q), (r, s) = ([math.radians(x) for x in pair] for pair in (a, b))
        half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, half)))
    near = {(s, t) for s in sites for t in sites if s == t or any(km(a, b) <= 20 for a in sites[s] for b in sites[t])}
    left, expected = set(blooms), set()
    while left:
        group, new = set(), [left.pop()]
        while new:
            s, t = new.pop()
            group.add((s, t))
            linked = {(o, u) for o, u in left if (s, o) in near and abs(u - t) <= timedelta(hours=168)}
            left -= linked
            new += linked
        started, name = min((t, s) for s, t in group)
        for s in {s for s, _ in group}:
            times = [t for o, t in group if o == s]
            expected.add((started, name, s, min(times), max(times), len(times), len({s for s, _ in group})))
    points = spark.createDataFrame([(s, *p) for s, ps in sites.items() for p in ps], "id string, latitude double, longitude double")
    rows = [(s, t, True, None) for s, t in sorted(blooms)]
    found = surveillance.bloom_outbreaks(fact(spark, rows + rows[:9] + [("S01", at(2), False, True)]), surveillance.site_positions(points)).collect()
    assert {(local(r[0]), r[1], r[2], local(r[3]), local(r[4]), r[5], r[6]) for r in found} == expected and len(found) == len(expected)
    assert 1 < len({r[:2] for r in found}) < len(blooms)


def test_crowded_places_are_linked_once_not_by_pairs_of_sites(spark, monkeypatch):
    """Two bays 18 km apart with 30 sites each, all with a bloom in the same week."""
    points = spark.createDataFrame([(f"{bay}{i}", 58.0, lon + i / 10000) for bay, lon in (("A", 11.0), ("B", 11.3)) for i in range(30)],
                                   "id string, latitude double, longitude double")
    n_links = []

    def connected(links):
        n_links.append(links.filter("a <> b").distinct().count())
        return smallest_connected(links)
    monkeypatch.setattr(surveillance, "smallest_connected", connected)
    found = surveillance.bloom_outbreaks(fact(spark, [(r.id, at(2), True, None) for r in points.collect()]), surveillance.site_positions(points)).collect()
    assert {r.outbreak_site_id for r in found} == {"A0"} and len(found) == 60
    assert 0 < n_links[0] < 60


def test_crowded_sites_are_not_compared_in_pairs(spark, monkeypatch):
    """A bay of 20 km with 1000 adverse and 1000 clean sites, half of the clean ones at one pier."""
    random.seed(8)
    place = lambda: (58 + random.random() / 6, 11 + random.random() / 3)
    sites = [(f"S{i:04}", *(place() if i % 4 else (58.1, 11.1))) for i in range(2000)]
    points = spark.createDataFrame(sites, "id string, latitude double, longitude double")
    states = surveillance.site_states(fact(spark, [(s[0], at(1), i % 2 == 1, None) for i, s in enumerate(sites)]))
    compared, exact = spark.sparkContext.accumulator(0), surveillance.distance_km

    @F.udf("double")
    def counted(km):
        compared.add(1)
        return km
    monkeypatch.setattr(surveillance, "distance_km", lambda a, b: counted(exact(a, b)))
    found = surveillance.nearest_clean_sites(states, surveillance.site_positions(points)).collect()
    assert len(found) == 3000 and 0 < compared.value < 300_000


def test_fewer_clean_sites_than_asked_for(spark):
    points = spark.createDataFrame([("A", 10.0, 10.0), ("B", -10.0, -170.0)], "id string, latitude double, longitude double")
    states = surveillance.site_states(fact(spark, [("A", at(1), True, None), ("B", at(1), None, False), ("C", at(1), None, None)]))
    (row,) = surveillance.nearest_clean_sites(states, surveillance.site_positions(points)).collect()
    assert (row.id, row.clean_id, row.nearest_rank) == ("A", "B", 1) and abs(row.distance_km - math.pi * 6371) < 1e-3


def test_quality_classes_use_four_years(spark):
    count = "id string, sample_year int, ecoli_count long, enterococci_count long"
    rows = [("A", year, 10 ** (1 + i % 2), 0) for year in (2018, 2021) for i in range(8)] + [("A", 2022, None, 5)] + [("B", 2020, 600, 60)] * 16
    dim = spark.createDataFrame([("A", "lake"), ("A", None), ("B", "sea"), ("B", "lake")], "id string, water_type_status_code string")
    found = {(r.id, r.assessment_year): r for r in surveillance.assess_water_quality(spark.createDataFrame(rows, count), dim).collect()}
    logs = [1, 2] * 8
    deviation = math.sqrt(sum((x - 1.5) ** 2 for x in logs) / 15)
    assert math.isclose(found["A", 2021].ecoli_p95, 10 ** (1.5 + 1.65 * deviation), rel_tol=1e-12)
    assert {k: (r.n_ecoli, r.quality_status_code) for k, r in found.items()} == {
        ("A", 2018): (8, "insufficient_data"), ("A", 2021): (16, "excellent"), ("A", 2022): (8, "insufficient_data"), ("B", 2020): (16, "poor")}
    assert math.isclose(found["B", 2020].ecoli_p95, 600, rel_tol=1e-12)
