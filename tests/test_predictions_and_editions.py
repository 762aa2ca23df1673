"""Bloom prediction, unusual weeks, repaired geography and published editions (all rows are made up)."""

import math
import random
from datetime import timedelta
from math import comb

import pytest
from pyspark.sql import functions as F

from builders import T0, profiles, results
from shoreline import queries as q
from shoreline.plans import bloom_risk, published_models, surveillance
from shoreline.plans.jobs import Warehouse
from support import data_dir


@pytest.fixture(autouse=True)
def checkpoints(spark):
    from shoreline.session import checkpoint_root
    checkpoint_root(spark)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_predictions_are_as_good_as_weekly_rates(spark, scale):
    predicted = q.predict_bloom_risk(spark, data_dir(scale)).collect()
    cells = bloom_risk.site_weeks(q.fact_water_samples(spark, data_dir(scale)), q.dim_bathing_waters(spark, data_dir(scale))).collect()
    year, rates = max(r.sample_year for r in cells), {}
    for r in cells:
        for key in ((r.water_type_status_code, r.sample_week), None):
            n, events = rates.get(key, (0, 0))
            rates[key] = (n + r.n, events + r.n_blooms) if r.sample_year < year else (n, events)
    rate = lambda key: rates[key][1] / rates[key][0] if rates[key][0] else rates[None][1] / rates[None][0]
    now = [(r.n, r.n_blooms, rate((r.water_type_status_code, r.sample_week))) for r in cells if r.sample_year == year]
    baseline = sum(n * p * p - 2 * b * p + b for n, b, p in now) / sum(n for n, _, _ in now)
    assert len(predicted) == sum(n for n, _, _ in now) and all(0 <= r.bloom_probability <= 1 for r in predicted)
    assert sum((r.bloom_probability - r.is_bloom) ** 2 for r in predicted) / len(predicted) <= 1.01 * baseline + 0.0001


def test_chances_equal_exact_counts(spark):
    cases = [(2, 10, 2, 20), (0, 5, 3, 9), (3, 3, 3, 3), (30, 400, 45, 4000), (1, 1, 1, 1000), (9, 10, 19, 20), (250, 3000, 900, 12000)]
    table = spark.createDataFrame(cases, "e long, n long, all_e long, all_n long")
    found = table.select(surveillance.chance_of_as_many(*map(F.col, table.columns))).collect()
    for (events, n, all_events, total), (chance,) in zip(cases, found):
        exact = sum(comb(all_events, k) * comb(total - all_events, n - k) for k in range(events, min(n, all_events) + 1)) / comb(total, n)
        assert math.isclose(chance, exact, rel_tol=1e-9), (events, n, all_events, total)


def test_unusual_weeks_compare_with_earlier_years_only(spark):
    rows = [("N", "sea", 2023, 30, 500, 5, 0, 0), ("N", "sea", 2024, 30, 100, 20, 0, 0), ("N", "sea", 2025, 30, 9, 9, 0, 0), (None, None, 2024, 31, 0, 0, 4, 4)]
    cells = spark.createDataFrame(rows, "nuts2_name string, water_type_status_code string, sample_year int, sample_week int, n_algae long, n_blooms long, n_bacteria long, n_fails long")
    found = {(r.indicator, r.sample_week): (r.n_samples, r.n_events, r.earlier_samples, r.earlier_events, r.is_unusual) for r in surveillance.unusual_weeks(cells, 2024).collect()}
    assert found == {("algae", 30): (100, 20, 500, 5, True), ("bacteria", 31): (4, 4, 0, 0, False)}


def test_municipalities_come_from_the_list_or_the_nearest_site(spark):
    dim = spark.createDataFrame([
        ("A", "?", None, 58.0, 11.0), ("A", "?", None, 58.0, 11.0), ("B", None, None, 58.0, 11.0), ("C", "x", None, 10.0, 11.0), ("D", "x", None, math.nan, 11.0),
        ("K1", "Up", "Up", 58.3, 11.0), ("K2", "Down", "Down", 57.7, 11.0), ("K3", "Far", "Far", 58.31, 11.0)],
        "id string, municipality_raw string, municipality string, latitude double, longitude double")
    listed = spark.createDataFrame([("A", "Town"), ("A", "Port"), ("B", None)], "id string, municipality string")
    found = sorted((r.id, r.method, r.municipality or "", round(r.distance_km or 0, 1)) for r in surveillance.repaired_geography(dim, listed).collect())
    assert found == [("A", "site_list", "Port", 0), ("A", "site_list", "Port", 0), ("B", "position", found[2][2], 33.4), ("C", "none", "", 0), ("D", "none", "", 0)]
    assert found[2][2] in ("Up", "Down")  # equally far but for rounding


def test_all_sites_without_municipality_are_looked_up(spark):
    missing = sorted(r.id for r in q.dim_bathing_waters(spark, data_dir("sf0.001")).filter("municipality is null").collect())
    found = q.repair_site_geography(spark, data_dir("sf0.001")).collect()
    assert missing and sorted(r.id for r in found) == missing
    assert all((r.method == "none") == (r.municipality is None) and (r.method == "position") == (r.distance_km is not None) for r in found)


def test_an_edition_shows_what_later_loads_revised(spark, tmp_path):
    landing, wh = str(tmp_path / "in"), Warehouse(spark, str(tmp_path / "wh"))
    day = lambda n: (T0 + timedelta(days=n)).strftime("%Y-%m-%dT08:00:00Z")
    rows = [{"load_id": "1", "taken_at": day(1), "algal_id": 3}, {"load_id": "1", "taken_at": day(8), "algal_id": 4}, {"load_id": "9", "taken_at": day(9), "algal_id": 4},
            {"load_id": "9", "taken_at": day(16), "algal_id": 4}]
    results(spark, rows).write.parquet(f"{landing}/water_results.parquet")
    profiles(spark, [{"load_id": "0", "waters_id": "SITE1"}]).write.parquet(f"{landing}/water_profiles.parquet")
    reference = lambda name: spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    reference("geo_municipalities").limit(1).withColumn("municipality", F.lit("Town")).write.parquet(f"{landing}/geo_municipalities.parquet")
    reference("municipality_aliases").write.parquet(f"{landing}/municipality_aliases.parquet")
    early = T0 + timedelta(days=5)
    for until in (early, early):
        published_models.publish_models(wh, landing, until)
    assert published_models.revised_cells(wh).count() == 0
    published_models.publish_models(wh, landing)
    found = {(r.mart, r.week): (r.change, r.previous_n_samples, r.new_n_samples, r.previous_rate_pct, r.new_rate_pct) for r in published_models.revised_cells(wh).collect()}
    assert found == {("weekly_bloom_metrics", 23): ("revised", 1, 1, 50.0, 33.33), ("weekly_bloom_metrics", 24): ("added", None, 1, None, 0.0),
                     ("weekly_bloom_metrics", 25): ("added", None, 1, None, 0.0)}
