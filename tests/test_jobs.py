"""Scheduled runs write every layer, report true counts and rerun cleanly."""

import os
from datetime import datetime, timezone

import pytest

from builders import results
from shoreline import queries as q
from shoreline.operators.quality import ConstraintViolation
from shoreline.plans import jobs
from support import data_dir

RUN = datetime(2026, 9, 20, 5, 0, tzinfo=timezone.utc)


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_weekly_then_daily_then_rerun(spark, tmp_path):
    landing, wh = data_dir("sf0.001"), str(tmp_path / "wh")
    weekly = counts(jobs.run_weekly_refresh(spark, landing, wh, RUN))
    assert weekly == {
        "waters": q.ingest_site_list(spark, landing).count(),
        "profiles": q.ingest_profiles(spark, landing).count(),
        "profiles__last_four_classifications": q.unnest_profile_classifications(spark, landing).count(),
        "dim_bathing_waters": q.dim_bathing_waters(spark, landing).count(),
        "effective_season_bounds": q.effective_season_bounds(spark, landing).count(),
    }
    daily = counts(jobs.run_daily_refresh(spark, landing, wh, RUN))
    expected = {
        "results": q.ingest_results(spark, landing).count(),
        "fact_water_samples": q.fact_water_samples(spark, landing).count(),
        "effective_season_bounds": weekly["effective_season_bounds"],
        "weekly_bloom_metrics": q.weekly_bloom_metrics(spark, landing).count(),
        "weekly_bacteria_metrics": q.weekly_bacteria_metrics(spark, landing).count(),
    }
    assert daily == expected
    assert counts(jobs.run_daily_refresh(spark, landing, wh, RUN)) == expected
    w = jobs.Warehouse(spark, wh)
    assert w.read(jobs.RAW_RESULTS).count() == expected["results"]
    log = w.read(jobs.META_WRITES)
    assert log.filter("job = 'daily_refresh'").count() == 10
    mart = w.read(jobs.MART_BLOOM).collect()
    assert [(r.region, r.water_type, r.week) for r in mart] == sorted((r.region, r.water_type, r.week) for r in mart)
    assert w.read(jobs.META_CHECKS).count() == 1


def test_ingest_all_feeds_and_model_writes(spark, tmp_path):
    landing = data_dir("sf0.001")
    report = counts(jobs.run_ingest_all_feeds(spark, landing, str(tmp_path / "a"), RUN))
    assert report["results"] == q.ingest_results(spark, landing).count()
    assert report["forecasts"] == q.ingest_forecasts(spark, landing).count()
    assert set(report) == {"waters", "profiles", "profiles__last_four_classifications", "results", "forecasts"}
    models = {r.table_name: r for r in jobs.run_model_writes(spark, landing, str(tmp_path / "b"), RUN).collect()}
    dim = q.dim_bathing_waters(spark, landing)
    assert models["dim_bathing_waters"].row_count == dim.count()
    assert models["dim_bathing_waters"].column_names == ",".join(dim.columns)
    assert models["weekly_bloom_metrics"].column_count == 9


def test_a_failing_feed_does_not_block_the_others(spark, tmp_path):
    landing = data_dir("sf0.001")
    broken = str(tmp_path / "landing")
    import os
    os.makedirs(broken)
    for name in ("water_results", "water_profiles", "geo_municipalities", "municipality_aliases"):
        os.symlink(os.path.join(landing, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    report = counts(jobs.run_ingest_all_feeds(spark, broken, str(tmp_path / "wh"), RUN))
    assert report["waters"] is None and report["forecasts"] is None
    assert report["results"] == q.ingest_results(spark, landing).count()


def _append(spark, wh, landing, run):
    return jobs.append_results(jobs.Warehouse(spark, wh), landing, run)


def _land(rows, folder):
    rows.write.mode("append").parquet(f"{folder}/water_results.parquet")
    return str(folder)


def _stored(spark, wh):
    return sorted((r.load_id, r.taken_at.day) for r in jobs.Warehouse(spark, wh).stored_results().collect())


def test_a_late_landed_load_and_reruns_store_each_load_once(spark, tmp_path):
    wh = str(tmp_path / "wh")
    sample = lambda load, day: {"load_id": load, "taken_at": f"2024-06-{day:02d}T08:00:00Z"}
    landing = _land(results(spark, [sample("1", 1), sample("3", 3), {"load_id": "3", "taken_at": "soon"}]), tmp_path / "in")
    first, _ = _append(spark, wh, landing, "a")
    assert first.extra == {"landed": 3, "rejected": 1, "dropped": 0}
    _land(results(spark, [sample("2", 9), sample("2", 2)]), landing)  # fetched before load 3, landed after it
    second, total = _append(spark, wh, landing, "b")
    assert (second.extra["landed"], second.extra["dropped"], total) == (2, 1, 3)
    assert _append(spark, wh, landing, "c")[1] == 3
    assert _stored(spark, wh) == [("1", 1), ("2", 9), ("3", 3)]
    rejected = spark.read.parquet(f"{wh}/{jobs.QUARANTINE_RESULTS}")
    assert [(r.taken_at, r.reason) for r in rejected.collect()] == [("soon", "taken_at is no instant")]


def test_a_load_that_lands_in_parts_is_read_to_its_end(spark, tmp_path):
    wh = str(tmp_path / "wh")
    sample = lambda load, day: {"load_id": load, "taken_at": f"2024-06-{day:02d}T08:00:00Z"}
    landing = _land(results(spark, [sample("1", 2), sample("2", 5), {"load_id": "2", "taken_at": "soon"}]), tmp_path / "in")
    _append(spark, wh, landing, "a")
    _land(results(spark, [sample("2", 1), sample("2", 4), sample("2", 5), {"load_id": "2", "taken_at": "later"}, sample("3", 6)]), landing)
    second, total = _append(spark, wh, landing, "b")
    assert (second.extra, total) == ({"landed": 5, "rejected": 1, "dropped": 1}, 5)
    _land(results(spark, [sample("2", 6), sample("2", 7)]), landing)  # load 3 has stored the first of them
    third, total = _append(spark, wh, landing, "c")
    assert (third.extra, total) == ({"landed": 2, "rejected": 0, "dropped": 1}, 6)
    assert _append(spark, wh, landing, "d")[1] == 6
    assert _stored(spark, wh) == [("1", 2), ("2", 4), ("2", 5), ("2", 5), ("2", 7), ("3", 6)]
    rejected = spark.read.parquet(f"{wh}/{jobs.QUARANTINE_RESULTS}")
    assert sorted(r.taken_at for r in rejected.collect()) == ["later", "soon"]


def test_an_append_that_died_before_or_after_its_commit(spark, tmp_path, monkeypatch):
    wh = str(tmp_path / "wh")
    landing = _land(results(spark, [{"load_id": "1", "taken_at": "2024-06-01T08:00:00Z"}]), tmp_path / "in")
    os.makedirs(f"{wh}/{jobs.RAW_RESULTS}/_run=killed")
    with monkeypatch.context() as m:
        m.setattr(jobs, "META_RESULTS_APPLIED", "meta/\0")  # no such name: the record can't be written
        with pytest.raises(Exception):
            _append(spark, wh, landing, "a")
    assert _stored(spark, wh) == [("1", 1)]
    assert _append(spark, wh, landing, "b")[1] == 1
    assert _stored(spark, wh) == [("1", 1)]


def test_reference_tables_are_written_only_if_their_rules_hold(spark, tmp_path):
    landing = tmp_path / "in"
    alias = lambda *names: spark.createDataFrame([(n, "Town") for n in names], "source_name string, canonical_name string")
    alias("a", "b").write.parquet(f"{landing}/municipality_aliases.parquet")
    wh = jobs.Warehouse(spark, str(tmp_path / "wh"))
    assert jobs.write_aliases(wh, str(landing)).count() == 2
    alias("c", "c").write.mode("overwrite").parquet(f"{landing}/municipality_aliases.parquet")
    with pytest.raises(ConstraintViolation):
        jobs.write_aliases(wh, str(landing))
    assert sorted(r.source_name for r in wh.read(jobs.ALIASES).collect()) == ["a", "b"]
    report = spark.read.option("recursiveFileLookup", True).parquet(wh.path(jobs.QUARANTINE_RULES)).collect()
    assert [(r.column_name, r.rule, r.value, r.n_rows) for r in report] == [("source_name", "unique", "c", 2)]
