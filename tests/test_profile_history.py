"""Merging profile snapshots load by load."""

import pytest

from builders import profiles
from shoreline import queries as q
from shoreline.plans import jobs, loads
from support import data_dir, normalised


def land(table, folder):
    table.write.mode("append").parquet(f"{folder}/water_profiles.parquet")


def rows(table):
    return normalised(table.collect())


def site(load, name="Beach", waters_id="A", **fields):
    return {"load_id": str(load), "waters_id": waters_id, "bathing_water": {"name": name, **fields}}


LOADS = [
    [site(1), site(1), site(1, waters_id="B"), site(1, waters_id="C")],
    [site(2, "Cove", water_type_id=None), site(2, waters_id="B"), site(2, "Other", waters_id="B")],
    [site(3), {**site(3, waters_id="B"), "last_four_classifications": [(1, 2025), (7, None)], "algae": True}],
    [site(4), {**site(4, waters_id="B"), "last_four_classifications": []}],
]


def test_a_struct_of_nulls_is_no_change(spark, tmp_path):
    table = profiles(spark, [site(1), site(2)])
    nothing = table.select("load_id", "fetched_at", "waters_id").collect()
    spark.createDataFrame([(*nothing[0], None, None, None, None), (*nothing[1], (None,) * 4 + ((None,), (None, None)), None, None, None)],
                          table.schema).write.parquet(f"{tmp_path}/water_profiles.parquet")
    assert [r.change for r in q.merge_profile_snapshots(spark, str(tmp_path)).collect()] == ["added"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_history_equals_the_versioned_load(spark, tmp_path, scale):
    wh = jobs.Warehouse(spark, str(tmp_path))
    history = loads.flat_profile_versions(jobs.merge_profiles(wh, data_dir(scale)))
    assert rows(history) == rows(q.ingest_profiles(spark, data_dir(scale)))
