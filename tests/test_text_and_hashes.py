"""Parsers and content hashes on texts and contents made up to be awkward."""

import pytest
from pyspark.sql import functions as F

from builders import profiles
from shoreline.functions.exprs import parse_decimal, parse_instant
from shoreline.operators.hashing import nested_content_hash
from shoreline.plans import loads
from shoreline.sources.feeds import is_valid_json, json_field_paths


@pytest.mark.parametrize("end", ["\n", "\r\n", "\u0085", "\u2028", " "])
def test_text_after_a_number_or_instant_makes_it_unparsable(spark, end):
    row = spark.createDataFrame([("18.5", "2024-06-01T08:00:00Z")], "n string, t string")
    both = lambda tail: row.select(parse_decimal(F.concat("n", F.lit(tail))), parse_instant(F.concat("t", F.lit(tail)))).first()
    assert both("")[0] == 18.5 and both("")[1] is not None
    assert tuple(both(end)) == (None, None)


def test_valid_json_is_exactly_one_value(spark):
    bodies = {'{"a": 1, "a": 2}': True, "[1, 2]": True, "null": True, '{"a": 1} x': False, '{"a": ': False, "": False,
              "1],[2": False, "1]],[[2": False, '1},{"v":2': False, "1, 2": False, None: False}
    table = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.ok for r in table.select("body", is_valid_json(F.col("body")).alias("ok")).collect()} == bodies


def test_field_paths_at_any_depth(spark):
    table = spark.createDataFrame([('{"a":{"b":{"c":{"d":{"e":{"f":{"g":null}}}}}}}',)], "j string")
    assert max(r.field_path for r in json_field_paths(table, "j", []).collect()) == "a.b.c.d.e.f.g"


def test_nulls_inside_structs_and_lists_tell_profiles_apart(spark):
    place = lambda load, **at: {"load_id": load, "waters_id": "A", "bathing_water": {"longitude": None, "latitude": None, **at}}
    moved = profiles(spark, [place("1", longitude="5"), place("2", latitude="5")])
    assert loads.profile_versions_nested(moved).count() == 2
    classes = lambda load, *c: {"load_id": load, "waters_id": "A", "last_four_classifications": list(c)}
    listed = profiles(spark, [classes("1", (3, None)), classes("2", (None, 3)), classes("3"), classes("4", None)])
    assert listed.select(nested_content_hash("last_four_classifications")).distinct().count() == 4
