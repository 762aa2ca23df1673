"""What changed from one profile snapshot to the next, per site and field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

CHANGE_COLUMNS = ["load_id", "changed_at", "waters_id", "change", "field", "old_value", "new_value"]


def field_texts() -> dict[str, Column]:
    """Every profile field as text; NULL where it or the struct around it is NULL."""
    water = F.col("bathing_water")
    position = water["sampling_point_position"]
    part = lambda value: F.coalesce(value.cast("string"), F.lit("null"))
    classes = F.transform("last_four_classifications", lambda c: F.concat(part(c["year"]), F.lit(":"), part(c["quality_class_id"])))
    fields = {
        "bathing_water__id": water["id"],
        "bathing_water__name": water["name"],
        "bathing_water__water_type_id": water["water_type_id"],
        "bathing_water__eu_type": water["eu_type"],
        "bathing_water__municipality__name": water["municipality"]["name"],
        "bathing_water__sampling_point_position__longitude": position["longitude"],
        "bathing_water__sampling_point_position__latitude": position["latitude"],
        "algae": F.col("algae"),
        "cyano": F.col("cyano"),
        "last_four_classifications": F.when(F.col("last_four_classifications").isNotNull(), F.array_join(classes, ",")),
    }
    return {name: value.cast("string") for name, value in fields.items()}


def profile_changes(snapshots: DataFrame, loads: DataFrame, before: DataFrame | None) -> DataFrame:
    """Sites whose contents differ between consecutive loads.

    ``loads`` numbers the loads of ``snapshots`` from 1; ``before`` holds the
    contents that the load ahead of them left open (None: nothing).  Contents are
    compared as sets, so copies and order don't matter.  A site is ``added``,
    ``removed``, ``changed`` (one content before and after: a row per differing
    field) or has ``several`` contents.

    Each site and load is reduced to a number of contents and a sum of their
    hashes, so no group of contents is ever gathered.
    """
    fields = field_texts()
    rows = snapshots.join(loads.select("load_id", "_seq"), "load_id").select("waters_id", "_seq", *[c.alias(n) for n, c in fields.items()])
    if before is not None:
        rows = rows.unionByName(before.select("waters_id", F.lit(0).alias("_seq"), *[c.alias(n) for n, c in fields.items()]))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    state = rows.distinct().groupBy("waters_id", "_seq").agg(F.struct(
        F.count("*").alias("n"), F.sum(F.xxhash64(text).cast("decimal(38,0)")).alias("sum"),
        F.sum(F.xxhash64(F.reverse(text)).cast("decimal(38,0)")).alias("other_sum"), F.any_value(F.struct(*fields)).alias("fields")).alias("now"))
    earlier = state.select("waters_id", (F.col("_seq") + 1).alias("_seq"), F.col("now").alias("was"))
    both = earlier.join(state, ["waters_id", "_seq"], "full").filter("_seq > 0")
    was, now = F.col("was"), F.col("now")
    same = (was["n"] == now["n"]) & (was["sum"] == now["sum"]) & (was["other_sum"] == now["other_sum"])
    change = (F.when(was.isNull(), "added").when(now.isNull(), "removed").when((was["n"] == 1) & (now["n"] == 1), "changed").otherwise("several"))
    one = lambda name, old, new: F.struct(F.lit(name).cast("string").alias("field"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))
    differing = F.filter(F.array(*[one(n, was["fields"][n], now["fields"][n]) for n in fields]), lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    none = F.array(one(None, F.lit(None), F.lit(None)))
    listed = both.filter(~F.coalesce(same, F.lit(False))).withColumn("change", change).select(
        "waters_id", "_seq", "change", F.explode(F.when(F.col("change") == "changed", differing).otherwise(none)).alias("f"))
    return listed.join(loads.select("_seq", "load_id", F.col("_load_time").alias("changed_at")), "_seq").select(
        "load_id", "changed_at", "waters_id", "change", "f.*")
