"""Public-health questions asked of single samples, sites and their history."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoreline.functions.exprs import is_number
from shoreline.operators.components import smallest_connected

EARTH_RADIUS_KM = 6371.0

# Limits of EU Directive 2006/7/EC in counts per 100 ml, for inland waters and for coastal
# and transitional ones: excellent and good by the 95th percentile, satisfactory by the 90th.
INLAND_LIMITS = {"ecoli": (500, 1000, 900), "enterococci": (200, 400, 330)}
COASTAL_LIMITS = {"ecoli": (250, 500, 500), "enterococci": (100, 200, 185)}
CLASSES = ["excellent", "good", "satisfactory", "poor"]  # best first
COASTAL_TYPES = ["sea", "delta"]
MIN_SAMPLES = 16


def any_true(*flags: str) -> Column:
    """Whether any of the flags is true; NULL is not."""
    return reduce(lambda a, b: a | b, [F.coalesce(flag, F.lit(False)) for flag in flags])


# ---------------------------------------------------------------- samples and what was valid then

def samples_with_profile(fact: DataFrame, profiles: DataFrame, salts: int = 16) -> DataFrame:
    """Each sample with the site profile that was valid when it was taken.

    ``profiles`` is a site dimension of all versions, with ``_valid_from`` and
    ``_valid_to``.  ``match`` tells what applied: ``valid`` versions; the
    ``first_known`` ones for samples older than all of the site's versions; or
    ``none``, in a gap, after the site was retired, or for a site without profile.

    A site's versions, at most a few for each load, travel as one list, copied
    ``salts`` times, so the samples of a site are dealt to as many tasks.
    """
    columns = ["name", "water_type_status_code", "quality_status_code", "municipality", "nuts2_name"]
    version = F.struct(F.col("_valid_from").alias("profile_valid_from"), "_valid_to", *columns)
    sites = profiles.groupBy("id").agg(F.collect_list(version).alias("versions"))
    sites = sites.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    samples = fact.select("id", "taken_at", "is_bloom", "is_bacteria_fail", (F.crc32(F.col("taken_at").cast("string")) % salts).alias("salt"))
    first = F.array_min("versions.profile_valid_from")
    valid = F.filter("versions", lambda v: (v["profile_valid_from"] <= F.col("taken_at")) & (v["_valid_to"].isNull() | (F.col("taken_at") < v["_valid_to"])))
    earliest = F.filter("versions", lambda v: (v["profile_valid_from"] == first) & (F.col("taken_at") < first))
    joined = samples.join(sites, ["id", "salt"], "left").withColumn("valid", valid).withColumn("earliest", earliest)
    match = F.when(F.size("valid") > 0, "valid").when(F.size("earliest") > 0, "first_known").otherwise("none")
    chosen = F.when(F.size("valid") > 0, F.col("valid")).otherwise(F.col("earliest"))
    return joined.select("id", "taken_at", "is_bloom", "is_bacteria_fail", match.alias("match"), F.explode_outer(chosen).alias("v")).select(
        "id", "taken_at", "is_bloom", "is_bacteria_fail", "match", "v.profile_valid_from", *[f"v.{c}" for c in columns])


def advice_after_adverse_samples(fact: DataFrame, records: DataFrame, lists: DataFrame) -> DataFrame:
    """For each adverse sampling, whether the next site list advised against bathing.

    ``records`` are those of the accepted site lists and ``lists`` holds a row
    for each of these, with ``load_date`` and ``_load_time``.  Samplings before
    the first list or after the last one have no next list and are left out.
    ``is_advised`` is NULL for a site that the list doesn't name.
    """
    adverse = fact.filter(any_true("is_bloom", "is_bacteria_fail")).groupBy("id", "taken_at").agg(
        F.bool_or(any_true("is_bloom")).alias("is_bloom"), F.bool_or(any_true("is_bacteria_fail")).alias("is_bacteria_fail"))
    times = lists.agg(F.collect_list("_load_time")).scalar()  # one instant per weekly load
    first, last = (lists.agg(f("_load_time")).scalar() for f in (F.min, F.max))
    next_list = F.array_min(F.filter("times", lambda t: t >= F.col("taken_at")))
    adverse = adverse.filter(F.col("taken_at").between(first, last)).withColumn("times", times).withColumn("list_at", next_list).drop("times")
    listed = records.join(lists.select("load_date", F.col("_load_time").alias("list_at")), "load_date").groupBy("id", "list_at").agg(
        F.bool_or("has_dissuasion").alias("is_advised"))
    return adverse.join(listed, ["id", "list_at"], "left").select(
        "id", "taken_at", "is_bloom", "is_bacteria_fail", "list_at", F.col("is_advised").isNotNull().alias("is_listed"), "is_advised")


# ---------------------------------------------------------------- runs of adverse samples

def adverse_episodes(fact: DataFrame) -> DataFrame:
    """Longest runs of adverse samplings per site, indicator and calendar year.

    Rows with the same sampling time are one sampling, adverse if any of them
    is.  ``cleared_at`` is the year's next sampling after the run.
    """
    indicators = F.array(
        F.struct(F.lit("algae").alias("indicator"), any_true("has_algae_data").alias("has_data"), any_true("is_bloom").alias("is_adverse")),
        F.struct(F.lit("bacteria").alias("indicator"), any_true("has_bacteria_data").alias("has_data"), any_true("is_bacteria_fail").alias("is_adverse")))
    samplings = fact.select("id", "sample_year", "taken_at", F.inline(indicators)).filter("has_data").groupBy(
        "id", "indicator", "sample_year", "taken_at").agg(F.bool_or("is_adverse").alias("is_adverse"))
    by_time = Window.partitionBy("id", "indicator", "sample_year").orderBy("taken_at")
    runs = samplings.withColumn("run", F.count_if(~F.col("is_adverse")).over(by_time)).withColumn("next_at", F.lead("taken_at").over(by_time))
    return runs.filter("is_adverse").groupBy("id", "indicator", "sample_year", "run").agg(
        F.min("taken_at").alias("started_at"), F.max("taken_at").alias("last_adverse_at"),
        F.max_by("next_at", "taken_at").alias("cleared_at"), F.count("*").alias("n_samplings")).drop("run")


# ---------------------------------------------------------------- nearest sites

def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the positions in two structs of latitude and longitude."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(f"{p}.{c}") for p in (a, b) for c in ("latitude", "longitude"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def site_positions(points: DataFrame) -> DataFrame:
    """Positions on the globe per site, as ``position`` (latitude, longitude)."""
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return points.filter(is_number(F.col("latitude")) & is_number(F.col("longitude")) & on_globe).select(
        "id", F.struct("latitude", "longitude").alias("position")).distinct()


def _around(cell: Column, reach: int) -> Column:
    """The cubes up to ``reach`` steps away from one, itself included, as a list."""
    steps = F.array(*map(F.lit, range(-reach, reach + 1)))

    def along(cells: Column, axis: str) -> Column:
        """The cells and those up to ``reach`` steps from them along one axis."""
        return F.flatten(F.transform(cells, lambda cell: F.transform(steps, lambda step: cell.withField(axis, cell[axis] + step))))

    return reduce(along, "xyz", F.array(cell)) if reach else F.array(cell)


def _cells(size_km: float, reach: int = 0) -> Column:
    """The cube that holds a position, and all cubes up to ``reach`` steps away from it.

    Cubes divide the space that holds the globe, so neither the date line nor the poles are an edge.
    """
    lat, lon = F.radians("position.latitude"), F.radians("position.longitude")
    axes = zip("xyz", (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    return F.explode(_around(F.struct(*[F.floor(x * EARTH_RADIUS_KM / size_km).alias(n) for n, x in axes]), reach))


def site_states(fact: DataFrame) -> DataFrame:
    """Each site's latest sampling: ``taken_at``, whether it was adverse, and whether it had any data."""
    latest = F.max(F.struct("taken_at", any_true("is_bloom", "is_bacteria_fail").alias("is_adverse"), any_true("has_algae_data", "has_bacteria_data").alias("has_data")))
    return fact.groupBy("id").agg(latest.alias("s")).select("id", "s.*")


def _search_width(places: DataFrame, clean: DataFrame, size_km: float, near: int = 200) -> float:
    """A width of cubes, at most ``size_km``, that shows each place ``near`` clean sites or fewer on average."""
    n_places = places.count()
    while size_km > 0.001:
        here = places.select(_cells(size_km, reach=1).alias("cell")).groupBy("cell").agg(F.count("*").alias("n_here"))
        there = clean.select(_cells(size_km).alias("cell")).groupBy("cell").agg(F.count("*").alias("n_there"))
        if (here.join(there, "cell").agg(F.sum(F.col("n_here") * F.col("n_there"))).first()[0] or 0) <= near * n_places:
            break
        size_km /= 2
    return size_km


def nearest_clean_sites(states: DataFrame, positions: DataFrame, k: int = 3, first_km: float = 25.0) -> DataFrame:
    """The ``k`` nearest clean sites of every adverse one, however far.

    Sites are looked up by cubes of space, from each place with adverse sites
    once.  All sites up to a cube's width away are in the cube of a place or next
    to it; once ``k`` are that near, they are certain.  The other places search on
    in cubes four times as wide, until the cubes hold the globe.  The first cubes
    are ``first_km`` wide, or less where sites are crowded.
    """
    located = states.join(positions, "id").filter("is_adverse or has_data").select("id", "taken_at", "is_adverse", "position").checkpoint()
    first = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy("distance_km", "clean_id"))
    # Of the clean sites at one position, only the first k can be among the nearest.
    clean = located.filter(~F.col("is_adverse")).select(F.col("id").alias("clean_id"), "position")
    clean = clean.withColumn("n", F.row_number().over(Window.partitionBy("position").orderBy("clean_id"))).filter(F.col("n") <= k)
    clean = clean.select("clean_id", F.col("position").alias("there"), "position", F.row_number().over(Window.partitionBy("clean_id").orderBy("position")).alias("nth")).checkpoint()
    adverse = located.filter("is_adverse").select("id", "taken_at", "position")
    left = adverse.select("position").distinct().checkpoint()
    found, size_km = [], _search_width(left, clean, first_km)
    while True:
        near = clean.select("clean_id", "nth", "there", _cells(size_km).alias("cell"))
        pairs = left.select(F.col("position").alias("here"), _cells(size_km, reach=1).alias("cell")).join(near, "cell").select(
            F.col("here").alias("position"), "nth", "clean_id", distance_km("here", "there").alias("distance_km"))
        # Sites differ among their first, second, ... positions, so each task can drop all but k of these before rows are shuffled.
        nearest = pairs.withColumn("rank", first("position", "nth")).filter(F.col("rank") <= k)
        nearest = nearest.groupBy("position", "clean_id").agg(F.min("distance_km").alias("distance_km"))
        nearest = nearest.withColumn("rank", first("position")).filter(F.col("rank") <= k).drop("rank")
        if size_km > 2 * EARTH_RADIUS_KM:
            found.append(nearest)
            break
        # The straight line is shorter than the way over ground, so these distances err on the safe side.
        nearest = nearest.withColumn("n_certain", F.count_if(F.col("distance_km") <= size_km).over(Window.partitionBy("position")))
        found.append(nearest.filter(F.col("n_certain") == k).drop("n_certain").checkpoint())
        left = left.join(found[-1].select("position").distinct(), "position", "left_anti").checkpoint()
        if left.isEmpty():
            break
        size_km *= 4
    offers = adverse.join(reduce(DataFrame.unionByName, found), "position").groupBy("id", "taken_at", "clean_id").agg(F.min("distance_km").alias("distance_km"))
    return offers.withColumn("nearest_rank", first("id")).filter(F.col("nearest_rank") <= k).select(
        "id", "taken_at", F.col("nearest_rank").cast("int").alias("nearest_rank"), "clean_id", "distance_km")


# ---------------------------------------------------------------- how blooms spread

def bloom_outbreaks(fact: DataFrame, positions: DataFrame, max_km: float = 20.0, max_hours: int = 168) -> DataFrame:
    """Blooms that are close in space and time, joined into outbreaks: when each one reached which site.

    Two bloom samplings are linked if they are at most ``max_hours`` apart and
    from the same site, or from sites at most ``max_km`` apart; an outbreak is all
    that links connect.  Its earliest time, and the lowest site id sampled then,
    name it.  A site without a position is linked with itself only.

    A site's samplings shrink to runs without a longer gap than ``max_hours``.
    Two runs have linked samplings exactly if the runs themselves are that near.
    Cubes of space are so small that all sites in one are linked, so runs there
    form chains in time.  Across cubes, runs are compared only to find out which
    chains are linked: the links grow with the area and the time that blooms
    cover, not with the pairs of sites in it.
    """
    gap = max_hours * 3_600_000_000
    micros = F.unix_micros("taken_at")
    samplings = fact.filter("is_bloom").select("id", "taken_at").distinct()
    spans = samplings.groupBy("id", F.floor(micros / gap).alias("step")).agg(
        F.min(micros).alias("first"), F.max(micros).alias("last"), F.count(F.lit(1)).alias("n"))

    def numbered(rows: DataFrame, *keys: str) -> DataFrame:
        """Numbers each key's runs of rows that follow on one another."""
        in_order = Window.partitionBy(*keys).orderBy("first", "id")
        reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        return rows.withColumn("starts", F.coalesce(F.col("first") - reached > gap, F.lit(True)).cast("int")).withColumn(
            "number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    runs = numbered(spans, "id").groupBy("id", "number").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    runs = runs.select("id", "last", "n", "first", F.struct("first", "id").alias("run")).checkpoint()

    # A cube's diagonal is a little shorter than the straight line between points max_km apart.
    size_km = 2 * EARTH_RADIUS_KM * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) / math.sqrt(3) * (1 - 1e-9)
    placed = numbered(runs.join(positions.select("id", "position", _cells(size_km).alias("cell")), "id"), "cell")
    members = placed.select("run", "last", "position", "cell", F.min("run").over(Window.partitionBy("cell", "number")).alias("chain")).checkpoint()

    cells = members.select("cell").distinct()
    beside = cells.select("cell", F.explode(_around(F.col("cell"), 2)).alias("other")).filter("cell < other").join(
        cells.withColumnRenamed("cell", "other"), "other", "left_semi")
    # Runs that are near in time share one of the months that they touch, with a gap's margin for one side.
    month = 4 * 168 * 3_600_000_000
    months = lambda margin: F.explode(F.sequence(F.floor((F.col("run.first") - margin) / month), F.floor((F.col("last") + margin) / month)))
    side = lambda name, cell, margin: members.select(F.col("cell").alias(cell), F.col("chain").alias(name), F.col("run.first").alias(f"first_{name}"),
                                                     F.col("last").alias(f"last_{name}"), F.col("position").alias(f"at_{name}"), months(margin).alias("month"))
    in_time = (F.col("first_a") - F.col("last_b") <= gap) & (F.col("first_b") - F.col("last_a") <= gap)
    across = (side("a", "cell", gap).join(beside, "cell").join(side("b", "other", 0), ["other", "month"])
              .filter(in_time & (distance_km("at_a", "at_b") <= max_km)).select("a", "b").distinct())

    # A site with positions in several cubes links the chains there.
    homes = members.select("run", "chain", F.min("chain").over(Window.partitionBy("run")).alias("home"))
    connected = smallest_connected(homes.select(F.col("chain").alias("a"), F.col("home").alias("b")).distinct().unionByName(across))
    outbreaks = homes.select("run", "home").distinct().join(connected.withColumnRenamed("node", "home"), "home", "left").select(
        "run", F.coalesce("smallest", "home").alias("smallest"))
    reached = runs.join(outbreaks, "run", "left").groupBy(F.coalesce("smallest", "run").alias("outbreak"), "id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_samplings"))
    return reached.join(reached.groupBy("outbreak").agg(F.count(F.lit(1)).alias("n_sites")), "outbreak").select(
        F.timestamp_micros("outbreak.first").alias("outbreak_started_at"), F.col("outbreak.id").alias("outbreak_site_id"), "id",
        F.timestamp_micros("first").alias("first_bloom_at"), F.timestamp_micros("last").alias("last_bloom_at"), "n_samplings", "n_sites")


# ---------------------------------------------------------------- bacterial quality

def assess_water_quality(fact: DataFrame, dim: DataFrame, years: int = 4) -> DataFrame:
    """Bacterial quality class per site and year, from the counts of ``years`` years.

    Counts are reduced to a number, a mean and a variance of their logarithms per
    site and year in one pass; those of several years are then combined.
    """
    indicators = list(INLAND_LIMITS)
    logs = {i: F.when(F.col(f"{i}_count").isNotNull(), F.log10(F.greatest(F.col(f"{i}_count"), F.lit(1)))) for i in indicators}
    moments = lambda log: F.struct(F.count(log).alias("n"), F.avg(log).alias("mean"), F.var_pop(log).alias("variance"))
    sites = dim.groupBy("id").agg(F.bool_or(F.coalesce(F.col("water_type_status_code").isin(COASTAL_TYPES), F.lit(False))).alias("is_coastal"))
    yearly = fact.groupBy("id", F.col("sample_year").alias("assessment_year")).agg(*[moments(log).alias(i) for i, log in logs.items()]).join(sites, "id")
    window = Window.partitionBy("id").orderBy("assessment_year").rangeBetween(1 - years, 0)

    total = lambda parts, value: F.aggregate(parts, F.lit(0.0), lambda sum_, p: sum_ + value(p))
    for i in indicators:
        parts = F.filter(F.collect_list(i).over(window), lambda p: p["n"] > 0)
        yearly = yearly.withColumn(f"{i}_parts", parts)
    for i in indicators:
        parts, n, mean = f"{i}_parts", F.col(f"n_{i}"), F.col(f"{i}_mean")
        yearly = yearly.withColumn(f"n_{i}", total(parts, lambda p: p["n"]).cast("long"))
        yearly = yearly.withColumn(f"{i}_mean", F.try_divide(total(parts, lambda p: p["n"] * p["mean"]), n))
        squares = total(parts, lambda p: p["n"] * (p["variance"] + F.pow(p["mean"] - mean, 2)))
        yearly = yearly.withColumn(f"{i}_deviation", F.when(n > 1, F.sqrt(F.try_divide(squares, n - 1))))
        for name, factor in (("p95", 1.65), ("p90", 1.282)):
            yearly = yearly.withColumn(f"{i}_{name}", F.pow(F.lit(10.0), mean + factor * F.col(f"{i}_deviation")))

    def rank(i: str) -> Column:
        """Position of the indicator's class in CLASSES."""
        limits = [F.when(F.col("is_coastal"), coastal).otherwise(inland) for inland, coastal in zip(INLAND_LIMITS[i], COASTAL_LIMITS[i])]
        p95, p90 = F.col(f"{i}_p95"), F.col(f"{i}_p90")
        return F.when(p95 <= limits[0], 0).when(p95 <= limits[1], 1).when(p90 <= limits[2], 2).otherwise(3)

    few = reduce(lambda a, b: a | b, [F.col(f"n_{i}") < MIN_SAMPLES for i in indicators])
    worse = F.element_at(F.array(*map(F.lit, CLASSES)), F.greatest(*map(rank, indicators)) + 1)
    return yearly.select("id", "assessment_year", *[f"n_{i}" for i in indicators], *[f"{i}_{p}" for i in indicators for p in ("p95", "p90")],
                         F.when(few, "insufficient_data").otherwise(worse).alias("quality_status_code"))


# ---------------------------------------------------------------- unusual weeks

def _log_factorial(n: Column) -> Column:
    """ln(n!), from a table for small numbers and Stirling's series above it."""
    small = F.array(*[F.lit(math.lgamma(i + 1)) for i in range(20)])
    x = F.greatest(n, F.lit(20)).cast("double")
    series = x * F.ln(x) - x + F.ln(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return F.when(n < 20, F.get(small, n.cast("int"))).otherwise(series)


def chance_of_as_many(events: Column, samples: Column, all_events: Column, all_samples: Column) -> Column:
    """Chance that ``events`` or more of ``all_events`` fall in ``samples`` of ``all_samples``, one in each at most."""
    choose = lambda n, k: _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    least = F.greatest(events, samples + all_events - all_samples)
    term = lambda k: F.exp(choose(all_events, k) + choose(all_samples - all_events, samples - k) - choose(all_samples, samples))
    tail = F.aggregate(F.sequence(least, F.least(samples, all_events)), F.lit(0.0), lambda sum_, k: sum_ + term(k))
    return F.when(events <= samples + all_events - all_samples, 1.0).when(events <= 0, 1.0).otherwise(F.least(tail, F.lit(1.0)))


def unusual_weeks(site_weeks: DataFrame, year: int, limit: float = 0.01) -> DataFrame:
    """Weeks of ``year`` in which a region and water type had more events than earlier years let expect.

    ``site_weeks`` are site-week statistics with their region and water type.
    ``probability`` is the chance of as many events or more, had all years'
    events been spread over all years' samples at random.
    """
    group = ["indicator", "nuts2_name", "water_type_status_code", "sample_week"]
    both = F.array(F.struct(F.lit("algae").alias("indicator"), F.col("n_algae").alias("n"), F.col("n_blooms").alias("events")),
                   F.struct(F.lit("bacteria").alias("indicator"), F.col("n_bacteria").alias("n"), F.col("n_fails").alias("events")))
    this = F.col("sample_year") == year
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast("bigint")
    cells = site_weeks.filter(F.col("sample_year") <= year).select("nuts2_name", "water_type_status_code", "sample_week", "sample_year", F.inline(both)).groupBy(*group).agg(
        total("n", this).alias("n_samples"), total("events", this).alias("n_events"), total("n", ~this).alias("earlier_samples"), total("events", ~this).alias("earlier_events"))
    events, samples = F.col("n_events"), F.col("n_samples")
    probability = chance_of_as_many(events, samples, events + F.col("earlier_events"), samples + F.col("earlier_samples"))
    return cells.filter("n_samples > 0").withColumn("probability", probability).withColumn("is_unusual", F.col("probability") < limit)


# ---------------------------------------------------------------- missing municipalities

def repaired_geography(dim: DataFrame, listed: DataFrame, max_km: float = 50.0) -> DataFrame:
    """A municipality for each row of ``dim`` that lacks one.

    ``listed`` has the municipality of sites on the site list, as resolved
    there.  Otherwise the nearest row with a municipality counts, if it is at most
    ``max_km`` away.  Of equal offers the first in code point order is taken.
    """
    missing = dim.filter(F.col("municipality").isNull()).select("id", "municipality_raw", "latitude", "longitude").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    position = lambda rows: site_positions(rows.withColumn("id", F.col("row")))
    known = dim.filter(F.col("municipality").isNotNull()).select("latitude", "longitude", F.col("municipality").alias("row"))
    there = position(known).select(F.col("id").alias("near_municipality"), F.col("position").alias("there"), _cells(max_km).alias("cell"))
    here = position(missing).select(F.col("id").alias("row"), F.col("position").alias("here"), _cells(max_km, reach=1).alias("cell"))
    near = here.join(there, "cell").withColumn("distance_km", distance_km("here", "there")).filter(F.col("distance_km") <= max_km).groupBy("row").agg(
        F.min(F.struct("distance_km", "near_municipality")).alias("near"))
    names = listed.filter(F.col("municipality").isNotNull()).groupBy("id").agg(F.min("municipality").alias("listed_municipality"))
    found = missing.join(names, "id", "left").join(near, "row", "left")
    by_list, by_position = F.col("listed_municipality").isNotNull(), F.col("near").isNotNull()
    return found.select("id", "municipality_raw", F.when(by_list, "site_list").when(by_position, "position").otherwise("none").alias("method"),
                        F.coalesce("listed_municipality", "near.near_municipality").alias("municipality"),
                        F.when(~by_list, F.col("near.distance_km")).alias("distance_km"))
