"""The chance of an algal bloom at a site and week, learned from earlier years.

The chance is the bloom rate of the water type in that week, times a factor for
the site: how many blooms it had, against how many its weeks let expect.  Sites
with a short history are drawn towards a factor of one.  How strongly is chosen
by predicting the last learned year from those before it, with no site factors
at all as one of the choices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoreline.operators import editions
from shoreline.plans.seasons import WATER_TYPE

STRENGTHS = [1e12, 300.0, 100.0, 30.0]  # expected blooms at which a site's own history counts half
CELL = ["id", WATER_TYPE, "sample_year", "sample_week"]


def site_weeks(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Samples with algae data and blooms per site, year and week; a site with two dimension rows counts twice."""
    counts = fact.filter("has_algae_data").groupBy("id", "sample_year", "sample_week").agg(
        F.count("*").alias("n"), F.count_if(F.col("is_bloom")).alias("n_blooms"))
    return counts.join(dim.select("id", WATER_TYPE), "id").select(*CELL, "n", "n_blooms")


def learn(cells: DataFrame) -> dict[str, DataFrame]:
    """Rates per water type and week (a row without week holds the overall one), and each site's observed and expected blooms."""
    rate = (F.sum("n_blooms") / F.sum("n")).alias("rate")
    rates = cells.groupBy(WATER_TYPE, "sample_week").agg(rate).unionByName(
        cells.agg(rate).select(F.lit(None).cast("string").alias(WATER_TYPE), F.lit(None).cast("int").alias("sample_week"), "rate"))
    sites = _with_rate(cells, rates).groupBy("id").agg(F.sum("n_blooms").alias("observed"), F.sum(F.col("n") * F.col("rate")).alias("expected"))
    return {"rates": rates, "sites": sites}


def _with_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` with the rate of their water type and week, or else the overall one.

    There is a rate for each known water type and week at most, so they are broadcast.
    """
    known = rates.filter("sample_week is not null").select(F.col(WATER_TYPE).alias("r_type"), F.col("sample_week").alias("r_week"), "rate")
    overall = rates.filter("sample_week is null").select("rate").scalar()
    joined = rows.join(F.broadcast(known), F.col(WATER_TYPE).eqNullSafe(F.col("r_type")) & (F.col("sample_week") == F.col("r_week")), "left")
    return joined.withColumn("rate", F.coalesce("rate", overall)).drop("r_type", "r_week")


def predict(rows: DataFrame, model: dict[str, DataFrame], strength: float | Column) -> DataFrame:
    """``rows`` with ``bloom_probability``, from their ``id``, water type and week."""
    strength = strength if isinstance(strength, Column) else F.lit(strength)
    joined = _with_rate(rows, model["rates"]).join(model["sites"], "id", "left")
    factor = (F.coalesce("observed", F.lit(0)) + strength) / (F.coalesce("expected", F.lit(0)) + strength)
    return joined.withColumn("bloom_probability", F.least(F.col("rate") * factor, F.lit(1.0))).drop("rate", "observed", "expected")


def squared_error(cells: DataFrame, model: dict[str, DataFrame], strength: float) -> float:
    """Mean squared difference between prediction and outcome, over samples."""
    p = F.col("bloom_probability")
    total = F.sum(F.col("n") * p * p - 2 * F.col("n_blooms") * p + F.col("n_blooms"))
    return predict(cells, model, strength).agg(total / F.sum("n")).first()[0]


def train(cells: DataFrame, year: int, path: str) -> bool:
    """Learn from the years before ``year`` and publish the model under ``path``, with its error in ``year`` and that of
    weekly rates alone; False without an earlier year."""
    years = [r[0] for r in cells.filter(F.col("sample_year") < year).select("sample_year").distinct().orderBy("sample_year").collect()]
    if not years:
        return False
    strength = STRENGTHS[0]
    if len(years) > 1:
        last = F.col("sample_year") == years[-1]
        earlier = {name: table.checkpoint() for name, table in learn(cells.filter(F.col("sample_year") < years[-1])).items()}
        strength = min(STRENGTHS, key=lambda s: squared_error(cells.filter(last), earlier, s))
    model = {name: table.checkpoint() for name, table in learn(cells.filter(F.col("sample_year") < year)).items()}
    now = cells.filter(F.col("sample_year") == year)
    report = [(year, strength, squared_error(now, model, strength), squared_error(now, model, STRENGTHS[0]))]
    report = cells.sparkSession.createDataFrame(report, "year int, strength double, squared_error double, baseline_squared_error double")
    editions.publish(path, {**model, "report": report})
    return True


def predict_with_saved(rows: DataFrame, path: str) -> DataFrame:
    """Predictions of the latest model under ``path``."""
    read = lambda name: editions.read_latest(rows.sparkSession, path, name)
    return predict(rows, {name: read(name) for name in ("rates", "sites")}, read("report").select("strength").scalar())
