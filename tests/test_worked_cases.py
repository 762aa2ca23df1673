"""Worked cases of the models' rules, on rows built by the tests."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import builders
from shoreline.functions import exprs
from shoreline.operators.quality import check_constraints, coverage_check, require_no_violations, ConstraintViolation
from shoreline.plans import feeds, loads, marts, seasons, serving, star
from shoreline.operators import versioning


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def _fact_from_codes(spark, pairs):
    rows = [{"load_id": "1", "taken_at": "2024-06-10T10:00:00Z", "escherichia_coli_assess_id": e,
             "intestinal_enterococci_assess_id": i, "comment": str(k)} for k, (e, i) in enumerate(pairs)]
    stored = loads.ingest_results(builders.results(spark, rows))
    return star.fact_water_samples(stored)


def test_combined_bacteria_flags_truth_table(spark):
    # assessment ids: 1 pass, 2 warning, 3 fail, 0 no data, 7 unknown, None missing
    cases = {
        (3, 1): (True, True, False), (3, None): (True, True, False), (3, 0): (True, True, False),
        (2, 1): (True, False, True), (2, 0): (True, False, True), (2, None): (True, None, True),
        (1, 1): (True, False, False), (1, 0): (True, False, False), (1, None): (True, None, None),
        (0, 0): (False, False, False), (None, 0): (None, None, None), (None, None): (None, None, None),
        (7, 2): (True, None, True),
    }
    pairs = list(cases) + [(b, a) for a, b in cases]
    rows = _fact_from_codes(spark, pairs).orderBy(F.col("_row_id")).collect()
    got = {(r.ecoli_assess_id, r.enterococci_assess_id):
           (r.has_bacteria_data, r.is_bacteria_fail, r.is_bacteria_warning) for r in rows}
    for (a, b), expected in cases.items():
        assert got[(a, b)] == expected, (a, b)
        assert got[(b, a)] == expected, (b, a)
    unknown = [r for r in rows if r.ecoli_assess_id == 7][0]
    assert unknown.ecoli_status_code is None and unknown.ecoli_assess_id == 7


def test_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(utc(2021, 1, 1, 12),), (utc(2024, 6, 30, 22, 30),)], "ts timestamp")
    parts = exprs.calendar_parts(F.col("ts"))
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).orderBy("sample_date").collect()
    assert (rows[0].sample_year, rows[0].sample_week, rows[0].sample_month) == (2021, 53, 1)
    assert rows[1].sample_week == 26 and rows[1].sample_date == date(2024, 6, 30)


@pytest.mark.parametrize("text,expected", [
    ("2024-06-01T10:00:00Z", utc(2024, 6, 1, 10)),
    ("2024-06-01T10:00:00.000Z", utc(2024, 6, 1, 10)),
    ("2024-06-01T12:00:00+02:00", utc(2024, 6, 1, 10)),
    ("2024-06-01 / 10:00:00", None),
    ("2024-06-01T10:00:00", None),
    ("2024-02-30T10:00:00Z", None),
    (None, None),
])
def test_parse_instant(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(exprs.parse_instant(F.col("t")).alias("v")).first().v
    if expected is None:
        assert got is None
    else:
        assert got.replace(tzinfo=timezone.utc) == expected


@pytest.mark.parametrize("text,expected", [
    ("18.5", 18.5), ("-3", -3.0), (".5", 0.5), ("18,5", None), ("n/a", None), ("", None),
    ("18d", None), ("1e3", None), (None, None),
])
def test_parse_decimal(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(exprs.parse_decimal(F.col("t")).alias("v")).first().v
    assert got == expected


def test_nan_only_where_allowed(spark):
    row = spark.createDataFrame([("NaN",)], "t string").select(
        exprs.parse_decimal(F.col("t")).alias("a"), exprs.parse_decimal(F.col("t"), True).alias("b")).first()
    assert row.a is None and row.b != row.b


def test_trim_name_spaces_but_not_tabs(spark):
    df = spark.createDataFrame([("  Malung　 ",), ("\tMalung",)], "t string")
    got = [r.v for r in df.select(exprs.trim_name(F.col("t")).alias("v")).collect()]
    assert got == ["Malung", "\tMalung"]


def test_rates_round_half_away_in_doubles(spark):
    df = spark.createDataFrame([(1, 32), (23, 4000), (1, 3), (0, 0), (5, 5)], "n long, d long")
    got = [r.v for r in df.select(exprs.rate_pct(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    # 100/32 = 3.125 exactly rounds up; 100*23/4000*100 is 57.49999999999999 in doubles
    assert got == [3.13, 0.57, 33.33, None, 100.0]


def test_confidence_tiers(spark):
    df = spark.createDataFrame([(19,), (20,), (49,), (50,)], "n long")
    assert [r.c for r in df.select(exprs.confidence_tier(F.col("n")).alias("c")).collect()] == \
        ["low", "medium", "medium", "high"]


def test_capitalize_only_first_character(spark):
    df = spark.createDataFrame([("lake",), ("SEA river",), ("",)], "t string")
    assert [r.v for r in df.select(exprs.capitalize_label(F.col("t")).alias("v")).collect()] == \
        ["Lake", "Sea river", ""]


def _site_weeks(spark, rows):
    schema = ("id string, nuts2_name string, water_type_status_code string, sample_year int, "
              "sample_week int, n_rows long, n_observed long, n_algae long, n_blooms long, "
              "n_bacteria long, n_fails long, n_warnings long")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("weeks,event_week,region,start,end", [
    ([20, 25, 26, 27, 28, 30], None, "R", 22, 30),
    ([21, 26, 27, 28, 29, 30], None, "R", 24, 31),
    ([20, 25, 26, 27, 28, 30], 30, "R", 22, 31),
    ([20, 25, 26, 27, 28, 30], 30, None, 22, 30),
    ([53], None, "R", 53, 54),
])
def test_season_bounds_cases(spark, weeks, event_week, region, start, end):
    rows = [("s", region, "lake", 2024, w, 1, 1, 1, 1 if w == event_week else 0, 0, 0, 0) for w in weeks]
    b = seasons.effective_season_bounds(_site_weeks(spark, rows)).first()
    assert (b.effective_start_week, b.effective_end_week, b.n_samples) == (start, end, len(weeks))


def test_warnings_do_not_extend_the_season(spark):
    rows = [("s", "R", "lake", 2024, w, 1, 1, 0, 0, 1, 0, 1 if w == 30 else 0)
            for w in [20, 25, 26, 27, 28, 30]]
    assert seasons.effective_season_bounds(_site_weeks(spark, rows)).first().effective_end_week == 30


def test_rolling_rate_across_a_gap(spark):
    cells = [(24, 10, 1), (25, 20, 0), (28, 10, 3), (29, 5, 5)]
    rows = [("s", "R", "lake", 2024, w, n, n, 0, 0, n, f, 0) for w, n, f in cells]
    site_weeks = _site_weeks(spark, rows)
    bounds = spark.createDataFrame([("R", "lake", 1, 54, 45)], "nuts2_name string, "
                                   "water_type_status_code string, effective_start_week int, "
                                   "effective_end_week int, n_samples long")
    mart = marts.weekly_bacteria_metrics(site_weeks, bounds).collect()
    assert [r.fail_rate_pct for r in mart] == [3.33, 10.0, 22.86, 53.33]
    assert [r.fail_rate_week_pct for r in mart] == [10.0, 0.0, 30.0, 100.0]


def test_years_pool_into_one_week_cell(spark):
    rows = [("s", "R", "lake", y, 27, 1, 1, 1, 0, 1, 0, 0) for y in (2022, 2023, 2024)]
    site_weeks = _site_weeks(spark, rows)
    bounds = seasons.effective_season_bounds(site_weeks)
    mart = marts.weekly_bloom_metrics(site_weeks, bounds).collect()
    assert len(mart) == 1 and mart[0].n_samples == 3 and mart[0].n_locations == 1


def _dim(spark, profile_rows, geo_rows, alias_rows):
    versions = loads.profile_versions_nested(builders.profiles(spark, profile_rows))
    geo = spark.createDataFrame(geo_rows, "municipality string, county string, county_name string, "
                                "land string, nuts1_name string, nuts2_name string")
    aliases = spark.createDataFrame(alias_rows, "source_name string, canonical_name string")
    return star.dim_bathing_waters(versioning.open_versions(versions), geo, aliases)


GEO = [("Malung-Sälen", "W", "W county", "L", "N1", "Norra Mellansverige"),
       ("Habo", "J", "J county", "L", "N1", "Småland"), ("Håbo", "C", "C county", "L", "N1", "Östra")]
ALIASES = [("Malung", "Malung-Sälen")]


def test_dimension_classification_and_resolution(spark):
    rows = [
        {"load_id": "1", "waters_id": "A", "bathing_water": {"municipality": " Malung "},
         "last_four_classifications": [(7, 2025), (2, 2024), (1, 2023)]},
        {"load_id": "1", "waters_id": "B", "bathing_water": {"municipality": "malung", "latitude": "59,3"},
         "last_four_classifications": [(7, 2025)]},
        {"load_id": "1", "waters_id": "C", "bathing_water": {"municipality": "Håbo", "latitude": "NaN",
                                                              "water_type_id": 9},
         "last_four_classifications": [(5, None), (6, 2020), (0, 2020)]},
        {"load_id": "1", "waters_id": "D", "bathing_water": {"municipality": "Habo"},
         "last_four_classifications": None},
    ]
    dim = {r.id: r for r in _dim(spark, rows, GEO, ALIASES).collect()}
    a, b, c, d = dim["A"], dim["B"], dim["C"], dim["D"]
    assert (a.classification_year, a.quality_status_code) == (2024, "good")
    assert (a.municipality_raw, a.municipality, a.nuts2_name) == ("Malung", "Malung-Sälen", "Norra Mellansverige")
    assert (b.classification_year, b.quality_status_code, b.municipality, b.latitude) == (None, None, None, None)
    assert (c.classification_year, c.quality_status_code) == (2020, "new")
    assert c.latitude != c.latitude and c.water_type_id is None and c.water_type_status_code is None
    assert (c.municipality, d.municipality) == ("Håbo", "Habo")
    assert d.classification_year is None


def test_coverage_check(spark):
    def check(n_total, n_orphan):
        rows = [(None if i < n_orphan else "X",) for i in range(n_total)]
        df = spark.createDataFrame(rows, "municipality string")
        return coverage_check(df).first()
    one_in_three = check(3, 1)
    assert (one_in_three.coverage_pct, one_in_three.passed, one_in_three.severity) == (66.67, False, "WARN")
    assert (check(32, 1).coverage_pct, check(32, 31).coverage_pct) == (96.88, 3.12)
    empty = coverage_check(spark.createDataFrame([], "municipality string")).first()
    assert (empty.total_locations, empty.coverage_pct, empty.passed) == (0, 0.0, True)


def test_kpi_without_samples_in_the_year(spark):
    rows = [("s", "R", "lake", 2023, 27, 4, 4, 4, 1, 4, 1, 0)]
    k = serving.kpi_summary(_site_weeks(spark, rows), date(2024, 8, 31)).collect()
    assert len(k) == 1
    assert (k[0].total_locations, k[0].total_samples, k[0].bloom_rate_pct, k[0].bacteria_fail_rate_pct) == \
        (0, 0, None, None)


def test_constraint_report_and_refusal(spark, tmp_path):
    aliases = spark.createDataFrame([("a", "A"), ("a", "B"), (None, "C"), ("d", None)],
                                    "source_name string, canonical_name string")
    report = check_constraints(aliases, "aliases", unique=["source_name"],
                               not_null=["source_name", "canonical_name"]).collect()
    got = sorted((r.column_name, r.rule, r.value, r.n_rows) for r in report)
    assert got == [("canonical_name", "not_null", None, 1), ("source_name", "not_null", None, 1),
                   ("source_name", "unique", "a", 2)]
    with pytest.raises(ConstraintViolation):
        require_no_violations(check_constraints(aliases, "aliases", unique=["source_name"]), str(tmp_path / "report"))


def _week(i):
    return builders.T0 + timedelta(days=7 * i)


def test_advisory_level_periods(spark):
    # Site A: level 1, 1 (renamed), 2, absent, 2; site B: NULL level, then 0.
    responses = builders.site_list_loads(spark, [
        [{"id": "A", "level": 1}, {"id": "B"}],
        [{"id": "A", "level": 1, "name": "Renamed"}, {"id": "B", "level": 0}],
        [{"id": "A", "level": 2}, {"id": "B", "level": 0}],
        [{"id": "B", "level": 0}],
        [{"id": "A", "level": 2}, {"id": "B", "level": 0}],
    ])
    got = sorted(((r.id, r.advisory_level, r.valid_from, r.valid_to)
                  for r in feeds.advisory_level_periods(responses).collect()), key=repr)
    naive = lambda i: _week(i).replace(tzinfo=None)
    assert got == sorted([
        ("A", 1, naive(0), naive(2)), ("A", 2, naive(2), naive(3)), ("A", 2, naive(4), None),
        ("B", None, naive(0), naive(1)), ("B", 0, naive(1), None)], key=repr)


def test_dissuasion_periods(spark):
    issued = "2024-06-02T10:00:00Z"
    reissued = "2024-06-20T10:00:00Z"
    responses = builders.site_list_loads(spark, [
        [{"id": "A", "dissuasion": ("algae", issued)}, {"id": "B"}],
        [{"id": "A", "dissuasion": ("algae", issued), "level": 2}, {"id": "B"}],
        [{"id": "A", "dissuasion": ("algae", reissued)}, {"id": "B", "dissuasion": ("other", issued)}],
        [{"id": "A"}, {"id": "B"}],
    ])
    got = sorted((r.id, r.dissuasion_type, r.dissuasion_issued_at.isoformat(), r.valid_from, r.valid_to)
                 for r in feeds.dissuasion_periods(responses).collect())
    naive = lambda i: _week(i).replace(tzinfo=None)
    assert got == [("A", "algae", "2024-06-02T10:00:00", naive(0), naive(2)),
                   ("A", "algae", "2024-06-20T10:00:00", naive(2), naive(3)),
                   ("B", "other", "2024-06-02T10:00:00", naive(2), naive(3))]


def test_water_temperature_by_week(spark):
    fact = spark.createDataFrame(
        [("s1", 2023, 27, 14.0), ("s1", 2024, 27, 18.0), ("s1", 2024, 27, None), ("s2", 2024, 27, 22.0),
         ("s3", 2024, 28, 9.5)],
        "id string, sample_year int, sample_week int, water_temp double")
    dim = spark.createDataFrame([("s1", "R", "lake"), ("s2", "R", "lake"), ("s3", None, "sea")],
                                "id string, nuts2_name string, water_type_status_code string")
    cells = marts.water_temperature_by_week(
        seasons.attach_sites(marts.site_week_temperatures(fact), dim)).collect()
    got = sorted((tuple(r) for r in cells), key=repr)
    assert got == sorted([("R", "lake", 27, 3, 2, 18.0, 14.0, 22.0),
                          (None, "sea", 28, 1, 1, 9.5, 9.5, 9.5)], key=repr)


def test_forecast_vs_observed(spark):
    fact = spark.createDataFrame(
        [("A", date(2024, 7, 1), True, True, True, False),
         ("A", date(2024, 7, 1), True, False, None, None),
         ("A", date(2024, 7, 2), False, False, True, True),
         ("B", date(2024, 7, 1), None, None, True, False)],
        "id string, sample_date date, has_algae_data boolean, is_bloom boolean, "
        "has_bacteria_data boolean, is_bacteria_fail boolean")
    forecasts = spark.createDataFrame(
        [("A", date(2024, 7, 1), "high", "low"), ("A", date(2024, 7, 1), "high", "high"),
         ("A", date(2024, 7, 2), "low", "high"), ("B", date(2024, 7, 1), None, "low"),
         ("C", date(2024, 7, 1), "low", "low"), ("A", None, "low", "low")],
        "waters_id string, forecast_date date, algae_risk string, bacteria_risk string")
    got = sorted((tuple(r) for r in feeds.forecast_vs_observed(
        forecasts, feeds.site_day_outcomes(fact)).collect()), key=repr)
    assert got == sorted([
        ("algae", "high", 2, 2, 4, 2, 50.0),
        ("algae", "low", 3, 0, 0, 0, None),
        ("algae", None, 1, 0, 0, 0, None),
        ("bacteria", "low", 4, 2, 2, 0, 0.0),
        ("bacteria", "high", 2, 2, 2, 1, 50.0)], key=repr)
