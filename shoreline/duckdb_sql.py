"""The queries restated in DuckDB SQL over the landed tables.

Each constant is a self-contained statement over views named like the
landed tables (``water_results``, ``water_profiles``, ``feed_responses``,
``geo_municipalities``, ``municipality_aliases``).  They are written
directly from the rules each query follows, at sample level and without the
pre-aggregation the Spark plans use, so comparing the two checks both.
Opaque row ids are left out.
"""

from __future__ import annotations

_SPACES = " || ".join(f"chr({c})" for c in (
    0x20, 0xA0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
    0x2007, 0x2008, 0x2009, 0x200A, 0x202F, 0x205F, 0x3000))

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
_ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$'"
_START = "TIMESTAMPTZ '2000-01-01 00:00:00+00'"
_RECORD = ("waters_id, taken_at, algal_id, escherichia_coli_assess_id, escherichia_coli_count, "
           "escherichia_coli_prefix, intestinal_enterococci_assess_id, intestinal_enterococci_count, "
           "intestinal_enterococci_prefix, water_temp, comment")
_RECORD_MATCH = " AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in _RECORD.split(", "))


def _num(col: str, nan: bool) -> str:
    nan_arm = f"WHEN {col} = 'NaN' THEN CAST('NaN' AS DOUBLE) " if nan else ""
    return f"CASE {nan_arm}WHEN regexp_matches({col}, {_DECIMAL}) THEN TRY_CAST({col} AS DOUBLE) END"


def _rate(num: str, den: str, digits: int) -> str:
    scale = 10 ** digits
    return (f"CASE WHEN {den} = 0 THEN NULL ELSE "
            f"round(CAST(100 AS DOUBLE) * {num} / {den} * {scale}) / {scale} END")


# Cursor load of the results feed: every landed row with its decision.
RESULT_DECISIONS_CTE = f"""
parsed AS (
  SELECT *, CASE WHEN regexp_matches(taken_at, {_ISO}) THEN try_cast(taken_at AS TIMESTAMPTZ) END AS ts
  FROM water_results),
batches AS (
  SELECT load_id, min(fetched_at) AS bt, max(ts) AS bmax FROM parsed GROUP BY load_id),
batch_seq AS (
  SELECT load_id, row_number() OVER w AS seq,
         greatest({_START}, coalesce(max(bmax) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), {_START})) AS cur
  FROM batches WINDOW w AS (ORDER BY bt, load_id)),
batch_cursor AS (
  SELECT s.*, greatest(s.cur, coalesce(b.bmax, s.cur)) AS cur_after FROM batch_seq s JOIN batches b USING (load_id)),
landed AS (
  SELECT p.*, s.seq, s.cur FROM parsed p JOIN batch_seq s USING (load_id)),
first_candidate AS (
  SELECT {_RECORD}, min(seq) AS first_seq FROM landed WHERE ts >= cur GROUP BY ALL),
decided AS (
  SELECT r.*, CASE WHEN r.ts IS NULL THEN 'rejected'
                   WHEN r.ts > r.cur THEN 'stored'
                   WHEN f.first_seq < r.seq THEN 'redelivered'
                   WHEN r.ts = r.cur THEN 'stored'
                   ELSE 'late' END AS decision
  FROM landed r LEFT JOIN first_candidate f ON {_RECORD_MATCH}),
stored AS (
  SELECT load_id, waters_id, ts AS taken_at, algal_id, escherichia_coli_assess_id, escherichia_coli_count,
         escherichia_coli_prefix, intestinal_enterococci_assess_id, intestinal_enterococci_count,
         intestinal_enterococci_prefix, water_temp, comment
  FROM decided WHERE decision = 'stored')"""

# The sample fact over the stored results.
FACT_CTE = """
status AS (
  SELECT *,
    CASE algal_id WHEN 3 THEN 'bloom' WHEN 4 THEN 'no_bloom' WHEN 5 THEN 'no_data' END AS a_s,
    CASE escherichia_coli_assess_id WHEN 1 THEN 'pass' WHEN 2 THEN 'warning' WHEN 3 THEN 'fail' WHEN 0 THEN 'no_data' END AS e_s,
    CASE intestinal_enterococci_assess_id WHEN 1 THEN 'pass' WHEN 2 THEN 'warning' WHEN 3 THEN 'fail' WHEN 0 THEN 'no_data' END AS i_s,
    CAST(taken_at AT TIME ZONE 'UTC' AS DATE) AS d
  FROM stored),
fact AS (
  SELECT waters_id AS id, taken_at, d AS sample_date, CAST(year(d) AS INTEGER) AS sample_year,
    CAST(month(d) AS INTEGER) AS sample_month, CAST(weekofyear(d) AS INTEGER) AS sample_week,
    CASE WHEN algal_id IN (3, 4, 5) THEN CAST(algal_id AS INTEGER) END AS algal_id, a_s AS algal_status_code,
    a_s IN ('bloom', 'no_bloom') AS has_algae_data, a_s = 'bloom' AS is_bloom,
    escherichia_coli_assess_id AS ecoli_assess_id, e_s AS ecoli_status_code,
    escherichia_coli_count AS ecoli_count, escherichia_coli_prefix AS ecoli_count_prefix,
    e_s IN ('pass', 'warning', 'fail') AS has_ecoli_data, e_s = 'fail' AS is_ecoli_fail, e_s = 'warning' AS is_ecoli_warning,
    intestinal_enterococci_assess_id AS enterococci_assess_id, i_s AS enterococci_status_code,
    intestinal_enterococci_count AS enterococci_count, intestinal_enterococci_prefix AS enterococci_count_prefix,
    i_s IN ('pass', 'warning', 'fail') AS has_enterococci_data, i_s = 'fail' AS is_enterococci_fail,
    i_s = 'warning' AS is_enterococci_warning,
    (e_s IN ('pass', 'warning', 'fail')) OR (i_s IN ('pass', 'warning', 'fail')) AS has_bacteria_data,
    (e_s = 'fail') OR (i_s = 'fail') AS is_bacteria_fail,
    ((e_s = 'warning') OR (i_s = 'warning')) AND NOT (coalesce(e_s = 'fail', false) OR coalesce(i_s = 'fail', false)) AS is_bacteria_warning,
    """ + _num("water_temp", False) + """ AS water_temp, load_id AS _load_id
  FROM status)"""

# Versioned profiles: runs of consecutive loads per content.
PROFILE_VERSIONS_CTE = """
profile_loads AS (
  SELECT load_id, min(fetched_at) AS lt FROM water_profiles GROUP BY load_id),
profile_seq AS (
  SELECT load_id, lt, row_number() OVER w AS seq, lead(lt) OVER w AS next_lt
  FROM profile_loads WINDOW w AS (ORDER BY lt, load_id)),
profile_present AS (
  SELECT DISTINCT p.waters_id, p.bathing_water, p.algae, p.cyano, p.last_four_classifications, s.seq
  FROM water_profiles p JOIN profile_seq s USING (load_id)),
profile_runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY waters_id, bathing_water, algae, cyano, last_four_classifications ORDER BY seq) AS run
  FROM profile_present),
profile_spans AS (
  SELECT waters_id, bathing_water, algae, cyano, last_four_classifications, min(seq) AS open_seq, max(seq) AS last_seq
  FROM profile_runs GROUP BY waters_id, bathing_water, algae, cyano, last_four_classifications, run),
versions AS (
  SELECT v.waters_id, v.bathing_water, v.algae, v.cyano, v.last_four_classifications,
         o.load_id AS _load_id, o.lt AS _valid_from, c.next_lt AS _valid_to
  FROM profile_spans v JOIN profile_seq o ON o.seq = v.open_seq JOIN profile_seq c ON c.seq = v.last_seq),
flat_versions AS (
  SELECT waters_id, bathing_water.id AS bathing_water__id, bathing_water.name AS bathing_water__name,
         bathing_water.water_type_id AS bathing_water__water_type_id, bathing_water.eu_type AS bathing_water__eu_type,
         bathing_water.municipality.name AS bathing_water__municipality__name,
         bathing_water.sampling_point_position.longitude AS bathing_water__sampling_point_position__longitude,
         bathing_water.sampling_point_position.latitude AS bathing_water__sampling_point_position__latitude,
         algae, cyano, _load_id, _valid_from, _valid_to
  FROM versions)"""

# The site dimension over the open versions.
DIM_CTE = """
open_v AS (
  SELECT *, row_number() OVER () AS vkey FROM versions WHERE _valid_to IS NULL),
class_entries AS (
  SELECT vkey, unnest(last_four_classifications) AS c, generate_subscripts(last_four_classifications, 1) - 1 AS idx
  FROM open_v),
class_pick AS (
  SELECT vkey, c.year AS year, c.quality_class_id AS cls, idx,
         row_number() OVER (PARTITION BY vkey ORDER BY c.year DESC NULLS LAST, idx) AS rn
  FROM class_entries WHERE c.quality_class_id IS NOT NULL AND c.quality_class_id <> 7),
dim_raw AS (
  SELECT v.*, trim(v.bathing_water.municipality.name, """ + _SPACES + """) AS municipality_raw,
         p.year AS classification_year, p.cls AS class_id, p.idx AS class_idx
  FROM open_v v LEFT JOIN class_pick p ON p.vkey = v.vkey AND p.rn = 1),
dim AS (
  SELECT r.waters_id AS id, r.bathing_water.name AS name,
    CASE WHEN r.bathing_water.water_type_id IN (1, 2, 3, 4) THEN CAST(r.bathing_water.water_type_id AS INTEGER) END AS water_type_id,
    CASE r.bathing_water.water_type_id WHEN 1 THEN 'sea' WHEN 2 THEN 'river' WHEN 3 THEN 'lake' WHEN 4 THEN 'delta' END AS water_type_status_code,
    r.bathing_water.eu_type AS is_eu_designated, r.classification_year,
    CASE r.class_id WHEN 1 THEN 'excellent' WHEN 2 THEN 'good' WHEN 3 THEN 'satisfactory' WHEN 4 THEN 'poor'
      WHEN 6 THEN 'new' WHEN 5 THEN 'insufficient_data' WHEN 7 THEN 'pending' WHEN 0 THEN 'not_classified' END AS quality_status_code,
    r.algae AS algae_bloom_risk, r.cyano AS cyanobacteria_risk, r.municipality_raw,
    g.municipality, g.county, g.county_name, g.land, g.nuts1_name, g.nuts2_name,
    """ + _num("r.bathing_water.sampling_point_position.longitude", True) + """ AS longitude,
    """ + _num("r.bathing_water.sampling_point_position.latitude", True) + """ AS latitude,
    r._load_id, a.source_name IS NOT NULL AS via_alias
  FROM dim_raw r
  LEFT JOIN municipality_aliases a ON a.source_name = r.municipality_raw
  LEFT JOIN geo_municipalities g ON g.municipality = coalesce(a.canonical_name, r.municipality_raw))"""

SAMPLES_CTE = """
samples AS (
  SELECT f.*, d.nuts2_name, d.water_type_status_code FROM fact f JOIN dim d USING (id)),
observed AS (
  SELECT * FROM samples WHERE has_algae_data OR has_bacteria_data)"""

BOUNDS_CTE = """
bounds_raw AS (
  SELECT nuts2_name, water_type_status_code, count(*) AS n_samples,
    CAST(round_even(round_even(quantile_cont(sample_week, 0.1), 6), 0) AS INTEGER) AS p10,
    CAST(round_even(round_even(quantile_cont(sample_week, 0.9), 6), 0) AS INTEGER) AS p90,
    max(CASE WHEN is_bloom THEN sample_week END) AS lb, max(CASE WHEN is_bacteria_fail THEN sample_week END) AS lf
  FROM observed GROUP BY nuts2_name, water_type_status_code),
bounds AS (
  SELECT nuts2_name, water_type_status_code, p10 AS effective_start_week,
    CAST(1 + greatest(p90, CASE WHEN nuts2_name IS NOT NULL AND water_type_status_code IS NOT NULL
                               THEN greatest(coalesce(lb, 0), coalesce(lf, 0)) ELSE 0 END) AS INTEGER) AS effective_end_week,
    n_samples
  FROM bounds_raw)"""

BACTERIA_MART_CTE = """
bact_cells AS (
  SELECT s.nuts2_name AS region, s.water_type_status_code AS water_type, s.sample_week AS week,
    count(*) AS n_samples, count(*) FILTER (WHERE is_bacteria_fail) AS n_fails,
    count(*) FILTER (WHERE is_bacteria_warning) AS n_warnings, count(DISTINCT id) AS n_locations
  FROM samples s JOIN bounds b ON s.nuts2_name = b.nuts2_name AND s.water_type_status_code = b.water_type_status_code
  WHERE s.has_bacteria_data AND s.sample_week BETWEEN b.effective_start_week AND b.effective_end_week
  GROUP BY 1, 2, 3),
bact_roll AS (
  SELECT *, sum(n_samples) OVER w AS rs, sum(n_fails) OVER w AS rf, sum(n_warnings) OVER w AS rw
  FROM bact_cells WINDOW w AS (PARTITION BY region, water_type ORDER BY week ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
bacteria_mart AS (
  SELECT region, water_type, week, """ + _rate("rf", "rs", 2) + """ AS fail_rate_pct,
    """ + _rate("rw", "rs", 2) + """ AS warning_rate_pct, n_samples, n_fails, n_warnings,
    """ + _rate("n_fails", "n_samples", 2) + """ AS fail_rate_week_pct,
    """ + _rate("n_warnings", "n_samples", 2) + """ AS warning_rate_week_pct, n_locations,
    CASE WHEN n_locations >= 50 THEN 'high' WHEN n_locations >= 20 THEN 'medium' ELSE 'low' END AS confidence
  FROM bact_roll)"""

BLOOM_MART_CTE = """
bloom_cells AS (
  SELECT s.nuts2_name AS region, s.water_type_status_code AS water_type, s.sample_week AS week,
    count(*) AS n_samples, count(*) FILTER (WHERE is_bloom) AS n_blooms, count(DISTINCT id) AS n_locations
  FROM samples s JOIN bounds b ON s.nuts2_name = b.nuts2_name AND s.water_type_status_code = b.water_type_status_code
  WHERE s.has_algae_data AND s.sample_week BETWEEN b.effective_start_week AND b.effective_end_week
  GROUP BY 1, 2, 3),
bloom_roll AS (
  SELECT *, sum(n_samples) OVER w AS rs, sum(n_blooms) OVER w AS rb
  FROM bloom_cells WINDOW w AS (PARTITION BY region, water_type ORDER BY week ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)),
bloom_mart AS (
  SELECT region, water_type, week, """ + _rate("rb", "rs", 2) + """ AS bloom_rate_pct, n_samples, n_blooms,
    """ + _rate("n_blooms", "n_samples", 2) + """ AS bloom_rate_week_pct, n_locations,
    CASE WHEN n_locations >= 50 THEN 'high' WHEN n_locations >= 20 THEN 'medium' ELSE 'low' END AS confidence
  FROM bloom_roll)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_RESULTS = (RESULT_DECISIONS_CTE,)
_FACT = _RESULTS + (FACT_CTE,)
_DIM = (PROFILE_VERSIONS_CTE, DIM_CTE)
_SAMPLES = _FACT + _DIM + (SAMPLES_CTE,)
_BOUNDS = _SAMPLES + (BOUNDS_CTE,)

_KPI_SELECT = """count(DISTINCT id) AS total_locations, count(*) AS total_samples,
  count(*) FILTER (WHERE has_algae_data) AS algae_samples, count(*) FILTER (WHERE is_bloom) AS bloom_events,
  count(*) FILTER (WHERE has_bacteria_data) AS bacteria_samples, count(*) FILTER (WHERE is_bacteria_fail) AS bacteria_fails"""

_KPI_RATES = ("total_locations, total_samples, algae_samples, bloom_events, "
              + _rate("bloom_events", "algae_samples", 1) + " AS bloom_rate_pct, bacteria_samples, bacteria_fails, "
              + _rate("bacteria_fails", "bacteria_samples", 1) + " AS bacteria_fail_rate_pct")

STORED_RESULTS_SQL = _with(*_RESULTS) + "SELECT * FROM stored"

LATE_RESULTS_SQL = _with(*_RESULTS) + """SELECT load_id, waters_id, ts AS taken_at, cur AS cursor, decision AS reason
FROM decided WHERE decision IN ('redelivered', 'late')"""

RESULTS_LOAD_AUDIT_SQL = _with(*_RESULTS) + """SELECT d.load_id, count(*) AS n_landed,
  count(*) FILTER (WHERE decision = 'rejected') AS n_rejected, count(*) FILTER (WHERE decision = 'stored') AS n_stored,
  count(*) FILTER (WHERE decision = 'redelivered') AS n_redelivered, count(*) FILTER (WHERE decision = 'late') AS n_late,
  any_value(c.cur_after) AS cursor_after
FROM decided d JOIN batch_cursor c USING (load_id) GROUP BY d.load_id"""

FACT_SAMPLES_SQL = _with(*_FACT) + "SELECT * FROM fact"

PROFILE_VERSIONS_SQL = _with(PROFILE_VERSIONS_CTE) + "SELECT * FROM flat_versions"

PROFILE_VERSIONS_AS_OF_SQL = _with(PROFILE_VERSIONS_CTE) + """SELECT * FROM flat_versions
WHERE _valid_from <= {as_of} AND (_valid_to IS NULL OR {as_of} < _valid_to)"""

SITE_CHANGE_LOG_SQL = _with(PROFILE_VERSIONS_CTE) + """SELECT waters_id, count(*) AS n_versions,
  count(DISTINCT (bathing_water, algae, cyano, last_four_classifications)) AS n_distinct_contents,
  min(_valid_from) AS first_valid_from,
  CASE WHEN bool_or(_valid_to IS NULL) THEN NULL ELSE max(_valid_to) END AS last_valid_to,
  bool_or(_valid_to IS NULL) AS is_current
FROM versions GROUP BY waters_id"""

PROFILE_LOAD_CHANGES_SQL = _with(PROFILE_VERSIONS_CTE) + """SELECT s.load_id, s.lt AS load_time,
  (SELECT count(*) FROM water_profiles p WHERE p.load_id = s.load_id) AS n_rows,
  (SELECT count(DISTINCT waters_id) FROM water_profiles p WHERE p.load_id = s.load_id) AS n_sites,
  (SELECT count(*) FROM versions v WHERE v._valid_from = s.lt) AS n_opened,
  (SELECT count(*) FROM versions v WHERE v._valid_to = s.lt) AS n_closed
FROM profile_seq s"""

CLASSIFICATIONS_SQL = _with(PROFILE_VERSIONS_CTE) + """, distinct_content AS (
  SELECT DISTINCT waters_id, bathing_water, algae, cyano, last_four_classifications FROM versions)
SELECT waters_id, CAST(generate_subscripts(last_four_classifications, 1) - 1 AS INTEGER) AS list_idx,
  unnest(last_four_classifications).quality_class_id AS quality_class_id, unnest(last_four_classifications).year AS year
FROM distinct_content"""

DIM_SQL = _with(*_DIM) + """SELECT id, name, water_type_id, water_type_status_code, is_eu_designated,
  classification_year, quality_status_code, algae_bloom_risk, cyanobacteria_risk, municipality_raw, municipality,
  county, county_name, land, nuts1_name, nuts2_name, longitude, latitude, _load_id FROM dim"""

SEASON_BOUNDS_SQL = _with(*_BOUNDS) + "SELECT * FROM bounds"

WEEKLY_BACTERIA_METRICS_SQL = _with(*_BOUNDS, BACTERIA_MART_CTE) + "SELECT * FROM bacteria_mart ORDER BY region, water_type, week"

WEEKLY_BLOOM_METRICS_SQL = _with(*_BOUNDS, BLOOM_MART_CTE) + "SELECT * FROM bloom_mart ORDER BY region, water_type, week"

BACTERIA_HEATMAP_SQL = _with(*_BOUNDS, BACTERIA_MART_CTE) + """SELECT region,
  upper(substr(water_type, 1, 1)) || lower(substr(water_type, 2)) AS water_type, week, fail_rate_pct, warning_rate_pct,
  n_samples, n_fails, n_warnings, fail_rate_week_pct, warning_rate_week_pct, n_locations, confidence
FROM bacteria_mart WHERE confidence IN ('medium', 'high') OR n_samples >= 5"""

BLOOM_HEATMAP_SQL = _with(*_BOUNDS, BLOOM_MART_CTE) + """SELECT region,
  upper(substr(water_type, 1, 1)) || lower(substr(water_type, 2)) AS water_type, week, bloom_rate_pct,
  n_samples, n_blooms, bloom_rate_week_pct, n_locations, confidence
FROM bloom_mart WHERE confidence IN ('medium', 'high') OR n_samples >= 5"""

WEEKLY_COUNTS_UNFILTERED_SQL = _with(*_SAMPLES) + """SELECT nuts2_name, water_type_status_code, sample_week,
  count(*) FILTER (WHERE has_algae_data) AS algae_samples, count(*) FILTER (WHERE is_bloom) AS n_blooms,
  count(*) FILTER (WHERE has_bacteria_data) AS bacteria_samples, count(*) FILTER (WHERE is_bacteria_fail) AS n_fails,
  count(DISTINCT id) AS n_locations
FROM observed GROUP BY nuts2_name, water_type_status_code, sample_week"""

WATER_TEMPERATURE_BY_WEEK_SQL = _with(*_SAMPLES) + """SELECT nuts2_name AS region,
  water_type_status_code AS water_type, sample_week AS week, count(*) AS n_samples,
  count(DISTINCT id) AS n_locations, avg(water_temp) AS mean_water_temp,
  min(water_temp) AS min_water_temp, max(water_temp) AS max_water_temp
FROM samples WHERE water_temp IS NOT NULL GROUP BY nuts2_name, water_type_status_code, sample_week"""

IN_SEASON_SHARE_SQL = _with(*_BOUNDS) + """, share AS (
  SELECT o.nuts2_name, o.water_type_status_code, count(*) AS n_observed,
    count(*) FILTER (WHERE o.sample_week BETWEEN b.effective_start_week AND b.effective_end_week) AS n_in_season
  FROM observed o JOIN bounds b ON o.nuts2_name = b.nuts2_name AND o.water_type_status_code = b.water_type_status_code
  GROUP BY 1, 2)
SELECT nuts2_name, water_type_status_code, n_observed, n_in_season, """ + _rate("n_in_season", "n_observed", 2) + """ AS share_pct
FROM share"""

KPI_SUMMARY_SQL = _with(*_SAMPLES) + f""", k AS (
  SELECT {_KPI_SELECT} FROM samples WHERE sample_year = (SELECT max(sample_year) FROM fact))
SELECT {_KPI_RATES} FROM k"""

KPI_BY_YEAR_SQL = _with(*_SAMPLES) + f""", k AS (
  SELECT sample_year, {_KPI_SELECT} FROM samples GROUP BY sample_year)
SELECT sample_year, {_KPI_RATES} FROM k"""

SITE_YEAR_SUMMARY_SQL = _with(*_FACT) + """SELECT id, sample_year, count(*) AS n_samples,
  count(*) FILTER (WHERE has_algae_data) AS algae_samples, count(*) FILTER (WHERE is_bloom) AS n_blooms,
  count(*) FILTER (WHERE has_bacteria_data) AS bacteria_samples, count(*) FILTER (WHERE is_bacteria_fail) AS n_bacteria_fails,
  count(*) FILTER (WHERE is_bacteria_warning) AS n_bacteria_warnings, min(taken_at) AS first_taken_at,
  max(taken_at) AS last_taken_at
FROM fact GROUP BY id, sample_year"""

LATEST_SAMPLE_PER_SITE_SQL = _with(*_FACT, *_DIM) + """, ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY id ORDER BY taken_at DESC) AS rn
  FROM fact f WHERE id IN (SELECT id FROM dim))
SELECT id, taken_at, algal_status_code, ecoli_status_code, enterococci_status_code, is_bloom,
  is_bacteria_fail, is_bacteria_warning FROM ranked WHERE rn = 1"""

MAP_POINTS_SQL = _with(*_DIM) + """SELECT id, name, municipality, county, nuts2_name AS region,
  water_type_status_code AS water_type, latitude, longitude
FROM dim WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"""

MAP_CENTER_SQL = _with(*_DIM) + """SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude,
  count(*) AS n_points
FROM dim WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"""

COVERAGE_CHECK_SQL = _with(*_DIM) + """, c AS (
  SELECT count(*) AS total_locations, count(*) FILTER (WHERE municipality IS NULL) AS orphaned_locations FROM dim)
SELECT total_locations, orphaned_locations,
  CASE WHEN total_locations = 0 THEN 0.0
       ELSE round_even(CAST(100 AS DOUBLE) * (total_locations - orphaned_locations) / total_locations, 2) END AS coverage_pct,
  orphaned_locations = 0 AS passed, 'WARN' AS severity
FROM c"""

SITE_COUNTS_BY_REGION_SQL = _with(*_DIM) + """SELECT nuts2_name, water_type_status_code, count(*) AS n_sites,
  count(*) FILTER (WHERE is_eu_designated) AS n_eu_designated,
  count(*) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)) AS n_geocoded,
  count(*) FILTER (WHERE municipality IS NULL) AS n_orphaned
FROM dim GROUP BY nuts2_name, water_type_status_code"""

QUALITY_CLASS_BY_REGION_SQL = _with(*_DIM) + """SELECT nuts2_name, quality_status_code, count(*) AS n_sites,
  max(classification_year) AS latest_year
FROM dim GROUP BY nuts2_name, quality_status_code"""

MUNICIPALITY_RESOLUTION_SQL = _with(*_DIM) + """SELECT municipality_raw, any_value(municipality) AS municipality,
  bool_or(via_alias) AS via_alias, count(*) AS n_sites
FROM dim GROUP BY municipality_raw"""

DUPLICATE_OPEN_PROFILES_SQL = _with(*_DIM) + """SELECT id, count(*) AS n_rows FROM dim GROUP BY id HAVING count(*) >= 2"""

ORPHAN_RESULT_SITES_SQL = _with(*_FACT, *_DIM) + """SELECT id, count(*) AS n_samples, min(taken_at) AS first_taken_at,
  max(taken_at) AS last_taken_at, id IN (SELECT waters_id FROM versions) AS ever_profiled
FROM fact WHERE id NOT IN (SELECT id FROM dim) GROUP BY id"""

CLASSIFICATION_HISTORY_SQL = _with(*_DIM) + """, entries AS (
  SELECT v.vkey, v.waters_id, unnest(v.last_four_classifications) AS c,
         CAST(generate_subscripts(v.last_four_classifications, 1) - 1 AS INTEGER) AS list_idx
  FROM open_v v)
SELECT e.waters_id, e.list_idx, e.c.year AS year, e.c.quality_class_id AS quality_class_id,
  CASE e.c.quality_class_id WHEN 1 THEN 'excellent' WHEN 2 THEN 'good' WHEN 3 THEN 'satisfactory' WHEN 4 THEN 'poor'
    WHEN 6 THEN 'new' WHEN 5 THEN 'insufficient_data' WHEN 7 THEN 'pending' WHEN 0 THEN 'not_classified' END AS quality_status_code,
  coalesce(p.rn = 1, false) AS is_selected
FROM entries e LEFT JOIN class_pick p ON p.vkey = e.vkey AND p.idx = e.list_idx"""

UNKNOWN_STATUS_CODES_SQL = _with(*_RESULTS, PROFILE_VERSIONS_CTE) + """, codes AS (
  SELECT 'algal_id' AS field, algal_id AS code FROM stored WHERE algal_id NOT IN (3, 4, 5)
  UNION ALL SELECT 'escherichia_coli_assess_id', escherichia_coli_assess_id FROM stored WHERE escherichia_coli_assess_id NOT IN (0, 1, 2, 3)
  UNION ALL SELECT 'intestinal_enterococci_assess_id', intestinal_enterococci_assess_id FROM stored WHERE intestinal_enterococci_assess_id NOT IN (0, 1, 2, 3)
  UNION ALL SELECT 'bathing_water__water_type_id', bathing_water.water_type_id FROM versions
    WHERE _valid_to IS NULL AND bathing_water.water_type_id NOT IN (1, 2, 3, 4))
SELECT field, code, count(*) AS n_rows FROM codes GROUP BY field, code"""

UNPARSABLE_VALUE_COUNTS_SQL = _with(PROFILE_VERSIONS_CTE) + f""", t AS (
  SELECT taken_at AS v, CASE WHEN regexp_matches(taken_at, {_ISO}) THEN try_cast(taken_at AS TIMESTAMPTZ) END IS NULL AS bad,
    false AS nan FROM water_results),
w AS (
  SELECT water_temp AS v, ({_num('water_temp', False)}) IS NULL AS bad, coalesce(isnan({_num('water_temp', False)}), false) AS nan
  FROM water_results),
lon AS (
  SELECT bathing_water.sampling_point_position.longitude AS v,
    ({_num('bathing_water.sampling_point_position.longitude', True)}) IS NULL AS bad,
    coalesce(isnan({_num('bathing_water.sampling_point_position.longitude', True)}), false) AS nan
  FROM versions WHERE _valid_to IS NULL),
lat AS (
  SELECT bathing_water.sampling_point_position.latitude AS v,
    ({_num('bathing_water.sampling_point_position.latitude', True)}) IS NULL AS bad,
    coalesce(isnan({_num('bathing_water.sampling_point_position.latitude', True)}), false) AS nan
  FROM versions WHERE _valid_to IS NULL),
u AS (
  SELECT 'taken_at' AS field, * FROM t UNION ALL SELECT 'water_temp', * FROM w
  UNION ALL SELECT 'longitude', * FROM lon UNION ALL SELECT 'latitude', * FROM lat)
SELECT field, count(*) FILTER (WHERE v IS NULL) AS n_null, count(*) FILTER (WHERE v IS NOT NULL AND bad) AS n_unparsable,
  count(*) FILTER (WHERE nan) AS n_nan
FROM u GROUP BY field"""

DISTINCT_LANDED_RESULTS_SQL = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {_RECORD} ORDER BY fetched_at, load_id) AS rn,
    count(*) OVER (PARTITION BY {_RECORD}) AS n
  FROM water_results)
SELECT waters_id, taken_at,
  CASE WHEN regexp_matches(taken_at, {_ISO}) THEN try_cast(taken_at AS TIMESTAMPTZ) END AS taken_at_utc,
  algal_id, escherichia_coli_assess_id, escherichia_coli_count, escherichia_coli_prefix,
  intestinal_enterococci_assess_id, intestinal_enterococci_count, intestinal_enterococci_prefix, water_temp, comment,
  n AS n_deliveries, load_id AS first_load_id, fetched_at AS first_fetched_at
FROM r WHERE rn = 1"""

CONSTRAINT_VIOLATIONS_SQL = """SELECT 'geo_municipalities' AS table_name, 'municipality' AS column_name, 'not_null' AS rule,
  CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows FROM geo_municipalities WHERE municipality IS NULL HAVING count(*) > 0
UNION ALL SELECT 'geo_municipalities', 'municipality', 'unique', municipality, count(*) FROM geo_municipalities
  WHERE municipality IS NOT NULL GROUP BY municipality HAVING count(*) > 1
UNION ALL SELECT 'municipality_aliases', 'source_name', 'not_null', NULL, count(*) FROM municipality_aliases
  WHERE source_name IS NULL HAVING count(*) > 0
UNION ALL SELECT 'municipality_aliases', 'source_name', 'unique', source_name, count(*) FROM municipality_aliases
  WHERE source_name IS NOT NULL GROUP BY source_name HAVING count(*) > 1
UNION ALL SELECT 'municipality_aliases', 'canonical_name', 'not_null', NULL, count(*) FROM municipality_aliases
  WHERE canonical_name IS NULL HAVING count(*) > 0"""

GEOGRAPHY_SEED_SQL = """SELECT municipality, county, county_name, land, nuts1_name, nuts2_name FROM geo_municipalities"""

MUNICIPALITY_ALIASES_SQL = """SELECT source_name, canonical_name FROM municipality_aliases"""

_SITE_RECORD = ('[{"bathingWater":{"id":"VARCHAR","name":"VARCHAR","municipality":{"name":"VARCHAR"}},'
                '"dissuasion":{"type":"VARCHAR","issuedAt":"VARCHAR"},"advisoryLevel":"BIGINT"}]')
_FORECAST_BODY = ('{"forecasts":[{"bathingWaterId":"VARCHAR","forecastDate":"VARCHAR","algaeRisk":"VARCHAR",'
                  '"bacteriaRisk":"VARCHAR","waterTemp":"DOUBLE"}]}')

# Site-list records, one row per array element of successful responses.
SITE_RECORDS_CTE = f"""
site_resp AS (
  SELECT response_id, fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS load_date,
         json_transform(body, '{_SITE_RECORD}') AS recs
  FROM feed_responses WHERE feed = 'waters' AND http_status = 200),
site_elems AS (
  SELECT response_id, fetched_at, load_date, unnest(recs) AS r,
         CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS list_idx
  FROM site_resp),
site_records AS (
  SELECT response_id, list_idx, load_date, fetched_at, r.bathingWater.id AS id, r.bathingWater.name AS name,
    r.bathingWater.municipality.name AS municipality_name, r.dissuasion.type AS dissuasion_type,
    CASE WHEN regexp_matches(r.dissuasion.issuedAt, {_ISO}) THEN try_cast(r.dissuasion.issuedAt AS TIMESTAMPTZ) END AS dissuasion_issued_at,
    r.advisoryLevel AS advisory_level
  FROM site_elems)"""

SITE_VERSIONS_CTE = """
site_load_checks AS (
  SELECT load_date, count(*) AS n_records, count(*) FILTER (WHERE id IS NULL OR id = '') AS n_bad_records
  FROM site_records GROUP BY load_date),
site_loads AS (
  SELECT load_date, min(fetched_at) AS lt FROM site_resp
  WHERE load_date IN (SELECT load_date FROM site_load_checks WHERE n_bad_records = 0) GROUP BY load_date),
site_seq AS (
  SELECT load_date, lt, row_number() OVER w AS seq, lead(lt) OVER w AS next_lt
  FROM site_loads WINDOW w AS (ORDER BY lt, load_date)),
site_present AS (
  SELECT DISTINCT r.id, r.name, r.municipality_name, r.dissuasion_type, r.dissuasion_issued_at, r.advisory_level, s.seq
  FROM site_records r JOIN site_seq s USING (load_date)),
site_runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY id, name, municipality_name, dissuasion_type,
                                     dissuasion_issued_at, advisory_level ORDER BY seq) AS run
  FROM site_present),
site_versions AS (
  SELECT v.id, v.name, v.municipality_name, v.dissuasion_type, v.dissuasion_issued_at, v.advisory_level,
         o.lt AS _valid_from, c.next_lt AS _valid_to
  FROM (SELECT id, name, municipality_name, dissuasion_type, dissuasion_issued_at, advisory_level,
               min(seq) AS open_seq, max(seq) AS last_seq
        FROM site_runs GROUP BY id, name, municipality_name, dissuasion_type, dissuasion_issued_at, advisory_level, run) v
  JOIN site_seq o ON o.seq = v.open_seq JOIN site_seq c ON c.seq = v.last_seq),
current_sites AS (
  SELECT id, name, municipality_name, advisory_level, _valid_from FROM site_versions WHERE _valid_to IS NULL)"""

FORECASTS_CTE = f"""
fc_resp AS (
  SELECT response_id, waters_id, fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS load_date, body
  FROM feed_responses WHERE feed = 'forecasts' AND http_status = 200),
fc_valid AS (
  SELECT *, json_transform(body, '{_FORECAST_BODY}').forecasts AS fl FROM fc_resp WHERE json_valid(body)),
fc_elems AS (
  SELECT response_id, waters_id, fetched_at, load_date, unnest(fl) AS f,
         CAST(generate_subscripts(fl, 1) - 1 AS INTEGER) AS list_idx
  FROM fc_valid),
forecasts AS (
  SELECT response_id, waters_id, fetched_at, load_date, list_idx, try_cast(f.forecastDate AS DATE) AS forecast_date,
         f.algaeRisk AS algae_risk, f.bacteriaRisk AS bacteria_risk, f.waterTemp AS water_temp
  FROM fc_elems),
latest_forecasts AS (
  SELECT waters_id, list_idx, forecast_date, algae_risk, bacteria_risk, water_temp FROM forecasts
  WHERE load_date = (SELECT max(load_date) FROM fc_resp))"""

SITE_LIST_RECORDS_SQL = _with(SITE_RECORDS_CTE) + """SELECT response_id, list_idx, load_date, id, name,
  municipality_name, dissuasion_type, dissuasion_issued_at, advisory_level FROM site_records"""

FAILED_SITE_LIST_LOADS_SQL = _with(SITE_RECORDS_CTE, SITE_VERSIONS_CTE) + """SELECT * FROM site_load_checks
WHERE n_bad_records > 0"""

SITE_LIST_VERSIONS_SQL = _with(SITE_RECORDS_CTE, SITE_VERSIONS_CTE) + "SELECT * FROM site_versions"

CURRENT_SITE_LIST_SQL = _with(SITE_RECORDS_CTE, SITE_VERSIONS_CTE) + "SELECT * FROM current_sites"

SITE_LIST_FIELD_DRIFT_SQL = """WITH resp AS (
  SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS load_date, json_extract(body, '$[*]') AS elems
  FROM feed_responses WHERE feed = 'waters' AND http_status = 200),
rec AS (SELECT load_date, unnest(elems) AS e FROM resp),
l1 AS (SELECT load_date, k AS path, json_extract(e, '$."' || k || '"') AS v FROM (SELECT load_date, e, unnest(json_keys(e)) AS k FROM rec)),
l2 AS (SELECT load_date, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v
       FROM (SELECT load_date, path, v, unnest(json_keys(v)) AS k FROM l1 WHERE json_type(v) = 'OBJECT')),
l3 AS (SELECT load_date, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v
       FROM (SELECT load_date, path, v, unnest(json_keys(v)) AS k FROM l2 WHERE json_type(v) = 'OBJECT')),
l4 AS (SELECT load_date, path || '.' || k AS path, json_extract(v, '$."' || k || '"') AS v
       FROM (SELECT load_date, path, v, unnest(json_keys(v)) AS k FROM l3 WHERE json_type(v) = 'OBJECT')),
paths AS (SELECT load_date, path FROM l1 UNION ALL SELECT load_date, path FROM l2
          UNION ALL SELECT load_date, path FROM l3 UNION ALL SELECT load_date, path FROM l4)
SELECT path AS field_path, min(load_date) AS first_load_date, max(load_date) AS last_load_date, count(*) AS n_records
FROM paths GROUP BY path"""

FEED_RESPONSE_ERRORS_SQL = """SELECT feed, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, count(*) AS n_responses,
  count(*) FILTER (WHERE http_status <> 200) AS n_http_errors,
  count(*) FILTER (WHERE http_status = 200 AND NOT json_valid(body)) AS n_invalid_json
FROM feed_responses GROUP BY 1, 2
HAVING count(*) FILTER (WHERE http_status <> 200) > 0 OR count(*) FILTER (WHERE http_status = 200 AND NOT json_valid(body)) > 0"""

FORECAST_HISTORY_SQL = _with(FORECASTS_CTE) + """SELECT response_id, waters_id, fetched_at, list_idx, forecast_date,
  algae_risk, bacteria_risk, water_temp FROM forecasts"""

LATEST_FORECASTS_SQL = _with(FORECASTS_CTE) + "SELECT * FROM latest_forecasts"

FORECASTS_FOR_LISTED_SITES_SQL = _with(FORECASTS_CTE, SITE_RECORDS_CTE, SITE_VERSIONS_CTE) + """SELECT * FROM latest_forecasts
WHERE waters_id IN (SELECT id FROM current_sites)"""

SITE_LIST_PROFILE_MISMATCH_SQL = _with(SITE_RECORDS_CTE, SITE_VERSIONS_CTE, PROFILE_VERSIONS_CTE) + """, listed AS (
  SELECT DISTINCT id FROM current_sites), profiled AS (SELECT DISTINCT waters_id AS id FROM versions WHERE _valid_to IS NULL)
SELECT id, 'list_only' AS side FROM listed WHERE id NOT IN (SELECT id FROM profiled)
UNION ALL SELECT id, 'profile_only' FROM profiled WHERE id NOT IN (SELECT id FROM listed WHERE id IS NOT NULL)"""


def _site_list_periods(cols: str, where: str = "") -> str:
    """Runs of consecutive accepted site-list loads holding the same ``cols``."""
    return _with(SITE_RECORDS_CTE, SITE_VERSIONS_CTE) + f""", p_present AS (
  SELECT DISTINCT {cols}, s.seq FROM site_records r JOIN site_seq s USING (load_date) {where}),
p_runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY {cols} ORDER BY seq) AS run FROM p_present)
SELECT {cols}, o.lt AS valid_from, c.next_lt AS valid_to
FROM (SELECT {cols}, min(seq) AS open_seq, max(seq) AS last_seq FROM p_runs GROUP BY {cols}, run) v
JOIN site_seq o ON o.seq = v.open_seq JOIN site_seq c ON c.seq = v.last_seq"""


ADVISORY_LEVEL_HISTORY_SQL = _site_list_periods("id, advisory_level")

DISSUASION_PERIODS_SQL = _site_list_periods("id, dissuasion_type, dissuasion_issued_at",
                                            "WHERE dissuasion_type IS NOT NULL")

FORECAST_VS_OBSERVED_SQL = _with(*_FACT, FORECASTS_CTE) + f""", site_day AS (
  SELECT id, sample_date, count(*) FILTER (WHERE has_algae_data) AS n_algae, count(*) FILTER (WHERE is_bloom) AS n_blooms,
    count(*) FILTER (WHERE has_bacteria_data) AS n_bacteria, count(*) FILTER (WHERE is_bacteria_fail) AS n_fails
  FROM fact GROUP BY id, sample_date),
fo AS (
  SELECT f.algae_risk, f.bacteria_risk, coalesce(d.n_algae, 0) AS na, coalesce(d.n_blooms, 0) AS nb,
    coalesce(d.n_bacteria, 0) AS nc, coalesce(d.n_fails, 0) AS nf
  FROM forecasts f LEFT JOIN site_day d ON d.id = f.waters_id AND d.sample_date = f.forecast_date),
fo_long AS (
  SELECT 'algae' AS indicator, algae_risk AS risk_level, na AS ns, nb AS ne FROM fo
  UNION ALL SELECT 'bacteria', bacteria_risk, nc, nf FROM fo)
SELECT indicator, risk_level, count(*) AS n_forecasts, count(*) FILTER (WHERE ns > 0) AS n_forecasts_observed,
  sum(ns) AS n_samples, sum(ne) AS n_events, {_rate("sum(ne)", "sum(ns)", 2)} AS event_rate_pct
FROM fo_long GROUP BY indicator, risk_level"""
