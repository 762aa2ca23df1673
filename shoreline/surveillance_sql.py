"""The surveillance queries restated in DuckDB SQL, like those in :mod:`shoreline.duckdb_sql`.

They compare every pair where the Spark plans search, so they suit small tables.
"""

from __future__ import annotations

from shoreline.duckdb_sql import DIM_CTE, FACT_CTE, PROFILE_VERSIONS_CTE, RESULT_DECISIONS_CTE, SITE_RECORDS_CTE, SITE_VERSIONS_CTE

_FACT = f"WITH {RESULT_DECISIONS_CTE},{FACT_CTE}"
_FACT_AND_DIM = f"{_FACT},{PROFILE_VERSIONS_CTE},{DIM_CTE}"
_ALL_VERSIONS_CTE = DIM_CTE.replace("WHERE _valid_to IS NULL", "").replace("r._load_id,", "r._valid_from, r._valid_to,")
_MEASURED = ("algal_id, escherichia_coli_assess_id, escherichia_coli_count, escherichia_coli_prefix, intestinal_enterococci_assess_id, "
             "intestinal_enterococci_count, intestinal_enterococci_prefix, water_temp, comment")
_LOWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in _MEASURED.split(", "))

_PLACES_CTE = "places AS (SELECT id, radians(latitude) AS lat, radians(longitude) AS lon FROM dim WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
_KM = "2 * 6371 * asin(sqrt(least(1, pow(sin((q.lat - p.lat) / 2), 2) + cos(p.lat) * cos(q.lat) * pow(sin((q.lon - p.lon) / 2), 2))))"

SAMPLES_WITH_PROFILE_SQL = f"""{_FACT},{PROFILE_VERSIONS_CTE},{_ALL_VERSIONS_CTE},
samples AS (SELECT row_number() OVER () AS k, * FROM fact),
firsts AS (SELECT id, min(_valid_from) AS first_from FROM dim GROUP BY id),
valid AS (SELECT s.k, 'valid' AS match, d.* FROM samples s JOIN dim d ON d.id = s.id AND d._valid_from <= s.taken_at AND (d._valid_to IS NULL OR s.taken_at < d._valid_to)),
early AS (SELECT s.k, 'first_known' AS match, d.* FROM samples s JOIN firsts f ON f.id = s.id AND s.taken_at < f.first_from JOIN dim d ON d.id = s.id AND d._valid_from = f.first_from),
matched AS (SELECT * FROM valid UNION ALL SELECT * FROM early)
SELECT s.id, s.taken_at, s.is_bloom, s.is_bacteria_fail, coalesce(m.match, 'none') AS match, m._valid_from AS profile_valid_from,
       m.name, m.water_type_status_code, m.quality_status_code, m.municipality, m.nuts2_name
FROM samples s LEFT JOIN matched m ON m.k = s.k"""

ADVICE_AFTER_ADVERSE_SAMPLES_SQL = f"""{_FACT},{SITE_RECORDS_CTE},{SITE_VERSIONS_CTE},
lists AS (SELECT load_date, min(fetched_at) AS list_at FROM site_records JOIN site_load_checks USING (load_date) WHERE n_bad_records = 0 GROUP BY load_date),
adverse AS (
  SELECT id, taken_at, bool_or(coalesce(is_bloom, false)) AS is_bloom, bool_or(coalesce(is_bacteria_fail, false)) AS is_bacteria_fail
  FROM fact WHERE is_bloom OR is_bacteria_fail GROUP BY id, taken_at),
next_list AS (SELECT a.*, (SELECT min(list_at) FROM lists WHERE list_at >= a.taken_at) AS list_at FROM adverse a WHERE a.taken_at >= (SELECT min(list_at) FROM lists))
SELECT n.id, n.taken_at, n.is_bloom, n.is_bacteria_fail, n.list_at, count(r.id) > 0 AS is_listed, bool_or(r.dissuasion_type IS NOT NULL) FILTER (WHERE r.id IS NOT NULL) AS is_advised
FROM next_list n JOIN lists l USING (list_at) LEFT JOIN site_records r ON r.id = n.id AND r.load_date = l.load_date
GROUP BY n.id, n.taken_at, n.is_bloom, n.is_bacteria_fail, n.list_at"""

ADVERSE_EPISODES_SQL = f"""{_FACT},
rows_of AS (
  SELECT id, 'algae' AS indicator, sample_year, taken_at, coalesce(is_bloom, false) AS bad FROM fact WHERE has_algae_data
  UNION ALL SELECT id, 'bacteria', sample_year, taken_at, coalesce(is_bacteria_fail, false) FROM fact WHERE has_bacteria_data),
samplings AS (SELECT id, indicator, sample_year, taken_at, bool_or(bad) AS bad FROM rows_of GROUP BY ALL),
clean AS (SELECT * FROM samplings WHERE NOT bad),
ends AS (SELECT s.*, (SELECT min(taken_at) FROM clean c WHERE c.id = s.id AND c.indicator = s.indicator AND c.sample_year = s.sample_year AND c.taken_at > s.taken_at) AS cleared_at
         FROM samplings s WHERE bad)
SELECT id, indicator, sample_year, min(taken_at) AS started_at, max(taken_at) AS last_adverse_at, cleared_at, count(*) AS n_samplings
FROM ends GROUP BY id, indicator, sample_year, cleared_at"""

NEAREST_CLEAN_SITES_SQL = f"""{_FACT_AND_DIM},
latest AS (SELECT f.* FROM fact f JOIN (SELECT id, max(taken_at) AS taken_at FROM fact GROUP BY id) USING (id, taken_at)),
states AS (SELECT id, taken_at, bool_or(coalesce(is_bloom, false) OR coalesce(is_bacteria_fail, false)) AS bad,
                  bool_or(coalesce(has_algae_data, false) OR coalesce(has_bacteria_data, false)) AS known FROM latest GROUP BY id, taken_at),
{_PLACES_CTE},
pairs AS (
  SELECT a.id, a.taken_at, c.id AS clean_id, min({_KM}) AS distance_km
  FROM states a JOIN places p ON p.id = a.id JOIN states c ON c.known AND NOT c.bad JOIN places q ON q.id = c.id WHERE a.bad GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, clean_id) AS n FROM pairs)
SELECT id, taken_at, CAST(n AS INTEGER) AS nearest_rank, clean_id, distance_km FROM ranked WHERE n <= 3"""

TRACE_BLOOM_OUTBREAKS_SQL = f"""{_FACT_AND_DIM.replace("WITH", "WITH RECURSIVE", 1)},
{_PLACES_CTE},
blooms AS (SELECT DISTINCT id, taken_at FROM fact WHERE is_bloom),
near AS (SELECT p.id, q.id AS other FROM places p, places q WHERE {_KM} <= 20 UNION SELECT id, id FROM blooms),
links AS (SELECT a.id, a.taken_at, b.id AS other, b.taken_at AS other_at FROM blooms a JOIN near n ON n.id = a.id
          JOIN blooms b ON b.id = n.other AND b.taken_at BETWEEN a.taken_at - INTERVAL 168 HOUR AND a.taken_at + INTERVAL 168 HOUR),
reach AS (SELECT id, taken_at, id AS site, taken_at AS since FROM blooms
          UNION SELECT l.other, l.other_at, r.site, r.since FROM reach r JOIN links l ON l.id = r.id AND l.taken_at = r.taken_at),
named AS (SELECT id, taken_at, since, site FROM reach QUALIFY row_number() OVER (PARTITION BY id, taken_at ORDER BY since, site) = 1)
SELECT since AS outbreak_started_at, site AS outbreak_site_id, id, min(taken_at) AS first_bloom_at, max(taken_at) AS last_bloom_at,
       count(*) AS n_samplings, count(*) OVER (PARTITION BY since, site) AS n_sites
FROM named GROUP BY since, site, id"""

ASSESS_WATER_QUALITY_SQL = f"""{_FACT_AND_DIM},
sites AS (SELECT id, bool_or(coalesce(water_type_status_code IN ('sea', 'delta'), false)) AS coastal FROM dim GROUP BY id),
own AS (SELECT f.*, coastal FROM fact f JOIN sites USING (id)),
years AS (SELECT DISTINCT id, coastal, sample_year AS assessment_year FROM own),
logs AS (
  SELECT y.*, log10(greatest(o.ecoli_count, 1)) AS e, log10(greatest(o.enterococci_count, 1)) AS i, o.ecoli_count IS NOT NULL AS has_e, o.enterococci_count IS NOT NULL AS has_i
  FROM years y JOIN own o ON o.id = y.id AND o.sample_year BETWEEN y.assessment_year - 3 AND y.assessment_year),
stats AS (
  SELECT id, coastal, assessment_year, count(*) FILTER (has_e) AS n_ecoli, count(*) FILTER (has_i) AS n_enterococci,
    avg(e) FILTER (has_e) AS em, stddev_samp(e) FILTER (has_e) AS es, avg(i) FILTER (has_i) AS im, stddev_samp(i) FILTER (has_i) AS s
  FROM logs GROUP BY ALL),
p AS (SELECT *, pow(10, em + 1.65 * es) AS ecoli_p95, pow(10, em + 1.282 * es) AS ecoli_p90, pow(10, im + 1.65 * s) AS enterococci_p95, pow(10, im + 1.282 * s) AS enterococci_p90 FROM stats),
classes AS (
  SELECT *, CASE WHEN ecoli_p95 <= if(coastal, 250, 500) THEN 1 WHEN ecoli_p95 <= if(coastal, 500, 1000) THEN 2 WHEN ecoli_p90 <= if(coastal, 500, 900) THEN 3 ELSE 4 END AS ec,
    CASE WHEN enterococci_p95 <= if(coastal, 100, 200) THEN 1 WHEN enterococci_p95 <= if(coastal, 200, 400) THEN 2 WHEN enterococci_p90 <= if(coastal, 185, 330) THEN 3 ELSE 4 END AS ic FROM p)
SELECT id, assessment_year, n_ecoli, n_enterococci, ecoli_p95, ecoli_p90, enterococci_p95, enterococci_p90,
  CASE WHEN n_ecoli < 16 OR n_enterococci < 16 THEN 'insufficient_data' ELSE ['excellent', 'good', 'satisfactory', 'poor'][greatest(ec, ic)] END AS quality_status_code
FROM classes"""

RECONCILE_RESULTS_SQL = f"""WITH {RESULT_DECISIONS_CTE},
valid AS (SELECT waters_id, ts AS taken_at, {_MEASURED}, fetched_at FROM parsed WHERE ts IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY waters_id, taken_at ORDER BY fetched_at DESC, {_LOWEST_FIRST}) AS n FROM valid),
contents AS (SELECT waters_id, taken_at, count(*) AS n_contents FROM (SELECT DISTINCT waters_id, taken_at, {_MEASURED} FROM valid) GROUP BY ALL),
counts AS (SELECT waters_id, taken_at, count(*) AS n_deliveries, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at FROM valid GROUP BY ALL)
SELECT waters_id, taken_at, {_MEASURED}, n_deliveries, n_contents, first_fetched_at, last_fetched_at,
  NOT EXISTS (SELECT 1 FROM stored s WHERE s.waters_id = r.waters_id AND s.taken_at = r.taken_at) AS is_restored
FROM ranked r JOIN contents USING (waters_id, taken_at) JOIN counts USING (waters_id, taken_at) WHERE n = 1"""

SITE_ALERTS_SQL = f"""{_FACT},
known AS (SELECT _load_id AS load_id, id, taken_at, coalesce(is_bloom, false) OR coalesce(is_bacteria_fail, false) AS bad FROM fact WHERE has_algae_data OR has_bacteria_data),
latest AS (SELECT l.load_id, l.id, max(k.taken_at) AS taken_at FROM (SELECT DISTINCT load_id, id FROM known) l JOIN known k ON k.id = l.id AND k.load_id <= l.load_id GROUP BY ALL),
after AS (SELECT l.load_id, l.id, l.taken_at, bool_or(k.bad) AS bad FROM latest l JOIN known k ON k.id = l.id AND k.taken_at = l.taken_at AND k.load_id <= l.load_id GROUP BY ALL),
steps AS (SELECT *, coalesce(lag(bad) OVER (PARTITION BY id ORDER BY load_id), false) AS was_bad FROM after)
SELECT load_id, id, CASE WHEN bad THEN 'adverse' ELSE 'clean' END AS status, taken_at FROM steps WHERE bad <> was_bad"""
