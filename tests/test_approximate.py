"""Approximate queries stay within their stated error."""

import math

from shoreline import duckdb_sql as sql
from shoreline import queries as q
from support import data_dir, duck_rows

OBSERVED_WEEKS_SQL = sql._with(*sql._SAMPLES) + """SELECT nuts2_name, water_type_status_code,
  list(sample_week ORDER BY sample_week) AS weeks FROM observed GROUP BY 1, 2"""


def test_approx_site_counts_within_error(spark):
    landing = data_dir("sf0.01")
    approx = {(r.nuts2_name, r.water_type_status_code, r.sample_week): r
              for r in q.approx_weekly_site_counts(spark, landing).collect()}
    exact = {(r.nuts2_name, r.water_type_status_code, r.sample_week): r
             for r in q.weekly_counts_unfiltered(spark, landing).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k].approx_locations - exact[k].n_locations) / exact[k].n_locations for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    _, rows = duck_rows(sql.WEEKLY_COUNTS_UNFILTERED_SQL.replace(
        "count(*) FILTER (WHERE has_algae_data) AS algae_samples", "count(*) AS n_obs, 0 AS algae_samples"), landing)
    n_obs = {(r[0], r[1], r[2]): r[3] for r in rows}
    assert all(approx[k].n_samples == n_obs[k] for k in approx)


def test_approx_season_bounds_within_rank_error(spark):
    landing = data_dir("sf0.01")
    exact = {(r.nuts2_name, r.water_type_status_code): r for r in q.effective_season_bounds(spark, landing).collect()}
    approx = {(r.nuts2_name, r.water_type_status_code): r for r in q.approx_season_bounds(spark, landing).collect()}
    assert exact.keys() == approx.keys()
    _, rows = duck_rows(OBSERVED_WEEKS_SQL, landing)
    weeks = {(r[0], r[1]): r[2] for r in rows}
    for key, a in approx.items():
        w, n = weeks[key], len(weeks[key])
        assert a.n_samples == n

        def allowed(p):
            r = p * (n - 1) + 1
            lo, hi = max(1, math.floor(r - 0.01 * n)), min(n, math.ceil(r + 0.01 * n))
            return w[lo - 1], w[hi - 1]
        lo, hi = allowed(0.1)
        assert lo <= a.effective_start_week <= hi, key
        e = exact[key]
        if a.effective_end_week != e.effective_end_week:
            lo, hi = allowed(0.9)
            assert lo + 1 <= a.effective_end_week <= max(hi + 1, e.effective_end_week), key
