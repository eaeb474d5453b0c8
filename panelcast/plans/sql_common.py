"""SQL building blocks shared by the reference queries of the jobs.

The reference queries restate each job's result in plain SQL over the input tables
registered as views under their names; tests compare a job with its query.
"""

# Catalog with normalised code, frequency and rule.
CATALOG = """
cat AS (
  SELECT upper(trim(series_id)) AS series_id, name, upper(trim(frequency)) AS frequency,
         coalesce(lower(trim(agg_rule)), 'mean') AS rule, diff_order, ar_lag, release_lag,
         coalesce(ffill, false) AS ffill, coalesce(is_target, false) AS is_target
  FROM series_catalog)"""

# Valid observation rows joined to the catalog.
VALID = CATALOG + """,
valid AS (
  SELECT o.entity_id, upper(trim(o.series_id)) AS series_id, o.date, o.value, o.released_at, o.source,
         c.name, c.frequency, c.rule, c.diff_order, c.ar_lag, c.release_lag, c.ffill, c.is_target
  FROM observations o JOIN cat c ON upper(trim(o.series_id)) = c.series_id
  WHERE o.value IS NOT NULL AND NOT isnan(o.value) AND o.value <> -999999
    AND o.date BETWEEN DATE '1994-01-01' AND DATE '2024-12-31')"""

# Current value per key: latest release, ties to the larger value.
CURRENT = VALID + """,
cur AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY entity_id, series_id, date ORDER BY released_at DESC, value DESC) = 1)"""

# One value per key and month: the earliest date in the month.
MONTHLY = CURRENT + """,
mon AS (
  SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM cur
  QUALIFY row_number() OVER (PARTITION BY entity_id, series_id, date_trunc('month', date) ORDER BY date) = 1)"""

# Target levels per quarter and annualised log growth.
GROWTH = CURRENT + """,
lv AS (
  SELECT entity_id, CAST(date_trunc('quarter', date) AS DATE) AS quarter, arg_max(value, date) AS level
  FROM cur WHERE is_target GROUP BY 1, 2),
gr AS (
  SELECT entity_id, quarter, level,
         CASE WHEN level > 0 AND lag(level) OVER w > 0
              THEN 400 * (ln(level) - ln(lag(level) OVER w)) END AS growth
  FROM lv WINDOW w AS (PARTITION BY entity_id ORDER BY quarter))"""

# Current forecasts: latest run, ties to the smaller id.
FORECASTS = """
fc AS (
  SELECT * FROM forecast_archive
  QUALIFY row_number() OVER (PARTITION BY entity_id, model, label, origin_month
                             ORDER BY run_at DESC, forecast_id ASC, forecast ASC NULLS LAST) = 1)"""

# Per-row errors of current forecasts against actual growth.
ERRORS = GROWTH + "," + FORECASTS + """,
err AS (
  SELECT f.entity_id, f.model, f.label, f.origin_month, f.target_quarter, f.forecast,
         g.growth AS actual, f.forecast - g.growth AS error
  FROM fc f JOIN gr g ON f.entity_id = g.entity_id AND f.target_quarter = g.quarter
  WHERE f.forecast IS NOT NULL AND g.growth IS NOT NULL)"""

# Errors tagged with sample 'all' and, outside the shock window, 'ex_shock'.
SAMPLES = ERRORS + """,
es AS (
  SELECT *, 'all' AS sample FROM err
  UNION ALL
  SELECT *, 'ex_shock' AS sample FROM err
  WHERE year(target_quarter) <> 2020 AND target_quarter <> DATE '2021-01-01')"""

# Population moments of the errors per model, label and sample.
MOMENTS = SAMPLES + """,
mo AS (
  SELECT model, label, sample, count(*) AS n, sqrt(avg(error * error)) AS rmsfe, avg(abs(error)) AS mae,
         var_pop(error) AS m2,
         avg(power(error - mu, 3)) AS m3, avg(power(error - mu, 4)) AS m4
  FROM (SELECT *, avg(error) OVER (PARTITION BY model, label, sample) AS mu FROM es)
  GROUP BY 1, 2, 3),
mom AS (
  SELECT model, label, sample, n, rmsfe, mae,
         CASE WHEN n >= 2 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
         CASE WHEN n >= 2 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
  FROM mo)"""


def with_(ctes: str, body: str) -> str:
    """A full query from CTE text and a final SELECT."""
    return "WITH " + ctes.strip() + "\n" + body.strip()
