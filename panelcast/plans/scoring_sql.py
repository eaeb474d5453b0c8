"""Reference SQL of the forecast scoring jobs."""

from panelcast.plans.sql_common import ERRORS, FORECASTS, GROWTH, MOMENTS, SAMPLES, with_

LATEST_FORECASTS_SQL = with_(
    FORECASTS,
    """
, n AS (SELECT entity_id, model, label, origin_month, count(DISTINCT forecast_id) AS n_runs
        FROM forecast_archive GROUP BY 1, 2, 3, 4)
SELECT fc.entity_id, fc.model, fc.label, fc.origin_month, fc.target_quarter, fc.forecast, fc.run_at, n.n_runs
FROM fc JOIN n USING (entity_id, model, label, origin_month)""",
)

FORECAST_ERRORS_SQL = with_(ERRORS, "SELECT * FROM err")

SHOCK_EXCLUSION_SQL = with_(
    FORECASTS,
    """
SELECT entity_id, model, label, origin_month, target_quarter, forecast FROM fc
WHERE target_quarter IS NULL OR (year(target_quarter) <> 2020 AND target_quarter <> DATE '2021-01-01')""",
)

RMSFE_MAE_SQL = with_(MOMENTS, "SELECT model, label, sample, n, rmsfe, mae FROM mom")

ERROR_MOMENTS_SQL = with_(MOMENTS, "SELECT model, label, sample, n, skewness, kurtosis FROM mom")

# The pooled metric table behind the exported CSV files.
EXPORT_METRICS_SQL = with_(MOMENTS, "SELECT model, label, sample, n, rmsfe, mae, skewness, kurtosis FROM mom")

BACKTEST_SCORING_SQL = with_(
    SAMPLES,
    """
, mo AS (
  SELECT entity_id, model, label, sample, count(*) AS n, sqrt(avg(error * error)) AS rmsfe, avg(abs(error)) AS mae,
         var_pop(error) AS m2, avg(power(error - mu, 3)) AS m3, avg(power(error - mu, 4)) AS m4
  FROM (SELECT *, avg(error) OVER (PARTITION BY entity_id, model, label, sample) AS mu FROM es)
  GROUP BY 1, 2, 3, 4)
SELECT entity_id, model, label, sample, n, rmsfe, mae,
       CASE WHEN n >= 2 AND m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN n >= 2 AND m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM mo""",
)

COMBINED_FORECAST_SQL = with_(
    FORECASTS,
    """
SELECT entity_id, 'combined_bridge' AS model, label, origin_month, max(target_quarter) AS target_quarter,
       avg(forecast) AS combined
FROM fc WHERE model IN ('ADL_bridge', 'RF_bridge') AND label IN ('m1', 'm2', 'm3', 'm4', 'm5', 'm6')
GROUP BY entity_id, label, origin_month""",
)

DIRECTIONAL_ACCURACY_SQL = with_(
    ERRORS,
    """
SELECT model, label, count(*) AS n, avg(CASE WHEN sign(forecast) = sign(actual) THEN 1.0 ELSE 0.0 END) AS direction,
       count(*) FILTER (WHERE actual < 0) AS n_down,
       avg(CASE WHEN sign(forecast) = sign(actual) THEN 1.0 ELSE 0.0 END) FILTER (WHERE actual < 0) AS downturn
FROM err GROUP BY 1, 2""",
)

ERROR_HISTOGRAM_SQL = with_(
    ERRORS,
    """
, r AS (SELECT model, label, min(error) AS lo, max(error) AS hi FROM err GROUP BY 1, 2),
b AS (SELECT e.model, e.label, r.lo, (r.hi - r.lo) / 30 AS width,
        CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((e.error - r.lo) / ((r.hi - r.lo) / 30)) + 1, 30) END AS INTEGER) AS bin
      FROM err e JOIN r USING (model, label))
SELECT model, label, bin, lo + (bin - 1) * width AS bin_lo, lo + (bin - 1) * width + width AS bin_hi, count(*) AS count
FROM b GROUP BY model, label, bin, lo, width""",
)

CORNISH_FISHER_SQL = with_(
    MOMENTS,
    """
, z AS (SELECT CAST(1.959963984540054 AS DOUBLE) AS z)
SELECT model, label, sample, rmsfe, skewness, kurtosis,
       z + (z*z - 1) * skewness / 6 + (z*z*z - 3*z) * kurtosis / 24 - (2*z*z*z - 5*z) * skewness * skewness / 36 AS adj,
       rmsfe * (z + (z*z - 1) * skewness / 6 + (z*z*z - 3*z) * kurtosis / 24 - (2*z*z*z - 5*z) * skewness * skewness / 36) AS ub,
       -rmsfe * (z + (z*z - 1) * skewness / 6 + (z*z*z - 3*z) * kurtosis / 24 - (2*z*z*z - 5*z) * skewness * skewness / 36) AS lb
FROM mom, z""",
)

FORECAST_WITH_BOUNDS_SQL = with_(
    MOMENTS,
    """
, z AS (SELECT CAST(1.959963984540054 AS DOUBLE) AS z),
b AS (SELECT model, label,
        rmsfe * (z + (z*z - 1) * skewness / 6 + (z*z*z - 3*z) * kurtosis / 24 - (2*z*z*z - 5*z) * skewness * skewness / 36) AS ub
      FROM mom, z WHERE sample = 'ex_shock'),
o AS (SELECT f.* FROM fc f WHERE f.forecast IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM gr g WHERE g.entity_id = f.entity_id AND g.quarter = f.target_quarter AND g.growth IS NOT NULL))
SELECT o.entity_id, o.model, o.label, o.origin_month, o.target_quarter, o.forecast,
       o.forecast - b.ub AS lower, o.forecast + b.ub AS upper
FROM o LEFT JOIN b USING (model, label)""",
)

_WIDE = [
    ("AR", "h1"), ("AR", "h2"), ("RF", "h1"), ("RF", "h2"),
    *[("ADL_bridge", f"m{i}") for i in range(1, 7)],
    *[("RF_bridge", f"m{i}") for i in range(1, 7)],
]

METRICS_WIDE_SQL = with_(
    SAMPLES,
    "SELECT entity_id, sample, "
    + ", ".join(
        f"sqrt(avg(error * error) FILTER (WHERE model = '{m}' AND label = '{lab}')) AS rmsfe_{m.lower()}_{lab}"
        for m, lab in _WIDE
    )
    + " FROM es GROUP BY 1, 2",
)

EVAL_SUBSET_SQL = with_(
    GROWTH + "," + FORECASTS,
    """
, p AS (SELECT entity_id, target_quarter, model, label, arg_max(forecast, origin_month) AS forecast FROM fc
        WHERE (model, label) IN (('AR', 'h1'), ('RF', 'h1'), ('ADL_bridge', 'm3'), ('RF_bridge', 'm3'))
        GROUP BY 1, 2, 3, 4),
w AS (SELECT entity_id, target_quarter,
        max(forecast) FILTER (WHERE model = 'AR') AS ar_h1, max(forecast) FILTER (WHERE model = 'RF') AS rf_h1,
        max(forecast) FILTER (WHERE model = 'ADL_bridge') AS adl_m3, max(forecast) FILTER (WHERE model = 'RF_bridge') AS rfb_m3
      FROM p GROUP BY 1, 2),
j AS (SELECT w.entity_id, w.target_quarter, g.growth AS actual, ar_h1, rf_h1, adl_m3, rfb_m3
      FROM w JOIN gr g ON w.entity_id = g.entity_id AND w.target_quarter = g.quarter
      WHERE g.growth IS NOT NULL AND ar_h1 IS NOT NULL AND rf_h1 IS NOT NULL AND adl_m3 IS NOT NULL AND rfb_m3 IS NOT NULL)
SELECT entity_id, 'all' AS sample, target_quarter, actual, ar_h1, rf_h1, adl_m3, rfb_m3 FROM j
UNION ALL
SELECT entity_id, 'ex_shock', target_quarter, actual, ar_h1, rf_h1, adl_m3, rfb_m3 FROM j
WHERE year(target_quarter) <> 2020 AND target_quarter <> DATE '2021-01-01'""",
)

REVISION_LABELS_SQL = """
WITH a AS (SELECT DISTINCT * FROM forecast_archive),
b AS (SELECT forecast_id, model, label, CAST((month(origin_month) - 1) % 3 + 1 AS INTEGER) AS pos,
        CAST(CASE WHEN target_quarter = date_trunc('quarter', origin_month) THEN 1
             WHEN target_quarter = date_trunc('quarter', origin_month) + INTERVAL 3 MONTH THEN 2 END AS INTEGER) AS step
      FROM a),
c AS (SELECT *, CASE WHEN model IN ('ADL_bridge', 'RF_bridge') THEN 'm' || (pos + 3 * (step - 1))
                     WHEN model IN ('AR', 'RF') AND pos = 3 THEN 'h' || step END AS expected FROM b)
SELECT forecast_id, pos, step, expected, coalesce(label = expected, false) AS ok FROM c"""

FORECAST_LOOKUP_SQL = with_(
    FORECASTS,
    """
, r AS (SELECT DISTINCT entity_id, model, label FROM fc),
h AS (SELECT entity_id, model, label, arg_max(forecast, origin_month) AS f FROM fc
      WHERE target_quarter = DATE '2024-10-01' GROUP BY 1, 2, 3)
SELECT r.entity_id, r.model, r.label, DATE '2024-10-01' AS target_quarter, round_even(h.f, 3) AS value
FROM r LEFT JOIN h USING (entity_id, model, label)""",
)

NOWCAST_COMPARISON_SQL = with_(
    FORECASTS,
    """
, o AS (SELECT entity_id, max(origin_month) AS origin FROM fc GROUP BY 1),
r AS (SELECT o.entity_id, o.origin, CAST(date_trunc('quarter', o.origin) AS DATE) AS quarter, m.model,
        CASE WHEN m.model IN ('AR', 'RF') THEN 'h1' ELSE 'm' || ((month(o.origin) - 1) % 3 + 1) END AS label
      FROM o, (VALUES ('AR'), ('RF'), ('ADL_bridge'), ('RF_bridge')) m(model)),
h AS (SELECT r.entity_id, r.model, arg_max(f.forecast, f.origin_month) AS f FROM r JOIN fc f
        ON f.entity_id = r.entity_id AND f.model = r.model AND f.label = r.label AND f.target_quarter = r.quarter
       AND f.origin_month <= r.origin AND f.origin_month >= r.quarter GROUP BY 1, 2)
SELECT r.entity_id, r.model, r.quarter, r.label, round_even(h.f, 3) AS forecast
FROM r LEFT JOIN h USING (entity_id, model)""",
)

BRIDGE_GAIN_SQL = with_(
    ERRORS,
    """
, e AS (SELECT * FROM err WHERE year(target_quarter) <> 2020 AND target_quarter <> DATE '2021-01-01'),
g AS (SELECT entity_id,
        sqrt(avg(error * error) FILTER (WHERE model = 'AR' AND label = 'h1')) AS rmsfe_ar,
        sqrt(avg(error * error) FILTER (WHERE model = 'ADL_bridge' AND label = 'm3')) AS rmsfe_bridge FROM e GROUP BY 1),
k AS (SELECT *, 1 - rmsfe_bridge / rmsfe_ar AS gain FROM g
      WHERE rmsfe_ar IS NOT NULL AND rmsfe_bridge IS NOT NULL AND rmsfe_ar <> 0)
SELECT k.entity_id, trim(en.name) AS name, rmsfe_ar, rmsfe_bridge, gain,
       CAST(dense_rank() OVER (ORDER BY gain DESC) AS INTEGER) AS rank
FROM k LEFT JOIN entities en USING (entity_id)""",
)

LEVEL_REBUILD_SQL = with_(
    GROWTH + "," + FORECASTS,
    """
, l AS (SELECT entity_id, arg_max(quarter, quarter) AS q0, arg_max(level, quarter) AS L FROM lv GROUP BY 1),
a AS (SELECT * FROM fc WHERE model = 'ADL_bridge'),
o AS (SELECT entity_id, max(origin_month) AS origin FROM a GROUP BY 1),
p AS (SELECT a.entity_id, a.target_quarter, a.label, a.forecast, l.L FROM a JOIN o USING (entity_id) JOIN l USING (entity_id)
      WHERE a.origin_month = o.origin AND a.forecast IS NOT NULL AND a.target_quarter > l.q0)
SELECT entity_id, target_quarter, forecast AS growth,
       L * exp(sum(forecast) OVER (PARTITION BY entity_id ORDER BY target_quarter, label
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 400) AS level
FROM p""",
)

REVISIONS_BY_QUARTER_SQL = with_(
    GROWTH + "," + FORECASTS,
    """
, p AS (SELECT entity_id, target_quarter, model, label, arg_max(forecast, origin_month) AS forecast FROM fc GROUP BY 1, 2, 3, 4),
r AS (SELECT entity_id, target_quarter, model,
        list_sort(list({'label': label, 'forecast': forecast}) FILTER (WHERE forecast IS NOT NULL)) AS revisions
      FROM p GROUP BY 1, 2, 3)
SELECT r.entity_id, r.target_quarter, r.model, g.growth AS actual, coalesce(r.revisions, []) AS revisions
FROM r LEFT JOIN gr g ON r.entity_id = g.entity_id AND r.target_quarter = g.quarter""",
)
