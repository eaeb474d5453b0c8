"""Reference SQL of the reports over stored forecasts."""

from panelcast.plans.scoring_sql import FORECAST_WITH_BOUNDS_SQL
from panelcast.plans.sql_common import ERRORS, FORECASTS, GROWTH, SAMPLES, with_

COMBINED_SCORES_SQL = with_(
    GROWTH + "," + FORECASTS,
    """
, c AS (SELECT entity_id, label, origin_month, max(target_quarter) AS quarter, avg(forecast) AS combined
        FROM fc WHERE model IN ('ADL_bridge', 'RF_bridge') AND label SIMILAR TO 'm[1-6]' GROUP BY 1, 2, 3),
e AS (SELECT label, quarter, combined - growth AS error FROM c JOIN gr USING (entity_id, quarter)
      WHERE combined IS NOT NULL AND NOT isnan(combined) AND growth IS NOT NULL),
s AS (SELECT *, 'all' AS sample FROM e UNION ALL
      SELECT *, 'ex_shock' FROM e WHERE year(quarter) <> 2020 AND quarter <> DATE '2021-01-01'),
m AS (SELECT *, avg(error) OVER (PARTITION BY label, sample) AS mu FROM s)
SELECT 'combined_bridge' AS model, label, sample, count(*) AS n, sqrt(avg(error * error)) AS rmsfe, avg(abs(error)) AS mae,
       CASE WHEN count(*) >= 2 AND var_pop(error) > 0 THEN avg(power(error - mu, 3)) / power(var_pop(error), 1.5) END AS skewness,
       CASE WHEN count(*) >= 2 AND var_pop(error) > 0 THEN avg(power(error - mu, 4)) / power(var_pop(error), 2) - 3 END AS kurtosis
FROM m GROUP BY label, sample""",
)

NOWCAST_TIMELINE_SQL = (
    "WITH wb AS ("
    + FORECAST_WITH_BOUNDS_SQL
    + "), h AS ("
    + with_(GROWTH, "SELECT entity_id, quarter, growth FROM gr WHERE growth IS NOT NULL")
    + """)
SELECT entity_id, quarter, 'actual' AS model, 'actual' AS label, CAST(NULL AS DATE) AS origin_month, growth AS value,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper FROM h
UNION ALL
(SELECT entity_id, target_quarter, model, label, origin_month, forecast, lower, upper FROM wb
 WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.entity_id = wb.entity_id AND h.quarter >= wb.target_quarter)
 QUALIFY row_number() OVER (PARTITION BY entity_id, target_quarter, model, label ORDER BY origin_month DESC) = 1)"""
)

WEIGHTED_BY_KIND_SQL = with_(
    GROWTH + "," + FORECASTS,
    """
SELECT kind, model, label, origin_month, target_quarter, count(*) AS n_entities,
       sum(weight * forecast) / sum(weight) AS forecast,
       sum(weight * growth) / sum(weight) FILTER (WHERE growth IS NOT NULL) AS actual
FROM fc JOIN entities USING (entity_id) LEFT JOIN gr ON gr.entity_id = fc.entity_id AND gr.quarter = fc.target_quarter
WHERE forecast IS NOT NULL AND NOT isnan(forecast) AND weight > 0 AND isfinite(weight)
GROUP BY 1, 2, 3, 4, 5""",
)

ACCURACY_BY_LEVEL_SQL = with_(
    SAMPLES,
    """
, k AS (SELECT es.*, entities.kind, year(target_quarter) AS y FROM es LEFT JOIN entities USING (entity_id) WHERE NOT isnan(error)),
l AS (SELECT 'entity' AS level, kind, entity_id, y, model, label, sample, error FROM k
      UNION ALL SELECT 'kind', kind, NULL, y, model, label, sample, error FROM k
      UNION ALL SELECT 'all', NULL, NULL, y, model, label, sample, error FROM k),
t AS (SELECT level, kind, entity_id, y AS year, model, label, sample, error FROM l
      UNION ALL SELECT level, kind, entity_id, NULL, model, label, sample, error FROM l),
m AS (SELECT *, avg(error) OVER (PARTITION BY level, kind, entity_id, year, model, label, sample) AS mu FROM t)
SELECT level, kind, entity_id, year, model, label, sample, count(*) AS n, sqrt(avg(error * error)) AS rmsfe, avg(abs(error)) AS mae,
       CASE WHEN count(*) >= 3 AND var_pop(error) > 0 THEN avg(power(error - mu, 3)) / power(var_pop(error), 1.5) END AS skewness,
       CASE WHEN count(*) >= 3 AND var_pop(error) > 0 THEN avg(power(error - mu, 4)) / power(var_pop(error), 2) - 3 END AS kurtosis
FROM m GROUP BY 1, 2, 3, 4, 5, 6, 7""",
)

# Pairs every error with all earlier ones, which only a test can afford.
INTERVAL_COVERAGE_SQL = with_(
    SAMPLES,
    """
, r AS (SELECT *, row_number() OVER () AS i FROM es),
p AS (SELECT a.i, any_value(a.model) AS model, any_value(a.label) AS label, any_value(a.sample) AS sample,
             any_value(a.error) AS error, count(*) AS n, list(b.error) AS past, avg(b.error) AS mu, var_pop(b.error) AS m2, avg(b.error * b.error) AS r2
      FROM r a JOIN r b ON a.model = b.model AND a.label = b.label AND a.sample = b.sample
       AND b.target_quarter <= date_trunc('quarter', a.origin_month) - INTERVAL 6 MONTH
      GROUP BY a.i),
q AS (SELECT *, sqrt(r2) AS rmsfe, list_aggregate(list_transform(past, lambda x: power(x - mu, 3)), 'avg') / power(m2, 1.5) AS s,
             list_aggregate(list_transform(past, lambda x: power(x - mu, 4)), 'avg') / power(m2, 2) - 3 AS k
      FROM p WHERE n >= 2 AND m2 > 0),
z AS (SELECT CAST(1.959963984540054 AS DOUBLE) AS z),
u AS (SELECT q.*, rmsfe * (z + (z*z - 1) * s / 6 + (z*z*z - 3*z) * k / 24 - (2*z*z*z - 5*z) * s * s / 36) AS ub FROM q, z)
SELECT model, label, sample, count(*) AS n, avg(CASE WHEN abs(error) <= ub THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(ub) AS mean_ub, count(*) FILTER (WHERE ub < 0) AS n_inverted
FROM u GROUP BY 1, 2, 3""",
)
