"""Reference SQL of the monthly, quarterly and transform jobs."""

from panelcast.plans.sql_common import CURRENT, GROWTH, MONTHLY, with_

FIRST_OBS_SQL = with_(
    CURRENT,
    """
SELECT entity_id, series_id, CAST(date_trunc('month', date) AS DATE) AS month, min(date) AS first_date,
       arg_min(value, date) AS value, count(DISTINCT date) AS n_obs
FROM cur WHERE frequency IN ('D', 'W') GROUP BY 1, 2, 3""",
)

MONTHLY_PANEL_SQL = with_(MONTHLY, "SELECT entity_id, name, month, value FROM mon")

SPREAD_SQL = with_(
    MONTHLY,
    """
SELECT a.entity_id, a.month, a.value - b.value AS spread
FROM mon a JOIN mon b ON a.entity_id = b.entity_id AND a.month = b.month
WHERE a.series_id = 'CRPA' AND b.series_id = 'CRPB'""",
)

# Quarterly aggregates on each key's quarter spine.
QUARTERLY = MONTHLY + """,
qa AS (SELECT entity_id, series_id, any_value(rule) AS rule, CAST(date_trunc('quarter', month) AS DATE) AS quarter,
              sum(value) AS s, avg(value) AS a, count(value) AS n
       FROM mon WHERE frequency IS NULL OR frequency = 'M' GROUP BY 1, 2, 4),
qb AS (SELECT entity_id, series_id, any_value(rule) AS rule, min(quarter) AS q0, max(quarter) AS q1 FROM qa GROUP BY 1, 2),
qs AS (SELECT entity_id, series_id, rule, CAST(unnest(generate_series(q0, q1, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM qb),
qv AS (SELECT qs.entity_id, qs.series_id, qs.quarter, qs.rule,
              CASE WHEN qs.rule = 'sum' THEN coalesce(qa.s, 0.0) ELSE qa.a END AS value, coalesce(qa.n, 0) AS n_months
       FROM qs LEFT JOIN qa USING (entity_id, series_id, quarter))"""

QUARTERLY_AGGREGATE_SQL = with_(QUARTERLY, "SELECT entity_id, series_id, quarter, rule, value, n_months FROM qv")

LAG_FEATURES_SQL = with_(
    QUARTERLY,
    """
SELECT entity_id, series_id, quarter, value,
       lag(value, 1) OVER w AS lag1, lag(value, 2) OVER w AS lag2, lag(value, 3) OVER w AS lag3, lag(value, 4) OVER w AS lag4
FROM qv WINDOW w AS (PARTITION BY entity_id, series_id ORDER BY quarter)""",
)

ZSCORE_SQL = with_(
    QUARTERLY,
    """
SELECT entity_id, series_id, quarter, value,
       CASE WHEN value IS NOT NULL AND count(value) OVER w >= 2 AND stddev_samp(value) OVER w > 0
            THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w END AS z
FROM qv WINDOW w AS (PARTITION BY entity_id, series_id)""",
)

LAST_TARGET_SQL = with_(
    """
cat AS (SELECT upper(trim(series_id)) AS series_id FROM series_catalog WHERE is_target),
t AS (SELECT o.entity_id, o.date,
             CASE WHEN o.value IS NULL OR isnan(o.value) OR o.value = -999999 THEN NULL ELSE o.value END AS value, o.released_at
      FROM observations o JOIN cat c ON upper(trim(o.series_id)) = c.series_id
      WHERE o.date BETWEEN DATE '1994-01-01' AND DATE '2024-12-31'),
cur AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY entity_id, date ORDER BY released_at DESC, value DESC NULLS LAST) = 1),
q AS (SELECT entity_id, CAST(date_trunc('quarter', date) AS DATE) AS quarter,
             arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS level FROM cur GROUP BY 1, 2),
b AS (SELECT entity_id, min(quarter) AS q0, max(quarter) AS q1 FROM q GROUP BY 1),
s AS (SELECT entity_id, CAST(unnest(generate_series(q0, q1, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM b)""",
    "SELECT s.entity_id, s.quarter, q.level FROM s LEFT JOIN q USING (entity_id, quarter)",
)

LOG_GROWTH_SQL = with_(GROWTH, "SELECT entity_id, quarter, level, growth FROM gr")

NEWEST_K_EXCLUDED_SQL = with_(
    GROWTH,
    "SELECT entity_id, quarter, level FROM lv QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY quarter DESC) > 21",
)

DIFFERENCE_SQL = with_(
    MONTHLY,
    """
, m AS (SELECT * FROM mon WHERE frequency IS NULL OR frequency = 'M'),
b AS (SELECT entity_id, series_id, any_value(diff_order) AS d, min(month) AS m0, max(month) AS m1 FROM m GROUP BY 1, 2),
s AS (SELECT entity_id, series_id, d, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
g AS (SELECT s.*, m.value FROM s LEFT JOIN m USING (entity_id, series_id, month))
SELECT entity_id, series_id, month, value, CAST(d AS INTEGER) AS diff_order,
       CASE d WHEN 0 THEN value WHEN 1 THEN value - lag(value, 1) OVER w
              WHEN 2 THEN value - 2 * lag(value, 1) OVER w + lag(value, 2) OVER w END AS diffed
FROM g WINDOW w AS (PARTITION BY entity_id, series_id ORDER BY month)""",
)

QUARTERLY_LAG_MONTHLY_SQL = with_(
    GROWTH,
    """
, b AS (SELECT entity_id, min(quarter) AS q0, max(quarter) AS q1 FROM gr GROUP BY 1),
s AS (SELECT entity_id, CAST(unnest(generate_series(q0, q1 + INTERVAL 2 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
g AS (SELECT s.entity_id, s.month, gr.growth FROM s LEFT JOIN gr ON s.entity_id = gr.entity_id AND s.month = gr.quarter)
SELECT entity_id, month, growth, lag(growth, 3) OVER w AS growth_lag1, lag(growth, 6) OVER w AS growth_lag2,
       lag(growth, 9) OVER w AS growth_lag3, lag(growth, 12) OVER w AS growth_lag4
FROM g WINDOW w AS (PARTITION BY entity_id ORDER BY month)""",
)

FORWARD_FILL_SQL = with_(
    MONTHLY,
    """
, b AS (SELECT entity_id, min(month) AS m0, max(month) AS m1 FROM mon GROUP BY 1),
s AS (SELECT entity_id, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
c AS (SELECT s.entity_id, f.series_id, s.month FROM s, (SELECT series_id FROM cat WHERE ffill) f),
g AS (SELECT c.*, m.value FROM c LEFT JOIN mon m USING (entity_id, series_id, month))
SELECT entity_id, series_id, month, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY entity_id, series_id ORDER BY month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM g""",
)

LINEAR_INTERPOLATION_SQL = with_(
    GROWTH,
    """
, b AS (SELECT entity_id, min(quarter) AS q0, max(quarter) AS q1 FROM gr GROUP BY 1),
s AS (SELECT entity_id, CAST(unnest(generate_series(q0, q1, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM b),
g AS (SELECT s.entity_id, s.quarter, gr.growth, row_number() OVER (PARTITION BY s.entity_id ORDER BY s.quarter) AS k
      FROM s LEFT JOIN gr USING (entity_id, quarter)),
h AS (SELECT *,
        last_value(CASE WHEN growth IS NOT NULL THEN k END IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS i,
        last_value(growth IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
        first_value(CASE WHEN growth IS NOT NULL THEN k END IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS j,
        first_value(growth IGNORE NULLS) OVER (PARTITION BY entity_id ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
      FROM g)
SELECT entity_id, quarter, growth,
       CASE WHEN growth IS NOT NULL THEN growth WHEN a IS NULL THEN NULL WHEN b IS NULL THEN a
            ELSE a + (b - a) * (k - i) / (j - i) END AS interpolated
FROM h""",
)

TIMEFRAME_SQL = with_(
    GROWTH,
    """
, g AS (SELECT *, max(quarter) OVER (PARTITION BY entity_id) AS mx FROM gr WHERE growth IS NOT NULL),
t AS (SELECT * FROM (VALUES ('6M'), ('YTD'), ('1Y'), ('5Y'), ('Max')) v(timeframe))
SELECT t.timeframe, g.entity_id, g.quarter, g.growth FROM g, t
WHERE CASE t.timeframe WHEN '6M' THEN g.quarter >= g.mx - INTERVAL 6 MONTH
                       WHEN 'YTD' THEN g.quarter >= date_trunc('year', g.mx)
                       WHEN '1Y' THEN g.quarter >= g.mx - INTERVAL 12 MONTH
                       WHEN '5Y' THEN g.quarter >= g.mx - INTERVAL 60 MONTH ELSE true END""",
)

TIME_SERIES_FOLDS_SQL = with_(
    GROWTH,
    """
, q AS (SELECT quarter, row_number() OVER (ORDER BY quarter) - 1 AS pos, count(*) OVER () AS n
        FROM (SELECT DISTINCT quarter FROM gr WHERE growth IS NOT NULL)),
f AS (SELECT q.*, i AS fold, CAST(floor(n / 6) AS BIGINT) AS size FROM q, range(1, 6) r(i)),
r AS (SELECT fold, quarter,
        CASE WHEN pos < n - (5 - fold + 1) * size THEN 'train'
             WHEN pos <= n - (5 - fold) * size - 1 THEN 'test' END AS role, size FROM f)
SELECT CAST(fold AS INTEGER) AS fold, quarter, role FROM r WHERE role IS NOT NULL AND size > 0""",
)
