"""Reference SQL of the vintage jobs."""

from panelcast.plans.sql_common import GROWTH, MONTHLY, VALID, with_

STEP_BACK_SQL = with_(
    MONTHLY,
    """
, r AS (SELECT *, row_number() OVER (PARTITION BY entity_id, series_id ORDER BY month DESC) AS rk FROM mon WHERE NOT is_target)
SELECT CAST(k AS INTEGER) AS steps_back, entity_id, series_id, month, CASE WHEN rk <= k THEN NULL ELSE value END AS value
FROM r, range(0, 3) t(k)""",
)

LATE_RELEASE_SQL = with_(
    MONTHLY,
    """
, o AS (SELECT DISTINCT origin_month AS origin FROM forecast_archive),
k AS (SELECT o.origin, m.entity_id, m.series_id, m.month, m.value FROM o JOIN mon m
      ON (m.frequency IS NULL OR m.frequency = 'M') AND m.month + to_months(coalesce(m.release_lag, 0)) <= o.origin)
SELECT origin, entity_id, series_id, max(month) AS last_known, arg_max(value, month) AS value FROM k GROUP BY 1, 2, 3""",
)

TARGET_MASK_SQL = with_(
    GROWTH,
    """
, o AS (SELECT DISTINCT origin_month AS origin FROM forecast_archive),
g AS (SELECT * FROM gr WHERE growth IS NOT NULL),
k AS (SELECT o.origin, g.entity_id, g.quarter, g.growth,
             row_number() OVER (PARTITION BY o.origin, g.entity_id ORDER BY g.quarter DESC) AS rk
      FROM o JOIN g ON g.quarter <= o.origin)
SELECT a.origin, a.entity_id, a.quarter AS hidden_quarter, a.growth AS actual, b.quarter AS known_growth_quarter
FROM k a LEFT JOIN k b ON a.origin = b.origin AND a.entity_id = b.entity_id AND b.rk = 2
WHERE a.rk = 1""",
)

ROLLING_WINDOWS_SQL = with_(
    GROWTH,
    """
, mon AS (SELECT DISTINCT entity_id, CAST(date_trunc('month', date) AS DATE) AS month FROM cur),
o AS (SELECT DISTINCT origin_month AS origin FROM forecast_archive),
w AS (SELECT o.origin, m.entity_id, count(*) AS n_months FROM o JOIN mon m
      ON m.month BETWEEN o.origin - INTERVAL 209 MONTH AND o.origin GROUP BY 1, 2),
q AS (SELECT o.origin, l.entity_id, count(*) AS n_quarters FROM o JOIN lv l
      ON l.quarter >= o.origin - INTERVAL 209 MONTH AND l.quarter + INTERVAL 2 MONTH <= o.origin GROUP BY 1, 2)
SELECT w.origin, w.entity_id, CAST(w.origin - INTERVAL 209 MONTH AS DATE) AS window_start, w.n_months,
       coalesce(q.n_quarters, 0) AS n_quarters
FROM w LEFT JOIN q USING (origin, entity_id)""",
)

# Every value of a key with the span in which it was the known one.
OBSERVATION_VINTAGES_SQL = with_(
    VALID,
    """
, r AS (SELECT entity_id, series_id, date, released_at, max(value) AS value FROM valid GROUP BY ALL)
SELECT entity_id, series_id, date, row_number() OVER w - 1 AS revision, value, released_at AS known_from,
       lead(released_at) OVER w AS known_to
FROM r WINDOW w AS (PARTITION BY entity_id, series_id, date ORDER BY released_at)""",
)
