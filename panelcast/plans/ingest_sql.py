"""Reference SQL of the ingest jobs."""

from panelcast.plans.sql_common import CATALOG, CURRENT, VALID, with_

CURRENT_OBSERVATIONS_SQL = with_(
    VALID,
    """
SELECT entity_id, series_id, date, arg_max(value, (released_at, value)) AS value, max(released_at) AS released_at,
       min(released_at) AS first_released_at, count(*) AS n_releases,
       arg_max(source, (released_at, value)) AS source
FROM valid GROUP BY 1, 2, 3""",
)

SERIES_QUALITY_SQL = with_(
    CATALOG,
    """
, g AS (SELECT series_id, value, date, count(*) AS copies FROM observations
        GROUP BY entity_id, series_id, date, value, released_at, source, note),
o AS (
  SELECT g.series_id, copies,
    CASE WHEN c.series_id IS NULL THEN 'unknown_series'
         WHEN value IS NULL THEN 'missing_value'
         WHEN isnan(value) THEN 'nan_value'
         WHEN value = -999999 THEN 'sentinel'
         WHEN date IS NULL OR date NOT BETWEEN DATE '1994-01-01' AND DATE '2024-12-31' THEN 'date_out_of_range'
         ELSE 'ok' END AS outcome
  FROM g LEFT JOIN cat c ON upper(trim(g.series_id)) = c.series_id)
SELECT series_id, outcome, sum(n) AS n FROM (
  SELECT series_id, outcome, 1 AS n FROM o
  UNION ALL SELECT series_id, 'repeat', copies - 1 FROM o WHERE copies > 1)
GROUP BY 1, 2""",
)

AS_OF_SNAPSHOT_SQL = with_(
    VALID,
    """
SELECT entity_id, series_id, date, value, released_at FROM valid
WHERE released_at <= TIMESTAMPTZ '2020-06-30 23:59:59+00'
QUALIFY row_number() OVER (PARTITION BY entity_id, series_id, date ORDER BY released_at DESC, value DESC) = 1""",
)

REVISION_STATS_SQL = with_(
    VALID,
    """
, k AS (
  SELECT series_id, entity_id, date,
         arg_min(value, (released_at, -value)) AS first_v, arg_max(value, (released_at, value)) AS cur_v,
         count(DISTINCT released_at) AS nrel
  FROM valid GROUP BY 1, 2, 3)
SELECT series_id, count(*) AS n_keys, count(*) FILTER (WHERE nrel >= 2) AS n_revised,
       avg(abs(cur_v - first_v)) FILTER (WHERE nrel >= 2) AS mean_abs_revision,
       max(abs(cur_v - first_v)) FILTER (WHERE nrel >= 2) AS max_abs_revision
FROM k GROUP BY 1""",
)

LATE_ARRIVAL_SQL = with_(
    VALID,
    """
, t AS (
  SELECT series_id, released_at,
    CAST((CASE WHEN frequency = 'Q' THEN CAST(date_trunc('quarter', date) AS DATE) + INTERVAL 2 MONTH
               ELSE CAST(date_trunc('month', date) AS DATE) END) + to_months(release_lag + 2) AS DATE) AS due
  FROM valid WHERE frequency IS NULL OR frequency IN ('M', 'Q'))
SELECT series_id, CAST(date_trunc('month', timezone('UTC', released_at)) AS DATE) AS release_month,
       count(*) AS n_late,
       CAST(max(floor((epoch(released_at) - epoch(CAST(due AS TIMESTAMP))) / 86400)) AS INTEGER) AS max_days_late
FROM t WHERE epoch(released_at) >= epoch(CAST(due AS TIMESTAMP)) GROUP BY 1, 2""",
)

ENTITY_SUMMARY_SQL = with_(
    VALID,
    """
, span AS (SELECT entity_id, CAST(date_trunc('month', min(date)) AS DATE) AS first_month,
                  CAST(date_trunc('month', max(date)) AS DATE) AS last_month,
                  CAST(date_trunc('quarter', max(date) FILTER (WHERE is_target)) AS DATE) AS last_target_quarter,
                  count(DISTINCT series_id) AS n_series
           FROM valid GROUP BY 1),
need AS (SELECT count(*) AS k FROM cat WHERE frequency IS NULL OR frequency = 'M'),
pm AS (SELECT entity_id, date_trunc('month', date) AS m, count(DISTINCT series_id) AS k
       FROM valid WHERE frequency IS NULL OR frequency = 'M' GROUP BY 1, 2),
cm AS (SELECT entity_id, count(*) AS c FROM pm, need WHERE pm.k >= need.k GROUP BY 1)
SELECT e.entity_id, trim(e.name) AS name, s.first_month, s.last_month, coalesce(s.n_series, 0) AS n_series,
       s.last_target_quarter,
       CASE WHEN s.first_month IS NOT NULL THEN coalesce(cm.c, 0) /
            (datediff('month', s.first_month, s.last_month) + 1) END AS complete_share
FROM entities e LEFT JOIN span s USING (entity_id) LEFT JOIN cm USING (entity_id)""",
)
