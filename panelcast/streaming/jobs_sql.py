"""Reference SQL of the streaming jobs' final tables (the same results as batch queries)."""

from panelcast.plans.frequency_sql import QUARTERLY
from panelcast.plans.sql_common import CURRENT, VALID, with_

STREAM_CURRENT_VALUES_SQL = with_(CURRENT, "SELECT entity_id, series_id, date, value, released_at FROM cur")

STREAM_QUARTERLY_PANEL_SQL = with_(
    QUARTERLY,
    "SELECT entity_id, series_id, quarter, CASE WHEN rule = 'sum' THEN s ELSE a END AS value, n AS n_months FROM qa",
)

STREAM_RELEASE_COUNTS_SQL = """
SELECT upper(trim(series_id)) AS series_id, CAST(timezone('UTC', released_at) AS DATE) AS release_day,
       count(*) AS n_rows, count(DISTINCT entity_id) AS n_entities, max(date) AS max_period
FROM observations GROUP BY 1, 2"""

RELEASE_BURSTS_SQL = with_(
    VALID,
    """
, t AS (SELECT *, lag(released_at) OVER (PARTITION BY entity_id ORDER BY released_at) AS before FROM valid),
b AS (SELECT *, sum(CASE WHEN before IS NULL OR released_at - before >= INTERVAL 24 HOUR THEN 1 ELSE 0 END)
                OVER (PARTITION BY entity_id ORDER BY released_at ROWS UNBOUNDED PRECEDING) AS burst FROM t)
SELECT entity_id, min(released_at) AS burst_start, max(released_at) AS burst_end, count(DISTINCT series_id) AS n_series,
       count(DISTINCT (series_id, date)) AS n_values, bool_or(is_target) AS has_target
FROM b GROUP BY entity_id, burst""",
)

OVERDUE_RELEASES_SQL = with_(
    VALID,
    """
, f AS (SELECT entity_id, series_id, CAST(date_trunc(CASE WHEN frequency = 'Q' THEN 'quarter' ELSE 'month' END, date) AS DATE) AS period,
               min(released_at) AS released_at
        FROM valid WHERE frequency IS NULL OR frequency IN ('M', 'Q') GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT f.entity_id, f.series_id, c.frequency, c.release_lag FROM f JOIN cat c USING (series_id)),
g AS (SELECT *, CAST(unnest(generate_series(DATE '1994-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS period FROM k),
p AS (SELECT *, timezone('UTC', period + to_months(CASE WHEN frequency = 'Q' THEN 2 ELSE 0 END + release_lag + 2)) AS due
      FROM g WHERE frequency IS NULL OR frequency = 'M' OR month(period) IN (1, 4, 7, 10)),
w AS (SELECT *, min(f.released_at) OVER (PARTITION BY p.entity_id, p.series_id ORDER BY p.period
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
      FROM p LEFT JOIN f USING (entity_id, series_id, period))
SELECT entity_id, series_id, period, due, released_at,
       CAST(floor((epoch(released_at) - epoch(due)) / 86400) AS INTEGER) AS days_late
FROM w WHERE earlier < due AND (released_at IS NULL OR released_at >= due)
  AND due <= (SELECT max(released_at) FROM observations)""",
)
