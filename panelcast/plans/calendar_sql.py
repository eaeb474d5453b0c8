"""Reference SQL of the calendar and spine jobs."""

from panelcast.plans.sql_common import GROWTH, MONTHLY, VALID, with_

COMPLETE_QUARTER_SPINE_SQL = with_(
    VALID,
    """
, q AS (SELECT entity_id, CAST(date_trunc('quarter', date) AS DATE) AS quarter, count(*) AS n FROM valid GROUP BY 1, 2),
b AS (SELECT entity_id, min(quarter) AS q0, max(quarter) AS q1 FROM q GROUP BY 1),
s AS (SELECT entity_id, CAST(unnest(generate_series(q0, q1, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM b)
SELECT s.entity_id, s.quarter, year(s.quarter) || 'Q' || quarter(s.quarter) AS year_quarter,
       coalesce(q.n, 0) AS n_rows, coalesce(q.n, 0) > 0 AS has_data
FROM s LEFT JOIN q USING (entity_id, quarter)""",
)

MONTHS_TO_APPEND_SQL = with_(
    VALID,
    """
, m AS (SELECT entity_id, CAST(date_trunc('month', max(date)) AS DATE) AS max_month FROM valid
        WHERE frequency IS NULL OR frequency = 'M' GROUP BY 1),
k AS (SELECT *, CAST(((3 - month(max_month) % 3) % 3) + 3 AS INTEGER) AS months_to_add FROM m)
SELECT entity_id, max_month, months_to_add,
       list_transform(range(1, months_to_add + 1), lambda i: CAST(max_month + to_months(CAST(i AS INTEGER)) AS DATE)) AS new_months
FROM k""",
)

AS_OF_SPINE_SQL = with_(
    VALID,
    """
, b AS (SELECT entity_id, CAST(date_trunc('month', min(date)) AS DATE) AS f, CAST(date_trunc('month', max(date)) AS DATE) AS l
        FROM valid WHERE frequency IS NULL OR frequency = 'M' GROUP BY 1),
h AS (SELECT CAST(CAST(date_trunc('quarter', DATE '2024-11-15' + INTERVAL 3 MONTH) AS DATE) + INTERVAL 2 MONTH AS DATE) AS he),
s AS (SELECT entity_id, l, CAST(unnest(generate_series(f, greatest(l, he), INTERVAL 1 MONTH)) AS DATE) AS month FROM b, h)
SELECT entity_id, month, month > l AS appended FROM s""",
)

QUARTER_LABELS_SQL = """
SELECT origin_month, CAST(date_trunc('quarter', origin_month) AS DATE) AS quarter,
       CAST((month(origin_month) - 1) % 3 + 1 AS INTEGER) AS pos,
       'm' || ((month(origin_month) - 1) % 3 + 1) AS pos_label,
       year(origin_month) || 'Q' || quarter(origin_month) AS year_quarter,
       CAST(date_trunc('quarter', origin_month) + INTERVAL 2 MONTH AS DATE) AS quarter_last_month,
       CAST(date_trunc('quarter', origin_month) + INTERVAL 3 MONTH AS DATE) AS next_quarter,
       CAST(quarter(origin_month) % 4 + 1 AS INTEGER) AS next_quarter_number
FROM (SELECT DISTINCT origin_month FROM forecast_archive)"""

EVENT_DUMMY_SQL = with_(
    VALID,
    """
, b AS (SELECT entity_id, CAST(date_trunc('month', min(date)) AS DATE) AS f, CAST(date_trunc('month', max(date)) AS DATE) AS l
        FROM valid GROUP BY 1),
s AS (SELECT entity_id, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT entity_id, month,
       CASE WHEN EXISTS (SELECT 1 FROM event_calendar e WHERE lower(trim(e.kind)) = 'recession'
                         AND s.month BETWEEN e.start_month AND e.end_month) THEN 1.0 ELSE 0.0 END AS dummy
FROM s""",
)

RELEASE_MAP_SQL = with_(
    MONTHLY,
    """
, m AS (SELECT * FROM mon WHERE (frequency IS NULL OR frequency = 'M') AND NOT is_target),
e AS (SELECT entity_id, max(month) AS mx FROM m GROUP BY 1),
e2 AS (SELECT entity_id, CAST(mx + to_months(CAST(((3 - month(mx) % 3) % 3) + 3 AS INTEGER)) AS DATE) AS end_month FROM e),
l AS (SELECT entity_id, series_id, max(month) AS last_month FROM m GROUP BY 1, 2)
SELECT l.entity_id, l.series_id,
       list_transform(generate_series(l.last_month + INTERVAL 1 MONTH, e2.end_month, INTERVAL 1 MONTH), lambda x: CAST(x AS DATE)) AS months
FROM l JOIN e2 USING (entity_id) WHERE l.last_month < e2.end_month""",
)

RELEASE_SCHEDULE_SQL = with_(
    MONTHLY,
    """
, m AS (SELECT * FROM mon WHERE frequency IS NULL OR frequency = 'M'),
l AS (SELECT entity_id, series_id, any_value(name) AS name, max(month) AS last_month FROM m GROUP BY 1, 2),
e AS (SELECT entity_id, CAST(date_trunc('quarter', max(month)) + INTERVAL 5 MONTH AS DATE) AS end_month FROM m GROUP BY 1)
SELECT entity_id, series_id, name, last_month,
       CASE WHEN last_month < end_month THEN CAST(last_month + INTERVAL 1 MONTH AS DATE) END AS first_missing,
       CASE WHEN last_month < end_month THEN end_month END AS last_missing,
       CAST(CASE WHEN last_month < end_month THEN datediff('month', last_month, end_month) ELSE 0 END AS INTEGER) AS n_missing
FROM l JOIN e USING (entity_id)""",
)

RECENT_MISSING_SQL = with_(
    GROWTH,
    """
, b AS (SELECT entity_id, CAST(date_trunc('quarter', min(date)) AS DATE) AS q0, CAST(date_trunc('month', max(date)) AS DATE) AS mx
        FROM valid WHERE frequency IS NULL OR frequency = 'M' GROUP BY 1),
b2 AS (SELECT entity_id, q0, CAST(date_trunc('quarter', mx + to_months(CAST(((3 - month(mx) % 3) % 3) + 3 AS INTEGER))) AS DATE) AS q1 FROM b),
s AS (SELECT entity_id, q1, CAST(unnest(generate_series(q0, q1, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM b2)
SELECT s.entity_id, s.quarter FROM s LEFT JOIN lv ON s.entity_id = lv.entity_id AND s.quarter = lv.quarter
WHERE s.quarter > s.q1 - INTERVAL 12 MONTH AND lv.level IS NULL""",
)

TRIM_TO_COMPLETE_SQL = with_(
    MONTHLY,
    """
, t AS (SELECT entity_id, max(month) AS t FROM mon WHERE is_target GROUP BY 1)
SELECT m.entity_id, m.series_id, m.month, m.value FROM mon m JOIN t USING (entity_id)
WHERE m.month <= t.t + INTERVAL 2 MONTH""",
)
