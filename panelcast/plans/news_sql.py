"""Reference SQL of the comparison of two deliveries."""

from panelcast.plans.sql_common import CATALOG, with_

DELIVERY_CHANGES_SQL = with_(
    CATALOG,
    """
, v AS (SELECT entity_id, upper(trim(o.series_id)) AS series_id, date, released_at,
               CASE WHEN NOT isnan(value) AND value <> -999999 THEN value END AS value
        FROM observations o JOIN cat ON upper(trim(o.series_id)) = cat.series_id
        WHERE date BETWEEN DATE '1994-01-01' AND DATE '2024-12-31'),
a AS (SELECT * FROM v WHERE released_at <= TIMESTAMPTZ '2023-12-31 23:59:59+00'
      QUALIFY row_number() OVER (PARTITION BY entity_id, series_id, date ORDER BY released_at DESC, value DESC NULLS LAST) = 1),
b AS (SELECT * FROM v WHERE released_at <= TIMESTAMPTZ '2024-12-31 23:59:59+00'
      QUALIFY row_number() OVER (PARTITION BY entity_id, series_id, date ORDER BY released_at DESC, value DESC NULLS LAST) = 1)
SELECT entity_id, series_id, date, a.value AS old_value, b.value AS new_value,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'lost' ELSE 'changed' END AS change
FROM a FULL JOIN b USING (entity_id, series_id, date) WHERE a.value IS DISTINCT FROM b.value""",
)
