WITH s AS (
    SELECT (SELECT count(*) FROM incidents) AS rows,
           (SELECT count(DISTINCT incident_id) FROM incidents) AS incidents,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS distinct_rows
)
SELECT rows, incidents, distinct_rows, rows - distinct_rows AS repeat_rows, distinct_rows - incidents AS superseded
FROM s
