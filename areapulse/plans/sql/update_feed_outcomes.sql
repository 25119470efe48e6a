WITH cur AS (SELECT incident_id, _u FROM {{current}})
SELECT CASE WHEN c.incident_id IS NULL THEN 'insert' WHEN f._u > c._u THEN 'replace'
            WHEN f._u < c._u THEN 'stale' ELSE 'same_time' END AS outcome,
       count(*) AS n
FROM {{feed}} f LEFT JOIN cur c ON f.incident_id = c.incident_id
GROUP BY ALL
