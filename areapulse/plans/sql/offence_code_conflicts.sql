WITH p AS (SELECT iucr, primary_type, count(*) AS n FROM {{current}} GROUP BY ALL)
SELECT iucr, primary_type, n FROM p
WHERE iucr IN (SELECT iucr FROM p GROUP BY iucr HAVING count(*) >= 2)
