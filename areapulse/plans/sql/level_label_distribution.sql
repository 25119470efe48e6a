SELECT CAST(year AS INTEGER) AS year, CAST(label AS INTEGER) AS label, count(*) AS n
FROM {{level}}
GROUP BY ALL
