SELECT CAST(label AS INTEGER) AS label, CAST(total_level AS INTEGER) AS prediction, count(*) AS n
FROM {{level}}
WHERE label IS NOT NULL AND year BETWEEN 2010 AND 2014
GROUP BY ALL
