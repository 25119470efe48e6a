SELECT CAST(area AS INTEGER) AS area, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       counts AS features, CAST(label AS BIGINT) AS label
FROM {{features}}
WHERE listed > 0
