SELECT CAST(area AS INTEGER) AS area, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       features, CAST(label AS INTEGER) AS label
FROM {{level}}
