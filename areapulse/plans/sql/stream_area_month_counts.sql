SELECT CAST(_area AS INTEGER) AS area, CAST(_year AS INTEGER) AS year, CAST(_month AS INTEGER) AS month,
       count(*) AS n
FROM {{current}}
WHERE _area IS NOT NULL AND _year IS NOT NULL AND _month IS NOT NULL
GROUP BY ALL
