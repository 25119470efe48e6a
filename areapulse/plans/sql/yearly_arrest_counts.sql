SELECT CAST(_area AS INTEGER) AS area, CAST(_year AS INTEGER) AS year, count(*) AS n
FROM {{current}}
WHERE _area IS NOT NULL AND _area <> 0 AND _year IS NOT NULL AND _year <> 2016 AND arrest = 'true'
GROUP BY ALL
