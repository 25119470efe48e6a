SELECT CAST(_area AS INTEGER) AS area, CAST(_year AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE arrest = 'true') AS arrests,
       count(*) FILTER (WHERE domestic = 'true') AS domestic,
       count(*) FILTER (WHERE arrest = 'true') / count(*) AS arrest_rate,
       count(*) FILTER (WHERE domestic = 'true') / count(*) AS domestic_share
FROM {{current}}
WHERE _area IS NOT NULL AND _area <> 0 AND _year IS NOT NULL
GROUP BY ALL
