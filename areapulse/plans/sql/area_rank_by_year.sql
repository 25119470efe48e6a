SELECT year, area, n, CAST(dense_rank() OVER (PARTITION BY year ORDER BY n DESC) AS INTEGER) AS rank
FROM (
    SELECT CAST(_year AS INTEGER) AS year, CAST(_area AS INTEGER) AS area, count(*) AS n
    FROM {{current}}
    WHERE _area IS NOT NULL AND _area <> 0 AND _year IS NOT NULL
    GROUP BY ALL
)
