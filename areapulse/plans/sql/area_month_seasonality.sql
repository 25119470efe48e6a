WITH kept AS (
    SELECT _area AS area, _month AS month FROM {{current}}
    WHERE _area IS NOT NULL AND _area <> 0 AND _month IS NOT NULL AND _year BETWEEN 2001 AND 2015
),
areas AS (SELECT DISTINCT area FROM kept),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT CAST(a.area AS INTEGER) AS area, m.month,
       CAST(count(k.area) AS BIGINT) AS total, count(k.area) / 15.0 AS mean_count
FROM areas a CROSS JOIN months m LEFT JOIN kept k ON k.area = a.area AND k.month = m.month
GROUP BY ALL
