WITH t AS (
    SELECT primary_type, CAST(_year AS INTEGER) AS year, count(*) AS n
    FROM {{current}} WHERE _year IS NOT NULL GROUP BY ALL
)
SELECT a.primary_type, a.year, a.n, coalesce(b.n, 0) AS prev_n, a.n - coalesce(b.n, 0) AS change
FROM t a LEFT JOIN t b ON a.primary_type = b.primary_type AND b.year = a.year - 1
