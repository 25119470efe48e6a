WITH c AS (
    SELECT _area AS area, _year AS year, _month AS month, _year * 12 + _month - 1 AS m, count(*) AS n
    FROM {{current}}
    WHERE _area IS NOT NULL AND _year IS NOT NULL AND _month IS NOT NULL
    GROUP BY ALL
)
SELECT CAST(a.area AS INTEGER) AS area, CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month, a.n,
       (SELECT CAST(sum(b.n) AS BIGINT) FROM c b WHERE b.area = a.area AND b.m BETWEEN a.m - 11 AND a.m) AS n_12m,
       coalesce((SELECT max(b.n) FROM c b WHERE b.area = a.area AND b.m = a.m - 12), 0) AS n_year_ago
FROM c a
