WITH p AS (SELECT fbi_code, primary_type, count(*) AS n FROM {{current}} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY fbi_code ORDER BY n DESC, primary_type ASC) AS rk FROM p)
SELECT fbi_code, CAST(sum(n) AS BIGINT) AS n, count(*) AS categories,
       max(primary_type) FILTER (WHERE rk = 1) AS top_category,
       max(n) FILTER (WHERE rk = 1) / sum(n) AS top_share
FROM r GROUP BY fbi_code
