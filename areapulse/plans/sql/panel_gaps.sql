WITH c AS (
    SELECT DISTINCT _area AS area, _year * 12 + _month - 1 AS m
    FROM {{current}}
    WHERE _area IS NOT NULL AND _year IS NOT NULL AND _month IS NOT NULL
)
SELECT CAST(area AS INTEGER) AS area,
       CAST(floor(min(m) / 12) AS INTEGER) AS first_year, CAST(min(m) % 12 + 1 AS INTEGER) AS first_month,
       CAST(floor(max(m) / 12) AS INTEGER) AS last_year, CAST(max(m) % 12 + 1 AS INTEGER) AS last_month,
       CAST(max(m) - min(m) + 1 AS INTEGER) AS months,
       CAST(max(m) - min(m) + 1 - count(*) AS INTEGER) AS empty_months
FROM c GROUP BY area
