WITH panel AS (
    SELECT _area AS area, _year AS year, _month AS month,
           count(*) AS total, count(o.ct_id) AS listed,
           list_transform(range(36), lambda i: CAST(list_count(list_filter(list(o.ct_id), lambda x: x = i)) AS DOUBLE)) AS counts
    FROM {{current}} c LEFT JOIN offence_types o ON c.primary_type = o.ct_name
    WHERE _area IS NOT NULL AND _year IS NOT NULL AND _month IS NOT NULL
    GROUP BY ALL
)
SELECT p.area, p.year, p.month, p.total, p.listed, p.counts, f.total AS label
FROM panel p LEFT JOIN panel f ON f.area = p.area AND f.month = p.month AND f.year = p.year + 1
