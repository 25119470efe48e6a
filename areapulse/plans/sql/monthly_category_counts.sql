SELECT CAST(_area AS INTEGER) AS area, CAST(_year AS INTEGER) AS year, CAST(_month AS INTEGER) AS month,
       CAST(o.ct_id AS INTEGER) AS ct_id, count(*) AS n
FROM {{current}} c JOIN offence_types o ON c.primary_type = o.ct_name
WHERE _area IS NOT NULL AND _year IS NOT NULL AND _month IS NOT NULL
GROUP BY ALL
