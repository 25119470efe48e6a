SELECT primary_type, count(*) AS n, count(*) FILTER (WHERE arrest = 'true') AS arrests,
       count(*) FILTER (WHERE arrest = 'true') / count(*) AS arrest_rate
FROM {{current}} GROUP BY primary_type
