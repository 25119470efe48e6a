SELECT CAST(isodow(_t) AS INTEGER) AS weekday, CAST(hour(_t) AS INTEGER) AS hour, count(*) AS n
FROM {{current}} WHERE _t IS NOT NULL
GROUP BY ALL
