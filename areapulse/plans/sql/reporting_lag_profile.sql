SELECT CAST(year(_t) AS INTEGER) AS year,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 86400 THEN 'day' WHEN lag < 7 * 86400 THEN 'week'
            WHEN lag < 31 * 86400 THEN 'month' WHEN lag < 366 * 86400 THEN 'year' ELSE 'later' END AS bucket,
       count(*) AS n
FROM (SELECT _t, epoch(_u) - epoch(_t) AS lag FROM {{current}} WHERE _t IS NOT NULL AND _u IS NOT NULL)
GROUP BY ALL
