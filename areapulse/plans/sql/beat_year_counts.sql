SELECT TRY_CAST(trim(beat) AS INTEGER) AS beat, CAST(_year AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE arrest = 'true') AS arrests
FROM {{current}}
WHERE TRY_CAST(trim(beat) AS INTEGER) IS NOT NULL AND _year IS NOT NULL
GROUP BY ALL
