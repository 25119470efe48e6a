SELECT CAST(area AS INTEGER) AS area, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CASE WHEN CAST(('0x' || substr(md5('42|' || area || '|' || year || '|' || month), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM {{level}}
WHERE label IS NOT NULL AND year < 2015
