SELECT area, year, month, total, features,
       CASE WHEN label IS NULL THEN NULL WHEN label <= 100 THEN 0 WHEN label <= 200 THEN 1
            WHEN label <= 400 THEN 2 WHEN label <= 800 THEN 3 ELSE 4 END AS label,
       CASE WHEN total <= 100 THEN 0 WHEN total <= 200 THEN 1
            WHEN total <= 400 THEN 2 WHEN total <= 800 THEN 3 ELSE 4 END AS total_level
FROM {{enriched}}
