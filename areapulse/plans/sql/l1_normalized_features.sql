SELECT CAST(area AS INTEGER) AS area, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CASE WHEN list_sum(list_transform(features, lambda x: abs(x))) > 0
            THEN list_transform(features, lambda x: x / list_sum(list_transform(features, lambda y: abs(y))))
            ELSE features END AS features,
       CAST(label AS INTEGER) AS label
FROM {{level}}
