WITH r AS (
    SELECT label, total_level AS prediction FROM {{level}}
    WHERE label IS NOT NULL AND year BETWEEN 2010 AND 2014
),
cls AS (
    SELECT label AS c,
           count(*) AS true_n,
           (SELECT count(*) FROM r r2 WHERE r2.prediction = r1.label) AS pred_n,
           count(*) FILTER (WHERE prediction = label) AS hit_n
    FROM r r1 GROUP BY label
),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = prediction) AS hits FROM r)
SELECT tot.n,
       1 - tot.hits / tot.n AS error,
       sum(true_n / tot.n * CASE WHEN pred_n > 0 THEN hit_n / pred_n ELSE 0 END) AS weighted_precision,
       sum(true_n / tot.n * hit_n / true_n) AS weighted_recall,
       tot.hits / tot.n AS micro_precision,
       tot.hits / tot.n AS micro_recall
FROM cls, tot
GROUP BY tot.n, tot.hits
