SELECT count(*) AS n, avg(power(label - total, 2)) AS mse, sqrt(avg(power(label - total, 2))) AS rmse
FROM {{features}}
WHERE listed > 0 AND label IS NOT NULL AND year BETWEEN 2010 AND 2014
