WITH counts AS (
  SELECT _area AS area, _year AS year, _month AS month, count(*) AS n FROM {{current}}
  WHERE _area IS NOT NULL AND _year BETWEEN 2001 AND 2016 AND _month IS NOT NULL AND (_year < 2016 OR _month <= 6)
  GROUP BY ALL
), full_span AS (
  SELECT a.area, y.year::INT AS year, m.month::INT AS month, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT area FROM counts) a, range(2001, 2017) y(year), range(1, 13) m(month)
  LEFT JOIN counts c ON c.area = a.area AND c.year = y.year AND c.month = m.month
  WHERE y.year < 2016 OR m.month <= 6
), history AS (
  SELECT f.area, f.year, f.month, f.n, count(*) AS k, sum(h.n) AS s, sum(h.n * h.n) AS q
  FROM full_span f JOIN full_span h ON h.area = f.area AND h.month = f.month AND h.year < f.year
  GROUP BY ALL HAVING count(*) >= 5
)
SELECT area, year, month, n, s / k AS mean_count, sqrt((k * q - s * s) / (k * (k - 1))) AS deviation FROM history
WHERE (k - 1) * (k * n - s) * (k * n - s) > 9 * k * (k * q - s * s)
