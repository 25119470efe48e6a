WITH placed AS (
  SELECT incident_id, primary_type, _t AS t, try_cast(trim(x_coordinate) AS DOUBLE) AS x, try_cast(trim(y_coordinate) AS DOUBLE) AS y
  FROM {{current}} WHERE _t IS NOT NULL AND isfinite(try_cast(trim(x_coordinate) AS DOUBLE)) AND isfinite(try_cast(trim(y_coordinate) AS DOUBLE))
), followers AS (
  SELECT DISTINCT a.incident_id FROM placed a JOIN placed b
  ON a.primary_type = b.primary_type AND b.t < a.t AND a.t <= b.t + INTERVAL 14 DAY
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 250000
)
SELECT primary_type, count(*) AS incidents, count(f.incident_id) AS near_repeats, count(f.incident_id) / count(*) AS share
FROM placed LEFT JOIN followers f USING (incident_id) GROUP BY primary_type
