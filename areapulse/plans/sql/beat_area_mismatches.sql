WITH known AS (
  SELECT incident_id, beat, community, try_cast(trim(beat) AS INT) AS b, try_cast(trim(community) AS INT) AS a
  FROM {{current}} WHERE trim(beat) <> '' AND trim(community) <> '' AND coalesce(try_cast(trim(community) AS INT), 1) <> 0
), pairs AS (
  SELECT b, a, count(*) AS n, sum(count(*)) OVER (PARTITION BY b) AS total
  FROM known WHERE b IS NOT NULL AND a IS NOT NULL GROUP BY b, a
), top AS (SELECT b, a FROM pairs QUALIFY row_number() OVER (PARTITION BY b ORDER BY n DESC, a) = 1)
SELECT k.incident_id, k.beat, k.community, t.a AS usual_area
FROM known k LEFT JOIN pairs p ON p.b = k.b AND p.a = k.a LEFT JOIN top t ON t.b = k.b
WHERE coalesce(p.n * 50 < p.total, true)
