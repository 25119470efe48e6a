WITH placed AS (
  SELECT incident_id, community, nullif(_area, 0) AS area,
    CAST(try_cast(trim(beat) AS INT) AS TEXT) AS beat, CAST(try_cast(trim(ward) AS INT) AS TEXT) AS ward,
    CAST(floor(try_cast(trim(x_coordinate) AS DOUBLE) / 2640) AS TEXT) || ' ' || CAST(floor(try_cast(trim(y_coordinate) AS DOUBLE) / 2640) AS TEXT) AS square
  FROM {{current}}
), clues AS (UNPIVOT placed ON beat, ward, square INTO NAME clue VALUE value),
shares AS (SELECT area, count(*) / sum(count(*)) OVER () AS share FROM placed WHERE area IS NOT NULL GROUP BY area),
factors AS (SELECT clue, value, area, share, ln(1 + count(*) / share) AS factor FROM clues JOIN shares USING (area) GROUP BY clue, value, area, share),
weights AS (
  SELECT c.incident_id, f.area, f.share, f.share * exp(round(sum(f.factor), 9)) AS weight
  FROM clues c JOIN factors f USING (clue, value) WHERE c.area IS NULL GROUP BY c.incident_id, f.area, f.share
), judged AS (
  SELECT incident_id, area, weight / (sum(weight) OVER w + 1 - sum(share) OVER w) AS probability
  FROM weights WINDOW w AS (PARTITION BY incident_id)
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY weight DESC, area) = 1
)
SELECT p.incident_id, p.community, j.area, j.probability
FROM placed p LEFT JOIN judged j USING (incident_id) WHERE p.area IS NULL
