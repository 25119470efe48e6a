WITH cur AS {{current}},
dict AS (
    SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS label
    FROM (SELECT DISTINCT primary_type AS category FROM cur WHERE primary_type IS NOT NULL)
)
SELECT c.incident_id, c.primary_type AS category,
       CAST(CASE WHEN c.arrest = 'false' THEN 0 ELSE 1 END AS INTEGER) AS arrest,
       CAST(CASE WHEN c.domestic = 'false' THEN 0 ELSE 1 END AS INTEGER) AS domestic,
       c.beat, c.district, c.ward, c.community, c.fbi_code, d.label
FROM cur c LEFT JOIN dict d ON c.primary_type = d.category
WHERE coalesce(trim(c.arrest), '') <> '' AND coalesce(trim(c.domestic), '') <> ''
  AND coalesce(trim(c.beat), '') <> '' AND coalesce(trim(c.district), '') <> ''
  AND coalesce(trim(c.ward), '') <> '' AND coalesce(trim(c.community), '') <> ''
  AND coalesce(trim(c.fbi_code), '') <> ''
  AND coalesce(c.iucr NOT IN ('08A', '08B'), true) AND c.beat NOT IN ('08A', '08B') AND c.district NOT IN ('08A', '08B')
  AND c.ward NOT IN ('08A', '08B') AND c.community NOT IN ('08A', '08B') AND c.fbi_code NOT IN ('08A', '08B')
