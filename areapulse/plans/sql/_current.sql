SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY _u DESC NULLS LAST) AS _rn
    FROM {{parsed}}
) WHERE _rn = 1
