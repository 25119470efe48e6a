SELECT incident_id, case_number, CAST(_t AS TIMESTAMP) AS occurred_at, CAST(_year AS INTEGER) AS year,
       CAST(month(_t) AS INTEGER) AS month,
       TRY_CAST(trim(community) AS INTEGER) AS area, TRY_CAST(trim(beat) AS INTEGER) AS beat,
       TRY_CAST(trim(district) AS INTEGER) AS district, TRY_CAST(trim(ward) AS INTEGER) AS ward,
       primary_type AS category, iucr AS offence_code, fbi_code, location_desc,
       lower(trim(arrest)) = 'true' AS arrest, lower(trim(domestic)) = 'true' AS domestic,
       CAST(_u AS TIMESTAMP) AS updated_at
FROM {{checked}} WHERE reason IS NULL
