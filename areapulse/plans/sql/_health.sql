SELECT area, birth_rate, fertility_rate
FROM (
    SELECT TRY_CAST(trim(area_code) AS INTEGER) AS area,
           TRY_CAST(trim(birth_rate) AS DOUBLE) AS birth_rate,
           TRY_CAST(trim(fertility_rate) AS DOUBLE) AS fertility_rate,
           row_number() OVER (PARTITION BY TRY_CAST(trim(area_code) AS INTEGER)
                              ORDER BY area_code, birth_rate, fertility_rate) AS _rn
    FROM health_areas
    WHERE TRY_CAST(trim(area_code) AS INTEGER) IS NOT NULL
) WHERE _rn = 1
