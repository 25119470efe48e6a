WITH long AS (
    SELECT name AS column_name, value, CAST(name <> 'incident_id' AND regexp_full_match(value, '[ \t\r\n]*') AS BOOLEAN) AS is_blank
    FROM incidents
    CROSS JOIN LATERAL (SELECT unnest(['incident_id', 'case_number', 'date', 'block', 'iucr', 'primary_type',
            'description', 'location_desc', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community',
            'fbi_code', 'x_coordinate', 'y_coordinate', 'year', 'updated_on', 'latitude', 'longitude',
            'location']) AS name,
        unnest([CAST(incident_id AS VARCHAR), case_number, date, block, iucr, primary_type, description,
                location_desc, arrest, domestic, beat, district, ward, community, fbi_code, x_coordinate,
                y_coordinate, year, updated_on, latitude, longitude, location]) AS value)
)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND is_blank) AS blanks,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY column_name
