SELECT * EXCLUDE (_rn, _src) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY incident_id
        ORDER BY _u DESC NULLS LAST, _src DESC,
                 CAST(incident_id AS VARCHAR) DESC NULLS LAST, case_number DESC NULLS LAST,
                 date DESC NULLS LAST, block DESC NULLS LAST, iucr DESC NULLS LAST,
                 primary_type DESC NULLS LAST, description DESC NULLS LAST,
                 location_desc DESC NULLS LAST, arrest DESC NULLS LAST, domestic DESC NULLS LAST,
                 beat DESC NULLS LAST, district DESC NULLS LAST, ward DESC NULLS LAST,
                 community DESC NULLS LAST, fbi_code DESC NULLS LAST,
                 x_coordinate DESC NULLS LAST, y_coordinate DESC NULLS LAST,
                 year DESC NULLS LAST, updated_on DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, location DESC NULLS LAST
    ) AS _rn
    FROM (
        SELECT *, 0 AS _src FROM {{parsed}}
        UNION ALL BY NAME
        SELECT *, 1 AS _src FROM {{feed}}
    )
) WHERE _rn = 1
