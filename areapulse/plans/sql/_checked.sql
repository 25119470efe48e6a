SELECT *,
    CASE WHEN _t IS NULL THEN 'date'
         WHEN _year IS NULL OR _year <> year(_t) THEN 'year'
         WHEN NOT (community IS NULL OR trim(community) = '' OR TRY_CAST(trim(community) AS INTEGER) IS NOT NULL)
              THEN 'area'
         WHEN NOT ((beat IS NULL OR trim(beat) = '' OR TRY_CAST(trim(beat) AS INTEGER) IS NOT NULL)
               AND (district IS NULL OR trim(district) = '' OR TRY_CAST(trim(district) AS INTEGER) IS NOT NULL)
               AND (ward IS NULL OR trim(ward) = '' OR TRY_CAST(trim(ward) AS INTEGER) IS NOT NULL))
              THEN 'code'
         WHEN coalesce(lower(trim(arrest)) NOT IN ('true', 'false'), true)
           OR coalesce(lower(trim(domestic)) NOT IN ('true', 'false'), true) THEN 'flag'
    END AS reason
FROM {{current}}
