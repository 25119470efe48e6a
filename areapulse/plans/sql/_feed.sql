SELECT *,
    CASE WHEN regexp_full_match(date, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M')
          AND CAST(substr(date, 12, 2) AS INTEGER) BETWEEN 1 AND 12
          AND CAST(substr(date, 15, 2) AS INTEGER) <= 59
          AND CAST(substr(date, 18, 2) AS INTEGER) <= 59
         THEN try_strptime(date, '%m/%d/%Y %I:%M:%S %p') END AS _t,
    CASE WHEN regexp_full_match(updated_on, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M')
          AND CAST(substr(updated_on, 12, 2) AS INTEGER) BETWEEN 1 AND 12
          AND CAST(substr(updated_on, 15, 2) AS INTEGER) <= 59
          AND CAST(substr(updated_on, 18, 2) AS INTEGER) <= 59
         THEN try_strptime(updated_on, '%m/%d/%Y %I:%M:%S %p') END AS _u,
    TRY_CAST(trim(community) AS INTEGER) AS _area,
    TRY_CAST(trim(year) AS INTEGER) AS _year,
    CASE WHEN TRY_CAST(substr(date, 1, 2) AS INTEGER) BETWEEN 1 AND 12
         THEN TRY_CAST(substr(date, 1, 2) AS INTEGER) END AS _month
FROM incident_updates
