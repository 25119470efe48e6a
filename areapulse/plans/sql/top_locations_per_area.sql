SELECT area, rank, location_desc, n FROM (
    SELECT area, location_desc, n,
           CAST(row_number() OVER (PARTITION BY area ORDER BY n DESC, location_desc ASC) AS INTEGER) AS rank
    FROM (
        SELECT CAST(_area AS INTEGER) AS area, location_desc, count(*) AS n
        FROM {{current}}
        WHERE _area IS NOT NULL AND _area <> 0 AND location_desc IS NOT NULL
        GROUP BY ALL
    )
) WHERE rank <= 5
