SELECT area, year, rank, primary_type, n FROM (
    SELECT area, year, primary_type, n,
           CAST(row_number() OVER (PARTITION BY area, year ORDER BY n DESC, primary_type ASC) AS INTEGER) AS rank
    FROM (
        SELECT CAST(_area AS INTEGER) AS area, CAST(_year AS INTEGER) AS year, primary_type, count(*) AS n
        FROM {{current}}
        WHERE _area IS NOT NULL AND _area <> 0 AND _year IS NOT NULL
        GROUP BY ALL
    )
) WHERE rank <= 3
