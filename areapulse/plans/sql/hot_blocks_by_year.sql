SELECT year, rank, block, n FROM (
    SELECT year, block, n,
           CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, block ASC) AS INTEGER) AS rank
    FROM (
        SELECT CAST(_year AS INTEGER) AS year, block, count(*) AS n
        FROM {{current}} WHERE _year IS NOT NULL GROUP BY ALL
    )
) WHERE rank <= 10
