SELECT area, housing_crowd, below_poverty, under_employ, degreeless, under_aged, per_capita_income, hardship_index
FROM (
    SELECT TRY_CAST(trim(area_code) AS INTEGER) AS area,
           TRY_CAST(trim(housing_crowd) AS DOUBLE) AS housing_crowd,
           TRY_CAST(trim(below_poverty) AS DOUBLE) AS below_poverty,
           TRY_CAST(trim(under_employ) AS DOUBLE) AS under_employ,
           TRY_CAST(trim(degreeless) AS DOUBLE) AS degreeless,
           TRY_CAST(trim(under_aged) AS DOUBLE) AS under_aged,
           TRY_CAST(trim(per_capita_income) AS DOUBLE) AS per_capita_income,
           TRY_CAST(trim(hardship_index) AS DOUBLE) AS hardship_index,
           row_number() OVER (PARTITION BY TRY_CAST(trim(area_code) AS INTEGER)
                              ORDER BY area_code, housing_crowd, below_poverty, under_employ, degreeless,
                                       under_aged, per_capita_income, hardship_index) AS _rn
    FROM census_areas
    WHERE TRY_CAST(trim(area_code) AS INTEGER) IS NOT NULL
) WHERE _rn = 1
