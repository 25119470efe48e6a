SELECT CAST(c._area AS INTEGER) AS area, CAST(c._year AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE c.arrest = 'true') AS arrests,
       any_value(m.housing_crowd) AS housing_crowd, any_value(m.below_poverty) AS below_poverty,
       any_value(m.under_employ) AS under_employ, any_value(m.degreeless) AS degreeless,
       any_value(m.under_aged) AS under_aged, any_value(m.per_capita_income) AS per_capita_income,
       any_value(m.hardship_index) AS hardship_index, any_value(m.birth_rate) AS birth_rate,
       any_value(m.fertility_rate) AS fertility_rate
FROM {{current}} c JOIN {{measures}} m ON c._area = m.area
WHERE c._area IS NOT NULL AND c._area <> 0 AND c._year IS NOT NULL
GROUP BY c._area, c._year
