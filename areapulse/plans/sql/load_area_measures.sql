SELECT CAST(area AS INTEGER) AS area, housing_crowd, below_poverty, under_employ, degreeless, under_aged,
       per_capita_income, hardship_index, birth_rate, fertility_rate
FROM {{measures}}
