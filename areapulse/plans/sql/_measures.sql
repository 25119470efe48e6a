SELECT c.area, c.housing_crowd, c.below_poverty, c.under_employ, c.degreeless, c.under_aged,
       c.per_capita_income, c.hardship_index, h.birth_rate, h.fertility_rate
FROM {{census}} c JOIN {{health}} h ON c.area = h.area
