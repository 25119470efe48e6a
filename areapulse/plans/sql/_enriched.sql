SELECT f.area, f.year, f.month, f.total, f.listed,
       list_concat([c.housing_crowd, c.below_poverty, c.under_employ, c.degreeless, c.under_aged,
                    c.per_capita_income, c.hardship_index], f.counts) AS features,
       f.label
FROM {{features}} f JOIN {{census}} c ON f.area = c.area
WHERE f.listed > 0
  AND c.housing_crowd IS NOT NULL AND c.below_poverty IS NOT NULL AND c.under_employ IS NOT NULL
  AND c.degreeless IS NOT NULL AND c.under_aged IS NOT NULL AND c.per_capita_income IS NOT NULL
  AND c.hardship_index IS NOT NULL
