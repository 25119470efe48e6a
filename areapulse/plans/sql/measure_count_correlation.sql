WITH p AS {{profiles}},
m AS {{measures}},
counts AS (
    SELECT m.area, y, coalesce(v, 0) AS n FROM m LEFT JOIN p ON m.area = p.area
    CROSS JOIN LATERAL (SELECT unnest(range(2001, 2016)) AS y,
                               unnest([p.y2001, p.y2002, p.y2003, p.y2004, p.y2005, p.y2006, p.y2007, p.y2008,
                                       p.y2009, p.y2010, p.y2011, p.y2012, p.y2013, p.y2014, p.y2015]) AS v)
),
vals AS (
    SELECT area, measure, value FROM m
    CROSS JOIN LATERAL (SELECT unnest(['housing_crowd', 'below_poverty', 'under_employ', 'degreeless',
                                       'under_aged', 'per_capita_income', 'hardship_index', 'birth_rate',
                                       'fertility_rate']) AS measure,
                               unnest([housing_crowd, below_poverty, under_employ, degreeless, under_aged,
                                       per_capita_income, hardship_index, birth_rate, fertility_rate]) AS value)
)
SELECT CAST(c.y AS INTEGER) AS year, v.measure, count(v.value) AS areas,
       CASE WHEN count(v.value) >= 2 AND var_pop(CASE WHEN v.value IS NOT NULL THEN c.n END) > 0
                 AND var_pop(v.value) > 0
            THEN corr(CAST(c.n AS DOUBLE), v.value) END AS r
FROM counts c JOIN vals v ON c.area = v.area
GROUP BY ALL
