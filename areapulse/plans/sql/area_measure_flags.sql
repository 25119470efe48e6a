WITH m AS {{measures}},
long AS (
    SELECT area, i, v FROM m
    CROSS JOIN LATERAL (SELECT unnest(range(9)) AS i,
                               unnest([housing_crowd, below_poverty, under_employ, degreeless, under_aged,
                                       per_capita_income, hardship_index, birth_rate, fertility_rate]) AS v)
),
tot AS (SELECT i, sum(CAST(v AS DECIMAL(38, 6))) AS s, count(v) AS k FROM long GROUP BY i),
f AS (SELECT l.area, l.i, CASE WHEN CAST(l.v AS DECIMAL(38, 6)) * t.k < t.s THEN 0 ELSE 1 END AS flag
      FROM long l JOIN tot t ON l.i = t.i)
SELECT CAST(area AS INTEGER) AS area, list(CAST(flag AS INTEGER) ORDER BY i) AS flags FROM f GROUP BY area
