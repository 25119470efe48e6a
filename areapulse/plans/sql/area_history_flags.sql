WITH p AS {{profiles}},
long AS (
    SELECT area, y, v FROM p
    CROSS JOIN LATERAL (SELECT unnest(range(2001, 2016)) AS y,
                               unnest([y2001, y2002, y2003, y2004, y2005, y2006, y2007, y2008, y2009, y2010,
                                       y2011, y2012, y2013, y2014, y2015]) AS v)
),
tot AS (SELECT y, sum(v) AS s, count(*) AS k FROM long GROUP BY y),
f AS (SELECT l.area, l.y, CASE WHEN l.v * t.k > t.s THEN 1 ELSE 0 END AS flag
      FROM long l JOIN tot t ON l.y = t.y)
SELECT area, list(CAST(flag AS INTEGER) ORDER BY y) AS flags, CAST(sum(flag) AS INTEGER) AS above_mean_years
FROM f GROUP BY area
