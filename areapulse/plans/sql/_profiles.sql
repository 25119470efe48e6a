SELECT CAST(_area AS INTEGER) AS area,
       count(*) FILTER (WHERE _year = 2001) AS y2001, count(*) FILTER (WHERE _year = 2002) AS y2002,
       count(*) FILTER (WHERE _year = 2003) AS y2003, count(*) FILTER (WHERE _year = 2004) AS y2004,
       count(*) FILTER (WHERE _year = 2005) AS y2005, count(*) FILTER (WHERE _year = 2006) AS y2006,
       count(*) FILTER (WHERE _year = 2007) AS y2007, count(*) FILTER (WHERE _year = 2008) AS y2008,
       count(*) FILTER (WHERE _year = 2009) AS y2009, count(*) FILTER (WHERE _year = 2010) AS y2010,
       count(*) FILTER (WHERE _year = 2011) AS y2011, count(*) FILTER (WHERE _year = 2012) AS y2012,
       count(*) FILTER (WHERE _year = 2013) AS y2013, count(*) FILTER (WHERE _year = 2014) AS y2014,
       count(*) FILTER (WHERE _year = 2015) AS y2015
FROM {{current}}
WHERE _area IS NOT NULL AND _area <> 0 AND _year BETWEEN 2001 AND 2015
GROUP BY _area
