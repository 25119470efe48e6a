SELECT location_desc, count(*) AS n FROM {{current}} GROUP BY location_desc
