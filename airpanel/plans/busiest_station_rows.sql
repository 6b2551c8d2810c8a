-- All readings of the busiest station (ties: smallest id).
WITH b AS (SELECT stationid FROM readings WHERE stationid IS NOT NULL
           GROUP BY stationid ORDER BY count(*) DESC, stationid LIMIT 1)
SELECT readings.* FROM readings JOIN b USING (stationid)
