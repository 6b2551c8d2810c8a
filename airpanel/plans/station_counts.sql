-- Readings per station, largest first.
SELECT stationid, count(*) AS rows FROM readings WHERE stationid IS NOT NULL
GROUP BY stationid ORDER BY rows DESC, stationid
