-- Distinct register names reached by the readings.
SELECT count(DISTINCT s.stationname) AS matched_stations
FROM readings r JOIN stations s ON r.stationid = s.stationid
