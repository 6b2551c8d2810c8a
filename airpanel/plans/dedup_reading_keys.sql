-- Distinct (timestamp, source, stationid, city) keys; the surviving row is open, so
-- only the keys are stated here (nulls are values of their own).
SELECT timestamp, source, stationid, city FROM readings GROUP BY ALL
