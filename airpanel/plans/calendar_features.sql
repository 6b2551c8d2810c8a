-- Calendar parts of each reading's time (weekday: Monday = 0).
SELECT timestamp, source, stationid, city, pm2_5, CAST(timestamp AS DATE) AS date,
  CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek,
  CAST(month(timestamp) AS INTEGER) AS month, CAST(dayofyear(timestamp) AS INTEGER) AS dayofyear
FROM readings
