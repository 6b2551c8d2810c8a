-- Readings with the mean of the weather reports for their city and clock hour; repeated reports count once.
WITH w AS (SELECT city, date_trunc('hour', observed_at) AS hour,
    avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS temperature, avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS humidity,
    avg(wind_speed) FILTER (WHERE NOT isnan(wind_speed)) AS wind_speed, avg(pressure) FILTER (WHERE NOT isnan(pressure)) AS pressure,
    avg(rain) FILTER (WHERE NOT isnan(rain)) AS rain
  FROM (SELECT DISTINCT * FROM weather_hour) GROUP BY ALL)
SELECT r.timestamp, r.source, r.stationid, r.city, r.pm2_5, r.pm10, date_trunc('hour', r.timestamp) AS hour,
       w.temperature, w.humidity, w.wind_speed, w.pressure, w.rain
FROM readings r LEFT JOIN w ON r.city = w.city AND date_trunc('hour', r.timestamp) = w.hour
