-- Mean residual of each station's PM2.5 against the exact median of its city and day.
WITH lab AS (
  SELECT coalesce(stationid, 'unknown') AS stationid, coalesce(city, 'unknown') AS city,
         CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS m FROM lab GROUP BY city, date)
SELECT stationid, avg(pm2_5 - m) AS mean_bias_pm25
FROM lab JOIN med USING (city, date)
GROUP BY stationid
