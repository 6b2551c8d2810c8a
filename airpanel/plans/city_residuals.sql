-- Every reading minus the median of its city and day.
WITH lab AS (SELECT timestamp, source, coalesce(stationid, 'unknown') AS stationid, coalesce(city, 'unknown') AS city,
                    CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS city_median_pm25 FROM lab GROUP BY city, date)
SELECT timestamp, source, stationid, city, date, pm2_5, city_median_pm25, pm2_5 - city_median_pm25 AS residual
FROM lab JOIN med USING (city, date)
