-- Offsets fitted on readings up to 2022-12-31 00:00, applied to every reading.
WITH lab AS (SELECT timestamp, source, coalesce(stationid, 'unknown') AS stationid, coalesce(city, 'unknown') AS city,
                    CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
fit AS (SELECT * FROM lab WHERE timestamp <= TIMESTAMP '2022-12-31 00:00:00'),
med AS (SELECT city, date, median(pm2_5) AS m FROM fit GROUP BY city, date),
b AS (SELECT stationid, avg(pm2_5 - m) AS mean_bias_pm25 FROM fit JOIN med USING (city, date) GROUP BY stationid)
SELECT lab.timestamp, lab.source, lab.stationid, lab.city, lab.pm2_5, lab.date,
       coalesce(b.mean_bias_pm25, 0.0) AS mean_bias_pm25, lab.pm2_5 - coalesce(b.mean_bias_pm25, 0.0) AS pm2_5_corrected
FROM lab LEFT JOIN b USING (stationid)
