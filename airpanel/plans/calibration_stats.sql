-- Per-station residual mean, sample std and count; only the city label is filled ('Unknown').
WITH lab AS (SELECT stationid, coalesce(city, 'Unknown') AS city, CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS m FROM lab GROUP BY city, date),
res AS (SELECT stationid, pm2_5 - m AS residual FROM lab JOIN med USING (city, date) WHERE stationid IS NOT NULL)
SELECT stationid, avg(residual) AS mean, stddev_samp(residual) AS std, count(residual) AS count
FROM res GROUP BY stationid ORDER BY mean ASC NULLS LAST, stationid
