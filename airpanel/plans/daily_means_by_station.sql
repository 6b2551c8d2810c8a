-- Per station and day: mean PM2.5, mean PM10 and rows, missing days kept.
WITH d AS (SELECT stationid, CAST(timestamp AS DATE) AS date, pm2_5, pm10 FROM readings WHERE stationid IS NOT NULL),
a AS (SELECT stationid, date, avg(pm2_5) AS pm2_5_mean, avg(pm10) AS pm10_mean, count(*) AS rows FROM d GROUP BY ALL),
s AS (SELECT stationid, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
      FROM d GROUP BY stationid)
SELECT s.stationid, s.date, a.pm2_5_mean, a.pm10_mean, coalesce(a.rows, 0)::BIGINT AS rows
FROM s LEFT JOIN a USING (stationid, date)
