-- Mean and sample std of non-null PM2.5 over (t - 24 h, t], rows later in the order at the same time excluded.
WITH r AS (SELECT *, row_number() OVER (ORDER BY timestamp NULLS FIRST, source NULLS FIRST, stationid NULLS FIRST,
                                               city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST) AS rn FROM readings)
SELECT a.timestamp, a.source, a.stationid, a.city, a.pm2_5,
  avg(b.pm2_5) AS pm2_5_rolling_mean_24, stddev_samp(b.pm2_5) AS pm2_5_rolling_std_24
FROM r a JOIN r b ON b.timestamp > a.timestamp - INTERVAL 24 HOUR AND b.timestamp <= a.timestamp AND b.rn <= a.rn
GROUP BY a.rn, a.timestamp, a.source, a.stationid, a.city, a.pm2_5
