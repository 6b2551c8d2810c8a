-- PM2.5 k rows earlier over the whole table in time order (null PM2.5 rows dropped).
SELECT timestamp, source, stationid, city, pm2_5,
  lag(pm2_5, 1) OVER w AS pm2_5_lag_1, lag(pm2_5, 3) OVER w AS pm2_5_lag_3, lag(pm2_5, 6) OVER w AS pm2_5_lag_6,
  lag(pm2_5, 12) OVER w AS pm2_5_lag_12, lag(pm2_5, 24) OVER w AS pm2_5_lag_24
FROM readings WHERE pm2_5 IS NOT NULL
WINDOW w AS (ORDER BY timestamp NULLS FIRST, source NULLS FIRST, stationid NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST)
