-- Boosting feature table: measures, calendar parts, whole-table lags and the calendar split, unfilled.
SELECT timestamp, source, stationid, city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi,
  CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek,
  CAST(month(timestamp) AS INTEGER) AS month, CAST(dayofyear(timestamp) AS INTEGER) AS dayofyear,
  lag(pm2_5, 1) OVER w AS pm2_5_lag_1, lag(pm2_5, 3) OVER w AS pm2_5_lag_3, lag(pm2_5, 6) OVER w AS pm2_5_lag_6,
  lag(pm2_5, 12) OVER w AS pm2_5_lag_12, lag(pm2_5, 24) OVER w AS pm2_5_lag_24,
  CASE WHEN timestamp <= TIMESTAMP '2022-12-31 00:00:00' THEN 'train'
       WHEN timestamp <= TIMESTAMP '2023-12-31 00:00:00' THEN 'valid' ELSE 'test' END AS split
FROM readings WHERE pm2_5 IS NOT NULL
WINDOW w AS (ORDER BY timestamp NULLS FIRST, source NULLS FIRST, stationid NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST)
