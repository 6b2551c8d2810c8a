-- Filled boosting features as an ordered array with the PM2.5 label.
WITH b AS (SELECT timestamp, source, stationid, city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek, CAST(month(timestamp) AS INTEGER) AS month, CAST(dayofyear(timestamp) AS INTEGER) AS dayofyear, lag(pm2_5, 1) OVER w AS pm2_5_lag_1, lag(pm2_5, 3) OVER w AS pm2_5_lag_3, lag(pm2_5, 6) OVER w AS pm2_5_lag_6, lag(pm2_5, 12) OVER w AS pm2_5_lag_12, lag(pm2_5, 24) OVER w AS pm2_5_lag_24, CASE WHEN timestamp <= TIMESTAMP '2022-12-31 00:00:00' THEN 'train' WHEN timestamp <= TIMESTAMP '2023-12-31 00:00:00' THEN 'valid' ELSE 'test' END AS split,
    row_number() OVER w AS pos
  FROM readings WHERE pm2_5 IS NOT NULL
  WINDOW w AS (ORDER BY timestamp NULLS FIRST, source NULLS FIRST, stationid NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST))
SELECT split, timestamp, source, stationid, city, pm2_5 AS label,
  CAST([
  coalesce(pm10, last_value(pm10 IGNORE NULLS) OVER f, first_value(pm10 IGNORE NULLS) OVER g, 0),
  coalesce(no, last_value(no IGNORE NULLS) OVER f, first_value(no IGNORE NULLS) OVER g, 0),
  coalesce(no2, last_value(no2 IGNORE NULLS) OVER f, first_value(no2 IGNORE NULLS) OVER g, 0),
  coalesce(nox, last_value(nox IGNORE NULLS) OVER f, first_value(nox IGNORE NULLS) OVER g, 0),
  coalesce(nh3, last_value(nh3 IGNORE NULLS) OVER f, first_value(nh3 IGNORE NULLS) OVER g, 0),
  coalesce(co, last_value(co IGNORE NULLS) OVER f, first_value(co IGNORE NULLS) OVER g, 0),
  coalesce(so2, last_value(so2 IGNORE NULLS) OVER f, first_value(so2 IGNORE NULLS) OVER g, 0),
  coalesce(o3, last_value(o3 IGNORE NULLS) OVER f, first_value(o3 IGNORE NULLS) OVER g, 0),
  coalesce(benzene, last_value(benzene IGNORE NULLS) OVER f, first_value(benzene IGNORE NULLS) OVER g, 0),
  coalesce(toluene, last_value(toluene IGNORE NULLS) OVER f, first_value(toluene IGNORE NULLS) OVER g, 0),
  coalesce(xylene, last_value(xylene IGNORE NULLS) OVER f, first_value(xylene IGNORE NULLS) OVER g, 0),
  coalesce(aqi, last_value(aqi IGNORE NULLS) OVER f, first_value(aqi IGNORE NULLS) OVER g, 0),
  coalesce(hour, last_value(hour IGNORE NULLS) OVER f, first_value(hour IGNORE NULLS) OVER g, 0),
  coalesce(dayofweek, last_value(dayofweek IGNORE NULLS) OVER f, first_value(dayofweek IGNORE NULLS) OVER g, 0),
  coalesce(month, last_value(month IGNORE NULLS) OVER f, first_value(month IGNORE NULLS) OVER g, 0),
  coalesce(dayofyear, last_value(dayofyear IGNORE NULLS) OVER f, first_value(dayofyear IGNORE NULLS) OVER g, 0),
  coalesce(pm2_5_lag_1, last_value(pm2_5_lag_1 IGNORE NULLS) OVER f, first_value(pm2_5_lag_1 IGNORE NULLS) OVER g, 0),
  coalesce(pm2_5_lag_3, last_value(pm2_5_lag_3 IGNORE NULLS) OVER f, first_value(pm2_5_lag_3 IGNORE NULLS) OVER g, 0),
  coalesce(pm2_5_lag_6, last_value(pm2_5_lag_6 IGNORE NULLS) OVER f, first_value(pm2_5_lag_6 IGNORE NULLS) OVER g, 0),
  coalesce(pm2_5_lag_12, last_value(pm2_5_lag_12 IGNORE NULLS) OVER f, first_value(pm2_5_lag_12 IGNORE NULLS) OVER g, 0),
  coalesce(pm2_5_lag_24, last_value(pm2_5_lag_24 IGNORE NULLS) OVER f, first_value(pm2_5_lag_24 IGNORE NULLS) OVER g, 0)] AS DOUBLE[]) AS features
FROM b
WINDOW f AS (PARTITION BY split ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       g AS (PARTITION BY split ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
