-- Sweep features: per-station lags and 12-row rolling statistics, each station's first 12 rows removed,
-- with the calendar split or its positional fallback in station-then-time order.
WITH r AS (SELECT * REPLACE (coalesce(stationid, 'unknown') AS stationid) FROM readings WHERE pm2_5 IS NOT NULL),
x AS (SELECT timestamp, source, stationid, city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, CAST(hour(timestamp) AS INTEGER) AS hour, CAST(isodow(timestamp) - 1 AS INTEGER) AS dayofweek, CAST(month(timestamp) AS INTEGER) AS month, CAST(dayofyear(timestamp) AS INTEGER) AS dayofyear, lag(pm2_5, 1) OVER w AS pm2_5_lag_1, lag(pm2_5, 3) OVER w AS pm2_5_lag_3, lag(pm2_5, 6) OVER w AS pm2_5_lag_6, lag(pm2_5, 12) OVER w AS pm2_5_lag_12,
    avg(pm2_5) OVER v AS pm2_5_roll_mean_12,
    CASE WHEN count(*) OVER v = 1 THEN 0.0 ELSE stddev_samp(pm2_5) OVER v END AS pm2_5_roll_std_12,
    row_number() OVER w AS k, aqi_bucket
  FROM r
  WINDOW w AS (PARTITION BY stationid ORDER BY timestamp NULLS FIRST, source NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST),
         v AS (PARTITION BY stationid ORDER BY timestamp NULLS FIRST, source NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
y AS (SELECT *, row_number() OVER (ORDER BY stationid, timestamp NULLS FIRST, source NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST) - 1 AS pos FROM x WHERE k > 12),
c AS (SELECT count(*) AS n,
        count(*) FILTER (WHERE timestamp > TIMESTAMP '2022-12-31 00:00:00' AND timestamp <= TIMESTAMP '2023-12-31 00:00:00') AS nv,
        count(*) FILTER (WHERE timestamp > TIMESTAMP '2023-12-31 00:00:00') AS nt FROM y)
SELECT timestamp, source, stationid, city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, hour, dayofweek, month, dayofyear, pm2_5_lag_1, pm2_5_lag_3, pm2_5_lag_6, pm2_5_lag_12,
  pm2_5_roll_mean_12, pm2_5_roll_std_12,
  CASE WHEN c.nv > 0 AND c.nt > 0 THEN CASE WHEN timestamp <= TIMESTAMP '2022-12-31 00:00:00' THEN 'train' WHEN timestamp <= TIMESTAMP '2023-12-31 00:00:00' THEN 'valid' ELSE 'test' END
       WHEN pos < floor(0.7::DOUBLE * c.n) THEN 'train' WHEN pos < floor(0.85::DOUBLE * c.n) THEN 'valid' ELSE 'test' END AS split
FROM y, c
