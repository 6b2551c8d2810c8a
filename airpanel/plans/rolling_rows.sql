-- Mean and sample std of each station's last twelve PM2.5 readings, current included (std 0 for one row).
WITH r AS (SELECT * REPLACE (coalesce(stationid, 'unknown') AS stationid) FROM readings WHERE pm2_5 IS NOT NULL)
SELECT timestamp, source, stationid, city, pm2_5,
  avg(pm2_5) OVER w AS pm2_5_roll_mean_12,
  CASE WHEN count(*) OVER w = 1 THEN 0.0 ELSE stddev_samp(pm2_5) OVER w END AS pm2_5_roll_std_12
FROM r WINDOW w AS (PARTITION BY stationid ORDER BY timestamp NULLS FIRST, source NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST
                    ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
