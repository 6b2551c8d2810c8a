-- Statistics of the exploratory features: whole-table lags (null PM2.5 kept) and the 24-hour frame.
WITH r AS (SELECT *, row_number() OVER w AS rn, lag(pm2_5, 1) OVER w AS pm2_5_lag_1, lag(pm2_5, 3) OVER w AS pm2_5_lag_3, lag(pm2_5, 6) OVER w AS pm2_5_lag_6, lag(pm2_5, 12) OVER w AS pm2_5_lag_12, lag(pm2_5, 24) OVER w AS pm2_5_lag_24 FROM readings WINDOW w AS (ORDER BY timestamp NULLS FIRST, source NULLS FIRST, stationid NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST, pm10 NULLS FIRST, no NULLS FIRST, no2 NULLS FIRST, nox NULLS FIRST, nh3 NULLS FIRST, co NULLS FIRST, so2 NULLS FIRST, o3 NULLS FIRST, benzene NULLS FIRST, toluene NULLS FIRST, xylene NULLS FIRST, aqi NULLS FIRST, aqi_bucket NULLS FIRST)),
roll AS (SELECT a.rn, avg(b.pm2_5) AS pm2_5_rolling_mean_24, stddev_samp(b.pm2_5) AS pm2_5_rolling_std_24
         FROM r a JOIN r b ON b.timestamp > a.timestamp - INTERVAL 24 HOUR AND b.timestamp <= a.timestamp AND b.rn <= a.rn
         GROUP BY a.rn),
f AS (SELECT r.*, roll.pm2_5_rolling_mean_24, roll.pm2_5_rolling_std_24 FROM r JOIN roll USING (rn))
SELECT 'pm2_5_lag_1' AS "column", count(pm2_5_lag_1) AS count, avg(pm2_5_lag_1) AS mean, min(pm2_5_lag_1) AS min, quantile_cont(pm2_5_lag_1, 0.25) AS p25, quantile_cont(pm2_5_lag_1, 0.5) AS p50, quantile_cont(pm2_5_lag_1, 0.75) AS p75, max(pm2_5_lag_1) AS max, stddev_samp(pm2_5_lag_1) AS std FROM f
UNION ALL
SELECT 'pm2_5_lag_3' AS "column", count(pm2_5_lag_3) AS count, avg(pm2_5_lag_3) AS mean, min(pm2_5_lag_3) AS min, quantile_cont(pm2_5_lag_3, 0.25) AS p25, quantile_cont(pm2_5_lag_3, 0.5) AS p50, quantile_cont(pm2_5_lag_3, 0.75) AS p75, max(pm2_5_lag_3) AS max, stddev_samp(pm2_5_lag_3) AS std FROM f
UNION ALL
SELECT 'pm2_5_lag_6' AS "column", count(pm2_5_lag_6) AS count, avg(pm2_5_lag_6) AS mean, min(pm2_5_lag_6) AS min, quantile_cont(pm2_5_lag_6, 0.25) AS p25, quantile_cont(pm2_5_lag_6, 0.5) AS p50, quantile_cont(pm2_5_lag_6, 0.75) AS p75, max(pm2_5_lag_6) AS max, stddev_samp(pm2_5_lag_6) AS std FROM f
UNION ALL
SELECT 'pm2_5_lag_12' AS "column", count(pm2_5_lag_12) AS count, avg(pm2_5_lag_12) AS mean, min(pm2_5_lag_12) AS min, quantile_cont(pm2_5_lag_12, 0.25) AS p25, quantile_cont(pm2_5_lag_12, 0.5) AS p50, quantile_cont(pm2_5_lag_12, 0.75) AS p75, max(pm2_5_lag_12) AS max, stddev_samp(pm2_5_lag_12) AS std FROM f
UNION ALL
SELECT 'pm2_5_lag_24' AS "column", count(pm2_5_lag_24) AS count, avg(pm2_5_lag_24) AS mean, min(pm2_5_lag_24) AS min, quantile_cont(pm2_5_lag_24, 0.25) AS p25, quantile_cont(pm2_5_lag_24, 0.5) AS p50, quantile_cont(pm2_5_lag_24, 0.75) AS p75, max(pm2_5_lag_24) AS max, stddev_samp(pm2_5_lag_24) AS std FROM f
UNION ALL
SELECT 'pm2_5_rolling_mean_24' AS "column", count(pm2_5_rolling_mean_24) AS count, avg(pm2_5_rolling_mean_24) AS mean, min(pm2_5_rolling_mean_24) AS min, quantile_cont(pm2_5_rolling_mean_24, 0.25) AS p25, quantile_cont(pm2_5_rolling_mean_24, 0.5) AS p50, quantile_cont(pm2_5_rolling_mean_24, 0.75) AS p75, max(pm2_5_rolling_mean_24) AS max, stddev_samp(pm2_5_rolling_mean_24) AS std FROM f
UNION ALL
SELECT 'pm2_5_rolling_std_24' AS "column", count(pm2_5_rolling_std_24) AS count, avg(pm2_5_rolling_std_24) AS mean, min(pm2_5_rolling_std_24) AS min, quantile_cont(pm2_5_rolling_std_24, 0.25) AS p25, quantile_cont(pm2_5_rolling_std_24, 0.5) AS p50, quantile_cont(pm2_5_rolling_std_24, 0.75) AS p75, max(pm2_5_rolling_std_24) AS max, stddev_samp(pm2_5_rolling_std_24) AS std FROM f
