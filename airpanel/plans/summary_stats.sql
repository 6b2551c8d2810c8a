-- Statistics of every measure: exact quartiles, sample std.
SELECT 'pm2_5' AS "column", count(pm2_5) AS count, avg(pm2_5) AS mean, min(pm2_5) AS min, quantile_cont(pm2_5, 0.25) AS p25, quantile_cont(pm2_5, 0.5) AS p50, quantile_cont(pm2_5, 0.75) AS p75, max(pm2_5) AS max, stddev_samp(pm2_5) AS std FROM readings
UNION ALL
SELECT 'pm10' AS "column", count(pm10) AS count, avg(pm10) AS mean, min(pm10) AS min, quantile_cont(pm10, 0.25) AS p25, quantile_cont(pm10, 0.5) AS p50, quantile_cont(pm10, 0.75) AS p75, max(pm10) AS max, stddev_samp(pm10) AS std FROM readings
UNION ALL
SELECT 'no' AS "column", count(no) AS count, avg(no) AS mean, min(no) AS min, quantile_cont(no, 0.25) AS p25, quantile_cont(no, 0.5) AS p50, quantile_cont(no, 0.75) AS p75, max(no) AS max, stddev_samp(no) AS std FROM readings
UNION ALL
SELECT 'no2' AS "column", count(no2) AS count, avg(no2) AS mean, min(no2) AS min, quantile_cont(no2, 0.25) AS p25, quantile_cont(no2, 0.5) AS p50, quantile_cont(no2, 0.75) AS p75, max(no2) AS max, stddev_samp(no2) AS std FROM readings
UNION ALL
SELECT 'nox' AS "column", count(nox) AS count, avg(nox) AS mean, min(nox) AS min, quantile_cont(nox, 0.25) AS p25, quantile_cont(nox, 0.5) AS p50, quantile_cont(nox, 0.75) AS p75, max(nox) AS max, stddev_samp(nox) AS std FROM readings
UNION ALL
SELECT 'nh3' AS "column", count(nh3) AS count, avg(nh3) AS mean, min(nh3) AS min, quantile_cont(nh3, 0.25) AS p25, quantile_cont(nh3, 0.5) AS p50, quantile_cont(nh3, 0.75) AS p75, max(nh3) AS max, stddev_samp(nh3) AS std FROM readings
UNION ALL
SELECT 'co' AS "column", count(co) AS count, avg(co) AS mean, min(co) AS min, quantile_cont(co, 0.25) AS p25, quantile_cont(co, 0.5) AS p50, quantile_cont(co, 0.75) AS p75, max(co) AS max, stddev_samp(co) AS std FROM readings
UNION ALL
SELECT 'so2' AS "column", count(so2) AS count, avg(so2) AS mean, min(so2) AS min, quantile_cont(so2, 0.25) AS p25, quantile_cont(so2, 0.5) AS p50, quantile_cont(so2, 0.75) AS p75, max(so2) AS max, stddev_samp(so2) AS std FROM readings
UNION ALL
SELECT 'o3' AS "column", count(o3) AS count, avg(o3) AS mean, min(o3) AS min, quantile_cont(o3, 0.25) AS p25, quantile_cont(o3, 0.5) AS p50, quantile_cont(o3, 0.75) AS p75, max(o3) AS max, stddev_samp(o3) AS std FROM readings
UNION ALL
SELECT 'benzene' AS "column", count(benzene) AS count, avg(benzene) AS mean, min(benzene) AS min, quantile_cont(benzene, 0.25) AS p25, quantile_cont(benzene, 0.5) AS p50, quantile_cont(benzene, 0.75) AS p75, max(benzene) AS max, stddev_samp(benzene) AS std FROM readings
UNION ALL
SELECT 'toluene' AS "column", count(toluene) AS count, avg(toluene) AS mean, min(toluene) AS min, quantile_cont(toluene, 0.25) AS p25, quantile_cont(toluene, 0.5) AS p50, quantile_cont(toluene, 0.75) AS p75, max(toluene) AS max, stddev_samp(toluene) AS std FROM readings
UNION ALL
SELECT 'xylene' AS "column", count(xylene) AS count, avg(xylene) AS mean, min(xylene) AS min, quantile_cont(xylene, 0.25) AS p25, quantile_cont(xylene, 0.5) AS p50, quantile_cont(xylene, 0.75) AS p75, max(xylene) AS max, stddev_samp(xylene) AS std FROM readings
UNION ALL
SELECT 'aqi' AS "column", count(aqi) AS count, avg(aqi) AS mean, min(aqi) AS min, quantile_cont(aqi, 0.25) AS p25, quantile_cont(aqi, 0.5) AS p50, quantile_cont(aqi, 0.75) AS p75, max(aqi) AS max, stddev_samp(aqi) AS std FROM readings
