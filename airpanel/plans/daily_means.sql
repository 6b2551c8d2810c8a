-- Network daily mean of every measure, empty days kept as null rows.
WITH d AS (SELECT CAST(timestamp AS DATE) AS date, * EXCLUDE (timestamp) FROM readings),
a AS (SELECT date, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(no) AS no, avg(no2) AS no2, avg(nox) AS nox, avg(nh3) AS nh3, avg(co) AS co, avg(so2) AS so2, avg(o3) AS o3, avg(benzene) AS benzene, avg(toluene) AS toluene, avg(xylene) AS xylene, avg(aqi) AS aqi FROM d GROUP BY date),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT s.date, a.pm2_5, a.pm10, a.no, a.no2, a.nox, a.nh3, a.co, a.so2, a.o3, a.benzene, a.toluene, a.xylene, a.aqi FROM s LEFT JOIN a USING (date)
