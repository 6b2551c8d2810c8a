-- Daily means of six pollutants for the busiest source, empty days kept.
WITH b AS (SELECT source FROM readings GROUP BY source ORDER BY count(*) DESC, source LIMIT 1),
d AS (SELECT CAST(timestamp AS DATE) AS date, r.* EXCLUDE (timestamp) FROM readings r JOIN b USING (source)),
a AS (SELECT date, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(no2) AS no2, avg(o3) AS o3, avg(so2) AS so2, avg(co) AS co FROM d GROUP BY date),
s AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT (SELECT source FROM b) AS source, s.date, a.pm2_5, a.pm10, a.no2, a.o3, a.so2, a.co FROM s LEFT JOIN a USING (date)
