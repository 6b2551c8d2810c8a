-- Per station and month: measured days, days above 60 µg/m³ and their longest run of consecutive dates.
WITH d AS (SELECT stationid, CAST(timestamp AS DATE) AS date, avg(pm2_5) AS m FROM readings WHERE stationid IS NOT NULL GROUP BY ALL),
a AS (SELECT stationid, CAST(date_trunc('month', date) AS DATE) AS month, date, round(m, 6) > 60.0 AS above FROM d WHERE m IS NOT NULL),
g AS (SELECT stationid, month, date - CAST(row_number() OVER (PARTITION BY stationid, month ORDER BY date) AS INTEGER) AS run FROM a WHERE above),
l AS (SELECT stationid, month, max(days) AS longest FROM (SELECT stationid, month, run, count(*) AS days FROM g GROUP BY ALL) GROUP BY ALL)
SELECT stationid, month, count(*) AS measured_days, count(*) FILTER (above) AS exceedance_days, coalesce(any_value(longest), 0)::BIGINT AS longest_run
FROM a LEFT JOIN l USING (stationid, month) GROUP BY stationid, month
