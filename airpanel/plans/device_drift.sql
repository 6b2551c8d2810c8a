-- Weekly offset of each device from its station, its slope over humidity, and its drift since the first week.
WITH t AS (SELECT DISTINCT ON (entry_id) entry_id, device_id, stationid,
    CASE WHEN regexp_matches(date || ' ' || time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         THEN date_trunc('hour', try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M')) END AS hour,
    CASE WHEN regexp_matches(trim(pm2_5), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(pm2_5) AS DOUBLE) END AS v,
    CASE WHEN regexp_matches(trim(humidity), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(humidity) AS DOUBLE) END AS h
  FROM sensor_uploads ORDER BY entry_id, uploaded_at),
d AS (SELECT device_id, stationid, hour, avg(v) AS dv FROM t WHERE v IS NOT NULL AND hour IS NOT NULL GROUP BY ALL),
u AS (SELECT device_id, hour, avg(h) AS h FROM t WHERE hour IS NOT NULL GROUP BY ALL),
s AS (SELECT stationid, timestamp AS hour, avg(pm2_5) AS sv FROM readings WHERE source = 'station_hour' AND pm2_5 IS NOT NULL GROUP BY ALL),
w AS (SELECT device_id, stationid, CAST(date_trunc('week', hour) AS DATE) + 6 AS week, count(*) AS pairs, avg(dv - sv) AS mean_diff,
        CASE WHEN min(h) < max(h) THEN regr_slope(dv - sv, h) END AS humidity_slope
      FROM d JOIN s USING (stationid, hour) JOIN u USING (device_id, hour) GROUP BY ALL),
f AS (SELECT *, mean_diff - first_value(mean_diff) OVER (PARTITION BY device_id, stationid ORDER BY week) AS drift FROM w)
SELECT device_id, stationid, week, pairs, mean_diff, humidity_slope, drift, abs(round(drift, 6)) > 10 AS drifting FROM f
