-- Each entry's first arrival, typed, with the device's co-location mean difference removed.
WITH t AS (SELECT entry_id, device_id, stationid, uploaded_at,
    CASE WHEN regexp_matches(date || ' ' || time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M') END AS measured_at,
    CASE WHEN regexp_matches(trim(pm2_5), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(pm2_5) AS DOUBLE) END AS v
  FROM sensor_uploads),
f AS (SELECT DISTINCT ON (entry_id) * FROM t ORDER BY entry_id, uploaded_at),
d AS (SELECT device_id, stationid, date_trunc('hour', measured_at) AS hour, avg(v) AS dv FROM f
      WHERE measured_at IS NOT NULL AND v IS NOT NULL AND stationid IS NOT NULL GROUP BY ALL),
s AS (SELECT stationid, timestamp AS hour, avg(pm2_5) AS sv FROM readings WHERE source = 'station_hour' AND pm2_5 IS NOT NULL GROUP BY ALL),
off AS (SELECT d.device_id, avg(dv - sv) AS mean_diff FROM d JOIN s USING (stationid, hour) GROUP BY d.device_id)
SELECT f.entry_id, f.device_id, f.stationid, f.measured_at, f.uploaded_at, f.v AS pm2_5,
       f.v - coalesce(off.mean_diff, 0.0) AS pm2_5_corrected
FROM f LEFT JOIN off USING (device_id) WHERE f.measured_at IS NOT NULL
