-- Series codes by sorted training ids and z-scores on training rows.
WITH lab AS (SELECT timestamp, coalesce(stationid, 'unknown') AS stationid, coalesce(city, 'unknown') AS city,
                    CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS m FROM lab GROUP BY city, date),
bias AS (SELECT stationid, avg(pm2_5 - m) AS b FROM lab JOIN med USING (city, date) GROUP BY stationid),
cor AS (SELECT lab.stationid AS group_id, lab.timestamp, lab.pm2_5 - coalesce(bias.b, 0.0) AS pm2_5
        FROM lab LEFT JOIN bias USING (stationid) WHERE lab.pm2_5 IS NOT NULL),
si AS (SELECT group_id, timestamp,
         CAST(date_diff('microsecond', (SELECT min(timestamp) FROM cor), timestamp) // 3600000000 AS BIGINT) AS time_idx,
         CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week, CAST(hour(timestamp) AS INTEGER) AS hour, pm2_5 FROM cor),
kl AS (SELECT * FROM si WHERE group_id IN (SELECT group_id FROM si GROUP BY group_id HAVING count(*) > 192)),
cut AS (SELECT max(time_idx) - 720 AS cutoff FROM kl),
present AS (SELECT group_id, time_idx, avg(pm2_5) AS pm2_5, arg_min(day_of_week, timestamp) AS day_of_week,
                   arg_min(hour, timestamp) AS hour FROM kl GROUP BY group_id, time_idx),
spans AS (SELECT *, coalesce(lead(time_idx) OVER (PARTITION BY group_id ORDER BY time_idx), time_idx + 1) AS nxt FROM present),
filled AS (SELECT group_id, t AS time_idx, day_of_week, hour, pm2_5, t > time_idx AS imputed
           FROM (SELECT *, unnest(range(time_idx, nxt)) AS t FROM spans)), tr AS (SELECT filled.* FROM filled, cut WHERE time_idx <= cutoff),
codes AS (SELECT group_id, CAST(row_number() OVER (ORDER BY group_id) - 1 AS INTEGER) AS group_code FROM (SELECT DISTINCT group_id FROM tr)),
mo AS (SELECT avg(time_idx) AS mt, stddev_pop(time_idx) AS st, avg(day_of_week) AS md, stddev_pop(day_of_week) AS sd,
              avg(hour) AS mh, stddev_pop(hour) AS sh FROM tr)
SELECT f.group_id, f.time_idx, codes.group_code, (f.time_idx - mt) / st AS time_idx_z,
       (f.day_of_week - md) / sd AS day_of_week_z, (f.hour - mh) / sh AS hour_z
FROM filled f LEFT JOIN codes USING (group_id), mo
