-- Weekly (Monday-Sunday, labelled by Sunday) mean of the busiest station beside the network median.
WITH b AS (SELECT stationid FROM readings WHERE stationid IS NOT NULL
           GROUP BY stationid ORDER BY count(*) DESC, stationid LIMIT 1),
d AS (SELECT CAST(timestamp AS DATE) + CAST(7 - isodow(timestamp) AS INTEGER) AS week_end, stationid, pm2_5 FROM readings),
w AS (SELECT week_end, avg(CASE WHEN stationid = (SELECT stationid FROM b) THEN pm2_5 END) AS station_mean,
             median(pm2_5) AS network_median FROM d GROUP BY week_end),
s AS (SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM d)
SELECT s.week_end, (SELECT stationid FROM b) AS stationid, w.station_mean, w.network_median
FROM s LEFT JOIN w USING (week_end)
