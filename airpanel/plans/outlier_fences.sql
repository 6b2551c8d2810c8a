-- Per-station interquartile fences of PM2.5 and readings strictly outside them.
WITH v AS (SELECT stationid, pm2_5 FROM readings WHERE stationid IS NOT NULL AND pm2_5 IS NOT NULL),
q AS (SELECT stationid, count(*) AS values, quantile_cont(pm2_5, 0.25) AS q1, quantile_cont(pm2_5, 0.75) AS q3
      FROM v GROUP BY stationid)
SELECT q.stationid, q.values, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
  count(*) FILTER (WHERE pm2_5 < q.q1 - 1.5 * (q.q3 - q.q1) OR pm2_5 > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v USING (stationid) GROUP BY ALL
