-- Box-plot figures of the residuals of the five stations with the lowest mean residual.
WITH lab AS (SELECT stationid, coalesce(city, 'Unknown') AS city, CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS m FROM lab GROUP BY city, date),
res AS (SELECT stationid, pm2_5 - m AS residual FROM lab JOIN med USING (city, date)
        WHERE stationid IS NOT NULL AND pm2_5 - m IS NOT NULL),
top AS (SELECT stationid FROM res GROUP BY stationid ORDER BY avg(residual), stationid LIMIT 5),
q AS (SELECT stationid, quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.5) AS median,
             quantile_cont(residual, 0.75) AS q3 FROM res JOIN top USING (stationid) GROUP BY stationid)
SELECT q.stationid, q.q1, q.median, q.q3,
  min(residual) FILTER (WHERE residual >= q1 - 1.5 * (q3 - q1) AND residual <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
  max(residual) FILTER (WHERE residual >= q1 - 1.5 * (q3 - q1) AND residual <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE NOT (residual >= q1 - 1.5 * (q3 - q1) AND residual <= q3 + 1.5 * (q3 - q1))) AS outliers
FROM q JOIN res USING (stationid) GROUP BY q.stationid, q.q1, q.median, q.q3
