-- Mean PM2.5 by month of year and, separately, by hour of day.
SELECT 'month' AS grain, CAST(month(timestamp) AS INTEGER) AS bucket, avg(pm2_5) AS mean_pm2_5, count(*) AS rows
FROM readings GROUP BY 2
UNION ALL
SELECT 'hour', CAST(hour(timestamp) AS INTEGER), avg(pm2_5), count(*) FROM readings GROUP BY 2
