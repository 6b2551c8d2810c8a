-- Exact median PM2.5 and row count per (city, date); null city is 'unknown'.
SELECT coalesce(city, 'unknown') AS city, CAST(timestamp AS DATE) AS date,
       median(pm2_5) AS city_median_pm25, count(*) AS readings
FROM readings GROUP BY ALL
