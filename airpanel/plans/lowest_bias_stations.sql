-- The five stations with the most negative offset, ranked.
WITH lab AS (SELECT coalesce(stationid, 'unknown') AS stationid, coalesce(city, 'unknown') AS city,
                    CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS m FROM lab GROUP BY city, date),
b AS (SELECT stationid, avg(pm2_5 - m) AS mean_bias_pm25 FROM lab JOIN med USING (city, date) GROUP BY stationid)
SELECT CAST(row_number() OVER (ORDER BY mean_bias_pm25, stationid) AS INTEGER) AS rank, stationid, mean_bias_pm25
FROM b WHERE mean_bias_pm25 IS NOT NULL ORDER BY mean_bias_pm25, stationid LIMIT 5
