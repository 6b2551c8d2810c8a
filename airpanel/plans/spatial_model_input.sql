-- Each station hour's mean corrected PM2.5 with that of its nearest neighbours in the same hour, the weather and the split.
WITH lab AS (SELECT timestamp, source, coalesce(stationid, 'unknown') AS stationid, coalesce(city, 'unknown') AS city,
                    CAST(timestamp AS DATE) AS date, pm2_5 FROM readings),
med AS (SELECT city, date, median(pm2_5) AS m FROM lab GROUP BY city, date),
b AS (SELECT stationid, avg(pm2_5 - m) AS bias FROM lab JOIN med USING (city, date) GROUP BY stationid),
w AS (SELECT city, date_trunc('hour', observed_at) AS hour, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(pressure) AS pressure, avg(rain) AS rain
  FROM (SELECT DISTINCT * FROM weather_hour) GROUP BY ALL),
h AS (SELECT lab.stationid, lab.timestamp, avg(lab.pm2_5 - coalesce(b.bias, 0)) AS pm2_5, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(wind_speed) AS wind_speed, avg(pressure) AS pressure, avg(rain) AS rain
  FROM lab LEFT JOIN b USING (stationid) LEFT JOIN w ON lab.city = w.city AND date_trunc('hour', lab.timestamp) = w.hour
  WHERE lab.source = 'station_hour' GROUP BY ALL HAVING pm2_5 IS NOT NULL),
s AS (SELECT stationid, radians(latitude) AS la, radians(longitude) AS lo FROM station_sites
  WHERE stationid IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.stationid, b.stationid AS neighbour, 2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
  FROM s a JOIN s b ON a.stationid <> b.stationid),
g AS (SELECT stationid, row_number() OVER (PARTITION BY stationid ORDER BY distance_km, neighbour) AS rank, neighbour FROM p QUALIFY rank <= 5),
n AS (SELECT h.stationid, h.timestamp, list(o.pm2_5 ORDER BY g.rank) AS neighbour_pm2_5
  FROM h JOIN g USING (stationid) LEFT JOIN h o ON o.stationid = g.neighbour AND o.timestamp = h.timestamp GROUP BY ALL)
SELECT h.stationid, h.timestamp, h.pm2_5, coalesce(n.neighbour_pm2_5, []) AS neighbour_pm2_5, temperature, humidity, wind_speed, pressure, rain,
  CASE WHEN h.timestamp <= TIMESTAMP '2022-12-31 00:00:00' THEN 'train' WHEN h.timestamp <= TIMESTAMP '2023-12-31 00:00:00' THEN 'valid' ELSE 'test' END AS split
FROM h LEFT JOIN n USING (stationid, timestamp)
