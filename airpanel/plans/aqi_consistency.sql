-- Reported AQI and band of each reading against those recomputed from its pollutants.
WITH s AS (SELECT *, CASE WHEN pm2_5 >= 0 THEN CASE WHEN pm2_5 <= 30 THEN pm2_5 * 50.0 / 30 WHEN pm2_5 <= 60 THEN 50 + (pm2_5 - 30) * 50.0 / 30 WHEN pm2_5 <= 90 THEN 100 + (pm2_5 - 60) * 100.0 / 30 WHEN pm2_5 <= 120 THEN 200 + (pm2_5 - 90) * 100.0 / 30 WHEN pm2_5 <= 250 THEN 300 + (pm2_5 - 120) * 100.0 / 130 ELSE 500 END END AS i_pm2_5,
  CASE WHEN pm10 >= 0 THEN CASE WHEN pm10 <= 50 THEN pm10 * 50.0 / 50 WHEN pm10 <= 100 THEN 50 + (pm10 - 50) * 50.0 / 50 WHEN pm10 <= 250 THEN 100 + (pm10 - 100) * 100.0 / 150 WHEN pm10 <= 350 THEN 200 + (pm10 - 250) * 100.0 / 100 WHEN pm10 <= 430 THEN 300 + (pm10 - 350) * 100.0 / 80 ELSE 500 END END AS i_pm10,
  CASE WHEN no2 >= 0 THEN CASE WHEN no2 <= 40 THEN no2 * 50.0 / 40 WHEN no2 <= 80 THEN 50 + (no2 - 40) * 50.0 / 40 WHEN no2 <= 180 THEN 100 + (no2 - 80) * 100.0 / 100 WHEN no2 <= 280 THEN 200 + (no2 - 180) * 100.0 / 100 WHEN no2 <= 400 THEN 300 + (no2 - 280) * 100.0 / 120 ELSE 500 END END AS i_no2,
  CASE WHEN o3 >= 0 THEN CASE WHEN o3 <= 50 THEN o3 * 50.0 / 50 WHEN o3 <= 100 THEN 50 + (o3 - 50) * 50.0 / 50 WHEN o3 <= 168 THEN 100 + (o3 - 100) * 100.0 / 68 WHEN o3 <= 208 THEN 200 + (o3 - 168) * 100.0 / 40 WHEN o3 <= 748 THEN 300 + (o3 - 208) * 100.0 / 540 ELSE 500 END END AS i_o3,
  CASE WHEN so2 >= 0 THEN CASE WHEN so2 <= 40 THEN so2 * 50.0 / 40 WHEN so2 <= 80 THEN 50 + (so2 - 40) * 50.0 / 40 WHEN so2 <= 380 THEN 100 + (so2 - 80) * 100.0 / 300 WHEN so2 <= 800 THEN 200 + (so2 - 380) * 100.0 / 420 WHEN so2 <= 1600 THEN 300 + (so2 - 800) * 100.0 / 800 ELSE 500 END END AS i_so2,
  CASE WHEN nh3 >= 0 THEN CASE WHEN nh3 <= 200 THEN nh3 * 50.0 / 200 WHEN nh3 <= 400 THEN 50 + (nh3 - 200) * 50.0 / 200 WHEN nh3 <= 800 THEN 100 + (nh3 - 400) * 100.0 / 400 WHEN nh3 <= 1200 THEN 200 + (nh3 - 800) * 100.0 / 400 WHEN nh3 <= 1800 THEN 300 + (nh3 - 1200) * 100.0 / 600 ELSE 500 END END AS i_nh3,
  CASE WHEN co >= 0 THEN CASE WHEN co <= 1 THEN co * 50.0 / 1 WHEN co <= 2 THEN 50 + (co - 1) * 50.0 / 1 WHEN co <= 10 THEN 100 + (co - 2) * 100.0 / 8 WHEN co <= 17 THEN 200 + (co - 10) * 100.0 / 7 WHEN co <= 34 THEN 300 + (co - 17) * 100.0 / 17 ELSE 500 END END AS i_co
  FROM readings),
e AS (SELECT *, round(greatest(i_pm2_5, i_pm10, i_no2, i_o3, i_so2, i_nh3, i_co), 6) AS x FROM s),
b(upto, above, name) AS (VALUES (50, -1e9, 'Good'), (100, 50, 'Satisfactory'), (200, 100, 'Moderate'), (300, 200, 'Poor'), (400, 300, 'Very Poor'), (1e9, 400, 'Severe'))
SELECT timestamp, source, stationid, city, aqi, aqi_bucket, x AS expected_aqi, b.name AS expected_bucket,
  round(abs(aqi - x), 6) <= 1 OR (aqi > 400 AND x > 400) AS aqi_ok,
  CASE WHEN x IS NOT NULL AND aqi_bucket IS NOT NULL THEN coalesce(round(x + 1, 6) > r.above AND round(x - 1, 6) <= r.upto, false) END AS bucket_ok
FROM e LEFT JOIN b ON x > b.above AND x <= b.upto LEFT JOIN b r ON r.name = aqi_bucket
