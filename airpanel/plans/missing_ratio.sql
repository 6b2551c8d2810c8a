-- Share of readings missing each pollutant.
SELECT 'pm2_5' AS "column", avg(CASE WHEN pm2_5 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM readings
UNION ALL
SELECT 'pm10' AS "column", avg(CASE WHEN pm10 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM readings
UNION ALL
SELECT 'no2' AS "column", avg(CASE WHEN no2 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM readings
UNION ALL
SELECT 'o3' AS "column", avg(CASE WHEN o3 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM readings
UNION ALL
SELECT 'so2' AS "column", avg(CASE WHEN so2 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM readings
UNION ALL
SELECT 'co' AS "column", avg(CASE WHEN co IS NULL THEN 1.0 ELSE 0.0 END) AS missing_ratio FROM readings
