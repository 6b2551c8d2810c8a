-- Text column profile: filled count, distinct values, most frequent value (ties: smallest).
WITH names("column", ord) AS (VALUES ('source', 0), ('stationid', 1), ('city', 2), ('aqi_bucket', 3)),
p AS (
  SELECT 'source' AS "column", source AS value FROM readings
  UNION ALL SELECT 'stationid', stationid FROM readings
  UNION ALL SELECT 'city', city FROM readings
  UNION ALL SELECT 'aqi_bucket', aqi_bucket FROM readings),
f AS (SELECT "column", value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS rk,
             sum(n) OVER (PARTITION BY "column") AS total, count(*) OVER (PARTITION BY "column") AS nd FROM f)
SELECT names."column", coalesce(r.total, 0)::BIGINT AS count, coalesce(r.nd, 0)::BIGINT AS distinct,
       r.value AS top, r.n AS freq
FROM names LEFT JOIN r ON names."column" = r."column" AND r.rk = 1
