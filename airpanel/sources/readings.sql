-- Readings: the four feeds typed and unioned (DuckDB dialect). Exact repeats of a
-- feed line count once; the time text must match its layout exactly and be a real
-- calendar time; NaN measures become NULL.
WITH
sh AS (SELECT DISTINCT * FROM station_hour
       WHERE regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
ch AS (SELECT DISTINCT * FROM city_hour
       WHERE regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
sd AS (SELECT DISTINCT * FROM station_day
       WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
cd AS (SELECT DISTINCT * FROM city_day
       WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
raw AS (
  SELECT CAST(strptime(datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS timestamp, 'station_hour' AS source,
         stationid, city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, aqi_bucket FROM sh
  UNION ALL
  SELECT CAST(strptime(datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), 'city_hour',
         CAST(NULL AS VARCHAR), city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, aqi_bucket FROM ch
  UNION ALL
  SELECT CAST(strptime(date, '%Y-%m-%d') AS TIMESTAMP), 'station_day',
         stationid, CAST(NULL AS VARCHAR), pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, aqi_bucket FROM sd
  UNION ALL
  SELECT CAST(strptime(date, '%Y-%m-%d') AS TIMESTAMP), 'city_day',
         CAST(NULL AS VARCHAR), city, pm2_5, pm10, no, no2, nox, nh3, co, so2, o3, benzene, toluene, xylene, aqi, aqi_bucket FROM cd
),
readings AS (
  SELECT timestamp, source, stationid, city,
    CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END AS pm2_5,
    CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
    CASE WHEN isnan(no) THEN NULL ELSE no END AS no,
    CASE WHEN isnan(no2) THEN NULL ELSE no2 END AS no2,
    CASE WHEN isnan(nox) THEN NULL ELSE nox END AS nox,
    CASE WHEN isnan(nh3) THEN NULL ELSE nh3 END AS nh3,
    CASE WHEN isnan(co) THEN NULL ELSE co END AS co,
    CASE WHEN isnan(so2) THEN NULL ELSE so2 END AS so2,
    CASE WHEN isnan(o3) THEN NULL ELSE o3 END AS o3,
    CASE WHEN isnan(benzene) THEN NULL ELSE benzene END AS benzene,
    CASE WHEN isnan(toluene) THEN NULL ELSE toluene END AS toluene,
    CASE WHEN isnan(xylene) THEN NULL ELSE xylene END AS xylene,
    CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi,
    aqi_bucket
  FROM raw
)
