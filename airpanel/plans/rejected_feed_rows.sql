-- Feed lines whose time text is not a valid time, per source and raw text.
WITH bad AS (
  SELECT 'station_hour' AS source, datetime AS raw_value FROM station_hour
  WHERE NOT coalesce(regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                     AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
  UNION ALL
  SELECT 'city_hour', datetime FROM city_hour
  WHERE NOT coalesce(regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                     AND try_strptime(datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
  UNION ALL
  SELECT 'station_day', date FROM station_day
  WHERE NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL
  SELECT 'city_day', date FROM city_day
  WHERE NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)
)
SELECT source, raw_value, count(*) AS lines FROM bad GROUP BY source, raw_value
