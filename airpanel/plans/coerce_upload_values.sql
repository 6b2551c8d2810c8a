-- Sensor uploads typed: strict measurement time, plain numbers only.
SELECT entry_id, device_id, stationid,
  CASE WHEN regexp_matches(date || ' ' || time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
       THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M') END AS measured_at,
  CASE WHEN regexp_matches(trim(pm2_5), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(pm2_5) AS DOUBLE) END AS pm2_5,
  CASE WHEN regexp_matches(trim(pm10), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(pm10) AS DOUBLE) END AS pm10,
  CASE WHEN regexp_matches(trim(temperature), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(temperature) AS DOUBLE) END AS temperature,
  CASE WHEN regexp_matches(trim(humidity), '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST(trim(humidity) AS DOUBLE) END AS humidity,
  firmware, uploaded_at
FROM sensor_uploads
