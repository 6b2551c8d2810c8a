-- Per device: measurements, re-sent copies, late first arrivals and worst delay in seconds.
WITH t AS (
  SELECT device_id, entry_id, uploaded_at,
    CASE WHEN regexp_matches(date || ' ' || time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M') END AS measured_at
  FROM sensor_uploads),
e AS (SELECT device_id, entry_id, count(*) AS copies, min(uploaded_at) AS first_up, min(measured_at) AS measured_at
      FROM t GROUP BY device_id, entry_id)
SELECT device_id, count(*) AS measurements, sum(copies) - count(*) AS resent,
  count(*) FILTER (WHERE first_up > measured_at + INTERVAL 1 HOUR) AS late,
  CAST(max(floor(epoch_us(first_up - measured_at) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM e GROUP BY device_id
