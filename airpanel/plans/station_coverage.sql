-- Hourly station record coverage: hours reported against hours spanned, longest gap.
WITH h AS (SELECT DISTINCT stationid, timestamp FROM readings WHERE source = 'station_hour'),
g AS (SELECT *, date_diff('hour', lag(timestamp) OVER (PARTITION BY stationid ORDER BY timestamp), timestamp) - 1 AS gap FROM h)
SELECT stationid, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
  (date_diff('hour', min(timestamp), max(timestamp)) + 1)::BIGINT AS hours_spanned,
  count(*)::BIGINT AS hours_reported,
  count(*) / (date_diff('hour', min(timestamp), max(timestamp)) + 1) AS coverage,
  coalesce(max(gap), 0)::BIGINT AS longest_gap_h
FROM g GROUP BY stationid
