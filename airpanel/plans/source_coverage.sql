-- First and last time and row count per source.
SELECT source, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS rows
FROM readings GROUP BY source ORDER BY rows DESC, source
