-- All reading timestamps in ascending order.
SELECT timestamp FROM readings ORDER BY timestamp
