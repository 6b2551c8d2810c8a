-- Keys of the combined table: one row per distinct (timestamp, source); the surviving row is open.
SELECT timestamp, source FROM readings GROUP BY ALL
