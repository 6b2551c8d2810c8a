-- Split sizes per policy: the calendar split, or the 70/15/15 positional fallback when it leaves
-- valid empty (baseline) or valid or test empty (sweep).
WITH b AS (SELECT timestamp FROM readings WHERE pm2_5 IS NOT NULL),
s AS (SELECT timestamp, row_number() OVER (PARTITION BY coalesce(stationid, 'unknown')
        ORDER BY timestamp NULLS FIRST, source NULLS FIRST, city NULLS FIRST, pm2_5 NULLS FIRST) AS k
      FROM readings WHERE pm2_5 IS NOT NULL),
lab AS (
  SELECT 'baseline' AS policy, timestamp FROM b
  UNION ALL SELECT 'sweep', timestamp FROM s WHERE k > 12),
c AS (SELECT policy, count(*) AS n,
        count(*) FILTER (WHERE timestamp <= TIMESTAMP '2022-12-31 00:00:00') AS n_train,
        count(*) FILTER (WHERE timestamp > TIMESTAMP '2022-12-31 00:00:00' AND timestamp <= TIMESTAMP '2023-12-31 00:00:00') AS n_valid,
        count(*) FILTER (WHERE timestamp > TIMESTAMP '2023-12-31 00:00:00') AS n_test
      FROM lab GROUP BY policy),
f AS (SELECT *, CASE WHEN policy = 'baseline' THEN n_valid = 0 ELSE n_valid = 0 OR n_test = 0 END AS fallback,
        CASE WHEN policy = 'baseline' THEN greatest(floor(0.7::DOUBLE * n), 1) ELSE floor(0.7::DOUBLE * n) END AS a
      FROM c),
g AS (SELECT *, CASE WHEN policy = 'baseline' THEN greatest(floor(0.85::DOUBLE * n), a + 1) ELSE floor(0.85::DOUBLE * n) END AS bb FROM f)
SELECT policy, split, CAST(rows AS BIGINT) AS rows, fallback FROM (
  SELECT policy, 'train' AS split, CASE WHEN fallback THEN a ELSE n_train END AS rows, fallback FROM g
  UNION ALL SELECT policy, 'valid', CASE WHEN fallback THEN bb - a ELSE n_valid END, fallback FROM g
  UNION ALL SELECT policy, 'test', CASE WHEN fallback THEN greatest(n - bb, CASE WHEN policy = 'baseline' THEN 1 ELSE 0 END)
                                   ELSE n_test END, fallback FROM g)
