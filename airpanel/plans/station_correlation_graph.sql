-- Top five neighbours per station by Pearson r of daily mean PM2.5 over at least 30 shared days.
WITH d AS (SELECT stationid, CAST(timestamp AS DATE) AS date, avg(pm2_5) AS v FROM readings
           WHERE stationid IS NOT NULL GROUP BY ALL HAVING avg(pm2_5) IS NOT NULL),
p AS (SELECT a.stationid, b.stationid AS neighbour, count(*) AS days,
        regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy, regr_sxy(b.v, a.v) AS sxy
      FROM d a JOIN d b ON a.date = b.date AND a.stationid <> b.stationid GROUP BY a.stationid, b.stationid),
r AS (SELECT stationid, neighbour, greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) AS r, days FROM p
      WHERE days >= 30 AND sxx > 1e-9 AND syy > 1e-9)
SELECT stationid, CAST(rk AS INTEGER) AS rank, neighbour, r, days FROM (
  SELECT *, row_number() OVER (PARTITION BY stationid ORDER BY r DESC, neighbour) AS rk FROM r) WHERE rk <= 5
