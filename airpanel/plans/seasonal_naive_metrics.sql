-- Seasonal-naive error: each station hour against the same station 24 hours earlier, per calendar split.
WITH h AS (SELECT stationid, timestamp, avg(pm2_5) AS y FROM readings WHERE source = 'station_hour' GROUP BY ALL),
p AS (SELECT a.timestamp, a.y, b.y AS yhat FROM h a JOIN h b ON a.stationid = b.stationid AND b.timestamp = a.timestamp - INTERVAL 24 HOUR
      WHERE a.y IS NOT NULL AND b.y IS NOT NULL),
s AS (SELECT CASE WHEN timestamp <= TIMESTAMP '2022-12-31 00:00:00' THEN 'train'
                  WHEN timestamp <= TIMESTAMP '2023-12-31 00:00:00' THEN 'valid' ELSE 'test' END AS split, y, yhat FROM p),
m AS (SELECT split, count(*) AS samples, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
             100 * avg(abs(y - yhat) / greatest(abs(y), 0.001)) AS mape FROM s GROUP BY split),
names(split) AS (VALUES ('train'), ('valid'), ('test'))
SELECT names.split, coalesce(m.samples, 0)::BIGINT AS samples, m.mae, m.rmse, m.mape FROM names LEFT JOIN m USING (split)
