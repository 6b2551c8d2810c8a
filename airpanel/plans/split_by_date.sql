-- Calendar split: train up to 2022-12-31 00:00, valid up to 2023-12-31 00:00, test after.
SELECT timestamp, source, stationid, city, pm2_5,
  CASE WHEN timestamp <= TIMESTAMP '2022-12-31 00:00:00' THEN 'train'
       WHEN timestamp <= TIMESTAMP '2023-12-31 00:00:00' THEN 'valid' ELSE 'test' END AS split
FROM readings
