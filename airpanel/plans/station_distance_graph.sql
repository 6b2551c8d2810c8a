-- The five nearest other stations by great-circle distance, of all pairs.
WITH s AS (SELECT stationid, radians(latitude) AS la, radians(longitude) AS lo FROM station_sites
  WHERE stationid IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.stationid, b.stationid AS neighbour, 2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
  FROM s a JOIN s b ON a.stationid <> b.stationid)
SELECT stationid, CAST(row_number() OVER (PARTITION BY stationid ORDER BY distance_km, neighbour) AS INTEGER) AS rank, neighbour, distance_km
FROM p QUALIFY rank <= 5
