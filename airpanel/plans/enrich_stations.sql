-- Readings with register details; the reading's city wins when set.
SELECT r.timestamp, r.source, r.stationid, coalesce(r.city, s.city) AS city, r.pm2_5,
       s.stationname, s.state, s.status
FROM readings r LEFT JOIN stations s ON r.stationid = s.stationid
