-- Over the whole stream: the distinct typed lines of the hourly station feed.
SELECT * FROM readings WHERE source = 'station_hour'
