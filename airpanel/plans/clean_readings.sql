-- The typed readings table itself.
SELECT * FROM readings
