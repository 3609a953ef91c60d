-- Uses: storm_flags
SELECT * FROM storm_flags
