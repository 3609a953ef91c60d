-- Uses: storm_lines
SELECT * FROM storm_lines
