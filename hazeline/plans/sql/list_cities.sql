-- Each state's cities in descending order.
SELECT *, row_number() OVER (PARTITION BY state ORDER BY city DESC NULLS FIRST) AS position
FROM (SELECT DISTINCT replace(state, '_', ' ') AS state, city FROM station_readings)
WHERE state IS NOT NULL
