-- Each city's stations in descending order.
SELECT *, row_number() OVER (PARTITION BY state, city ORDER BY station DESC NULLS FIRST) AS position
FROM (SELECT DISTINCT replace(state, '_', ' ') AS state, city, station FROM station_readings)
WHERE state IS NOT NULL AND city IS NOT NULL
