-- States in ascending order.
SELECT *, row_number() OVER (ORDER BY state NULLS LAST) AS position
FROM (SELECT DISTINCT replace(state, '_', ' ') AS state FROM station_readings)
