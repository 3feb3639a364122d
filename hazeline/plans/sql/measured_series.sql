-- The greatest non-negative number per station, pollutant and clock hour.
-- uses: labelled_readings
SELECT country, replace(state, '_', ' ') AS state, city, station, pollutant,
       date_trunc('hour', index_record_ts) AS hour_ts, max(number) AS value
FROM labelled_readings
WHERE COLUMNS(['country', 'state', 'city', 'station', 'pollutant', 'number']) IS NOT NULL
  AND pollutant_avg NOT LIKE '-%'
GROUP BY ALL
