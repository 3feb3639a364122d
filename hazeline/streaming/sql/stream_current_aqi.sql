-- Each station's highest row at its newest time.
-- uses: aqi_wide
SELECT country, state, city, station, index_record_ts AS measurement_time, aqi, prominent_pollutant,
       index_record_ts < (SELECT max(index_record_ts) FROM aqi_wide) - INTERVAL 3 HOURS AS silent
FROM aqi_wide WHERE country || state || city || station IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, state, city, station
    ORDER BY index_record_ts DESC, aqi DESC,
             list_position(['PM25', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3'], prominent_pollutant)
)
