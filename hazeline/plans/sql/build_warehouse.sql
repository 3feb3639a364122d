-- City-days from the landed files.
-- uses: clean_readings
-- uses: built = city_day from clean_readings as station_readings
FROM built
