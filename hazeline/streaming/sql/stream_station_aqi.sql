-- A drained stream gives the rows of the wide table.
-- uses: aqi_wide
SELECT * EXCLUDE (aqi_year, aqi_month, aqi_quarter, aqi_day, aqi_hour) FROM aqi_wide
