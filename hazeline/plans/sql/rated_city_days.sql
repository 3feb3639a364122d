-- The city-days with full names and enough data.
-- uses: city_day
SELECT measurement_date, country, state, city, aqi, prominent_pollutant
FROM city_day WHERE country || state || city IS NOT NULL AND aqi > 0
