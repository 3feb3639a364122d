-- A bubble for every city-day and anchor.
-- uses: city_day
-- uses: dim_location
SELECT state, measurement_date AS selected_date, country, city, latitude::DOUBLE AS latitude,
       longitude::DOUBLE AS longitude, aqi,
       -- The colours of the six bands, picked by the inclusive upper bounds of the first five.
       [[0, 228, 0, 160], [255, 255, 0, 160], [255, 126, 0, 160],
        [255, 0, 0, 160], [143, 63, 151, 160], [126, 0, 35, 160]]
           [1 + len([bound FOR bound IN [50, 100, 150, 200, 300] IF aqi > bound])] AS color,
       greatest(150 * aqi, 2000) AS radius
FROM city_day
JOIN (FROM dim_location QUALIFY location_pk = min(location_pk) OVER (PARTITION BY country, state, city))
  USING (country, state, city)
