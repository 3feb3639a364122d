-- The first hundred rows of both rollups.
-- uses: city_hour
-- uses: city_day
SELECT row_number() OVER (
           PARTITION BY grain ORDER BY country NULLS LAST, state NULLS LAST, city NULLS LAST, period_start
       )::INT AS position,
       grain, period_start, country, state, city, COLUMNS('.*_avg|aqi')::DECIMAL(18, 6) AS "\0", prominent_pollutant
FROM (
    SELECT 'hour' AS grain, measurement_time AS period_start, * FROM city_hour
    UNION ALL BY NAME
    SELECT 'day' AS grain, measurement_date::TIMESTAMP AS period_start, * FROM city_day
)
QUALIFY position <= 100
