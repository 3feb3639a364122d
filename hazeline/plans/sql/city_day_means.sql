-- Unweighted means of a day's hourly means, rounded in integer arithmetic.
-- uses: city_hour_means
WITH millionths AS (
    SELECT measurement_time::DATE AS measurement_date, country, state, city, count(*) * 1000000 AS n,
           (sum(COLUMNS('.*_avg')) * 1000000)::HUGEINT AS "\0"
    FROM city_hour_means GROUP BY ALL
)
SELECT measurement_date, country, state, city,
       (sign(COLUMNS('.*_avg')) * ((2 * abs(COLUMNS('.*_avg')) + n) // (2 * n)))::BIGINT AS "\0"
FROM millionths
