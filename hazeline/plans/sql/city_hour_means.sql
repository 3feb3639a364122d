-- Every station-hour counts once for each location row at its point.
-- uses: station_hour
-- uses: dim_location
WITH sums AS (
    SELECT index_record_ts AS measurement_time, l.country, l.state, l.city, count(*) AS n,
           sum(COLUMNS('.*_avg')) AS "\0"
    FROM station_hour h
    JOIN dim_location l ON l.latitude IS NOT DISTINCT FROM h.latitude AND l.longitude IS NOT DISTINCT FROM h.longitude
    GROUP BY ALL
)
SELECT measurement_time, country, state, city,
       ((sign(COLUMNS('.*_avg')) * ((2000000 * abs(COLUMNS('.*_avg')) + n) // (2 * n)))::BIGINT
        * 0.000001)::DECIMAL(18, 6) AS "\0"
FROM sums
